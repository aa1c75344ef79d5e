"""Queries that run each operator on the tables in a folder, using production settings.

Results contain checksums instead of large token id arrays and texts, so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    expr,
    format_string,
    length,
    lit,
    max_by,
    sha2,
    size,
    struct,
    transform,
    when,
)

from gridorders.llm import (
    bm25,
    bpe,
    chat,
    indexed_bpe,
    jaccard,
    manifest,
    packing,
    periodic_runs,
    repeats,
    sharding,
    token_files,
    toxicity,
    vector_search,
)
from gridorders.llm.documents import doc_id, text_bytes, tokenizer_file
from gridorders.storage import save_pass, work_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(column: Column | str) -> Column:
    return sha2(column, 256)


def packed_sequences(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack document pieces into sequences of at most 2,048 tokens and return their positions."""
    documents = read_table(spark, folder, "documents")
    pieces = packing.split_into_pieces(
        documents, tokenizer_file("byte_bpe_50k.json", tokenizers)
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def held_out() -> Column:
    """Flag rows whose `doc_id` is in the 20% holdout set used for classifier evaluation."""
    return coalesce(crc32(doc_id().cast("string")) % 5 == 0, lit(False)).alias(
        "held_out"
    )


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Train on documents outside the holdout set, using those labelled `toxic` as known positives.

    The class prior is estimated from the texts. Negative labels are used only for evaluation, so
    the model is the same regardless of how many there are.
    """
    train_labels = labels.filter(~held_out())
    positives, negatives = (
        train_labels.filter(col("toxic") == label) for label in (1, 0)
    )
    return toxicity.train_toxicity(
        documents.filter(~held_out()), positives, cleared=negatives
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity `score`, `predicted` label and `held_out` flag."""
    documents = read_table(spark, folder, "documents")
    model = train_toxicity_model(documents, read_table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id", held_out(), "score", expr("int(score >= 0.5) AS predicted")
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Expand conversations into examples, parse them back and compute per-conversation digests.

    `turns_sha256` hashes the role and text of every turn, each followed by a newline, as parsed
    from the longest example. `loss_sha256` hashes the text selected by all loss masks, in order.
    """
    examples = chat.expand_replies(conversations, keep_unanswered=True)
    lines = transform(
        "turns", lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    turns = when(expr("example = n_examples - 1"), chat.parse_turns(col("formatted")))
    parsed = examples.withColumn("turns", turns).select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        _sha256(array_join(lines, "")).alias("digest"),
        struct("example", chat.trainable_text().alias("text")).alias("target"),
        length("formatted").alias("chars"),
    )
    aggregated = parsed.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        max_by("digest", "n_turns").alias("turns_sha256"),
        array_join(array_sort(collect_list("target"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    return aggregated.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        length("loss").cast("bigint").alias("loss_chars"),
        _sha256("loss").alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def stored_tokens(
    spark: SparkSession,
    folder: str,
    tokenizers: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write all documents as token files to `output`, then read back a per-document summary."""
    output = output or work_folder(spark, "tokens")
    vocabulary = tokenizer_file("word_bpe_49k.json", tokenizers)
    token_files.write_token_files(
        read_table(spark, folder, "documents"), output, vocabulary, 2
    )
    stored = token_files.read_token_files(spark, output).withColumn(
        "ids_crc32", crc32("ids")
    )
    with_offsets = token_files.with_corpus_offset(stored.drop("ids"), output)
    return with_offsets.select("doc_id", "start", "n_tokens", "ids_crc32")


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and summarise the result per document."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours (excluding itself) of each vector whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter("vec_id % 20 = 0").selectExpr(
        "vec_id AS query_id", "embedding"
    )
    return vector_search.build_index(embeddings).search(queries)


def best_matching_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 BM25 matches across all documents for each query.

    The queries are the full texts of the documents whose id is divisible by 50.
    """
    documents = read_table(spark, folder, "documents")
    queries = documents.filter("doc_id % 50 = 0").selectExpr(
        "doc_id AS query_id", "text"
    )
    return bm25.bm25_search(documents, queries)


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, then hash its decimal token ids and decoded text."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)
    encoded = bpe.encode_documents(
        read_table(spark, folder, "documents"), ranks, round_trip=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def stratified_shards(spark: SparkSession, folder: str, n_shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, giving shards equal row counts and source mixes.

    `law` identifies this balancing guarantee. Adding a shard reassigns rows, so `grown_shard` is
    null. `size` is the text length in bytes plus 1, with null text treated as empty.
    """
    doc_stats = read_table(spark, folder, "documents").select(
        doc_id(),
        (length(text_bytes()) + 1).cast("bigint").alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        "source",
    )
    return sharding.interleave_into_shards(save_pass(doc_stats), n_shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "cast(null AS int) AS grown_shard",
        "source",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.75 on five-word shingles."""
    return jaccard.near_duplicate_groups(read_table(spark, folder, "documents"))


def manifest_verdicts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Write a manifest of the `expected` documents and verify the `actual` documents against it.

    `proof_sha256` hashes a proof's siblings from the leaf up, left to right on each level.
    """
    doc_manifest = manifest.write_manifest(
        expected, work_folder(expected.sparkSession, "manifest")
    )
    siblings = transform("proof", lambda step: concat(step["left"], step["right"]))
    proof_digest = _sha256(array_join(siblings, "")).alias("proof_sha256")
    return doc_manifest.verify(actual).select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def indexed_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, then hash its binary token ids and decoded text."""
    documents = read_table(spark, folder, "documents")
    vocabulary = tokenizer_file("byte_bpe_50k.json", tokenizers)
    return indexed_bpe.encode_texts(documents, vocabulary, round_trip=True).select(
        "doc_id",
        expr("length(ids) div 4 AS n_tokens"),
        _sha256("ids").alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def periodic_run_digests(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count, its most repetitive run and two digests.

    `runs_sha256` hashes one `start,length,period` line per run, and `collapsed_sha256` hashes the
    collapsed text.
    """

    def format_run(run: Column) -> Column:
        return format_string("%s,%s,%s\n", run["start"], run["length"], run["period"])

    with_runs = periodic_runs.find_periodic_runs(documents)
    return with_runs.withColumn(
        "best", periodic_runs.most_repetitive(col("runs"))
    ).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "best.*",
        expr("1000 * best.length div best.period AS exponent_milli"),
        _sha256(array_join(transform("runs", format_run), "")).alias("runs_sha256"),
        _sha256("collapsed").alias("collapsed_sha256"),
    )
