"""Preprocess raw documents into packed training sequences.

The pipeline filters toxic documents, keeps one document per near-duplicate cluster, removes
repeated substrings, and packs the result into sequences of 2,048 tokens.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns. Every stage processes texts without
truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from gridorders.llm.documents import tokenizer_file
from gridorders.llm.jaccard import remove_near_duplicates
from gridorders.llm.packing import split_into_pieces, pack_pieces
from gridorders.llm.queries import read_table, train_toxicity_model
from gridorders.llm.repeats import deduplicate_substrings
from gridorders.llm.toxicity import remove_toxic_documents
from gridorders.storage import save_pass, scratch_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and labels in `sf_dir` and drop toxic `docs`.

    Null text is scored as an empty string, and duplicate rows get the same prediction. If no
    document is labelled toxic, all rows are kept. Class balance does not matter, but an error is
    raised if the classifier rejects most documents labelled clean. Empty input returns no rows.
    """
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return remove_toxic_documents(docs, train_toxicity_model(corpus, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Documents match at a Jaccard similarity threshold of 0.75 on five-word shingles. Documents
    without words match nothing. Rows with the same id and text are deduplicated. A null id is kept
    only if its cluster has no non-null id. Empty input returns no rows.
    """
    return remove_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all but the first occurrence of each substring of at least 100 bytes.

    Documents whose entire text is removed are dropped. Null, empty and short texts are unchanged.
    Rows with the same id and text are not matched against each other. Empty input returns no rows.
    """
    return deduplicate_substrings(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and position in a packed sequence.

    All rows are packed, including duplicates; null or empty text yields only the end token. Columns
    other than `doc_id` and `text` are ignored. Empty input returns no rows.
    """
    chunks = split_into_pieces(docs, tokenizer_file("byte_bpe_50k.json"))
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in `sf_dir`, materialising each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as save:
        for _, stage in cleaning_stages:
            docs = save(stage(spark, docs, sf_dir))
        return save_pass(final_stage(spark, docs, sf_dir))
