"""Exact BM25 top-k search: a stored inverted index per shard, weighted by corpus-wide statistics.

The corpus is read and indexed once, into a table with one row per shard. A search packs its queries
into blocks, one row per block, and cross joins the blocks with the shards. Tasks read both sides
from shared storage, so neither is shuffled, broadcast or collected. A pilot pass searches an eighth
of the shards, and each query's k-th score becomes its initial threshold for the remaining shards.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    expr,
    lit,
    log1p,
    pmod,
    when,
    xxhash64,
)

from gridorders.llm.arrays import (
    Batches,
    counted,
    find,
    hash_values,
    columns_to_numpy,
    parent_indices,
    rebatch,
    run_offsets,
)
from gridorders.llm.documents import (
    BATCH_BYTES,
    doc_id,
    map_batches,
    run_frugally,
    sanitized_text,
)
from gridorders.llm.top_k import (
    BLOCK_BYTES,
    HITS_SCHEMA,
    TopKHits,
    merge_hits,
    rank_hits,
)
from gridorders.llm.wand import IMPACT_UNIT, WEIGHT_UNIT, PostingLists, ShardIndex
from gridorders.llm.words import split_alphanumeric_words
from gridorders.operators.joins import lookup
from gridorders.storage import save_pass, scratch_tables, session_setting

SHARD_BYTES = 32 << 20

_SHARDS_PER_PILOT = 8
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHARD_SCHEMA = (
    "n_documents bigint, n_words bigint, doc_ids binary, terms binary, holders binary,"
    " documents binary, counts binary"
)
_QUERY_BLOCK_SCHEMA = (
    "block bigint, query_ids binary, floors binary, query_offsets binary, query_terms binary,"
    " vocabulary binary, weights binary"
)
_BYTES_PER_TERM, _BYTES_PER_HIT = 16, 16


def _pack_integers(values: np.ndarray) -> list[bytes]:
    """Serialize integers as a one-row column: data in the narrowest dtype, then the dtype code."""
    fits_uint32 = values.min(initial=0) >= 0 and values.max(initial=0) < 2**32
    dtype = (
        np.min_scalar_type(values.max(initial=0)) if fits_uint32 else np.dtype(np.int64)
    )
    return [values.astype(dtype).tobytes() + dtype.str.encode()]


def _unpack_integers(row: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    buffers = (row[name][0].as_py() for name in names)
    return [
        np.frombuffer(memoryview(buffer)[:-3], buffer[-3:].decode())
        for buffer in buffers
    ]


def _single_row_batches(batches: Batches) -> Batches:
    return (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))


def _build_partial_postings(shard: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    row_offset = 0
    for batch in rebatch([shard], "text", BATCH_BYTES):
        words = split_alphanumeric_words(batch["text"])
        terms, word_to_term = np.unique(
            hash_values(words.distinct).view("i8"), return_inverse=True
        )
        pairs, counts = counted(
            word_to_term.take(words.codes) << 32 | parent_indices(words.offsets)
        )
        yield terms.take(pairs >> 32), row_offset + pairs.astype(
            np.int32
        ), counts.astype(np.int32)
        row_offset += batch.num_rows


def build_postings(shard: pa.RecordBatch) -> PostingLists:
    """Build posting lists from the `text` column, with hashed terms and documents as row indices."""
    columns = [
        np.concatenate(column) for column in zip(*_build_partial_postings(shard))
    ]
    term_order = np.argsort(columns[0], kind="stable")
    terms, documents, counts = (columns.pop(0).take(term_order) for _ in range(3))
    offsets = run_offsets(terms)
    return PostingLists(terms[offsets[:-1]], np.diff(offsets), documents, counts)


def _index_shards(batches: Batches, shard_bytes: int) -> Batches:
    for shard in rebatch(batches, "text", shard_bytes):
        lists = build_postings(shard)
        stats = {"n_documents": [shard.num_rows], "n_words": [int(lists.counts.sum())]}
        arrays = {"doc_ids": shard["doc_id"].to_numpy(), **lists._asdict()}
        yield pa.record_batch(
            stats | {name: _pack_integers(values) for name, values in arrays.items()}
        )


def _count_document_frequencies(batches: Batches) -> Batches:
    for shard in _single_row_batches(batches):
        terms, doc_freqs = _unpack_integers(shard, "terms", "holders")
        yield pa.record_batch(
            {"term": terms.astype(np.int64), "n": doc_freqs.astype(np.int64)}
        )


def _extract_query_terms(batches: Batches) -> Batches:
    for batch in rebatch(batches, "text", BATCH_BYTES):
        terms, query_counts, rows, _ = build_postings(batch)
        yield pa.record_batch(
            {"query_id": batch[0].take(rows), "term": terms.repeat(query_counts)}
        )


def _weight_query_terms(index: DataFrame, queries: DataFrame, n_docs: int) -> DataFrame:
    """Return each query's terms that occur in the corpus, with their IDF weights."""
    query_texts = queries.select(
        expr("bigint(query_id) AS query_id"), sanitized_text()
    ).dropna()
    query_terms = map_batches(
        query_texts, _extract_query_terms, "query_id bigint, term bigint"
    ).distinct()
    doc_freqs = map_batches(
        index.select("terms", "holders"),
        _count_document_frequencies,
        "term bigint, n bigint",
    )
    matched = lookup(
        query_terms,
        doc_freqs.groupBy("term").agg(F.sum("n").alias("n")),
        ["term"],
        "inner",
    )
    idf = log1p((n_docs - col("n") + 0.5) / (col("n") + 0.5))
    return matched.select("query_id", "term", F.ceil(idf / WEIGHT_UNIT).alias("weight"))


def _pack_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("query_id", "ascending"), ("term", "ascending")])
    query_ids, thresholds, terms, weights = columns_to_numpy(
        rows, "query_id", "floor", "term", "weight"
    )
    offsets = run_offsets(query_ids)
    vocabulary, first_indices, codes = np.unique(
        terms, return_index=True, return_inverse=True
    )
    return pa.table(
        {
            "block": rows["block"][:1],
            "query_ids": _pack_integers(query_ids[offsets[:-1]]),
            "floors": _pack_integers(thresholds[offsets[:-1]]),
            "query_offsets": _pack_integers(offsets),
            "query_terms": _pack_integers(codes),
            "vocabulary": _pack_integers(vocabulary),
            "weights": _pack_integers(weights[first_indices]),
        }
    )


def _block_count(weighted_terms: DataFrame, k: int, block_bytes: int) -> int:
    n_terms, n_queries = weighted_terms.agg(
        count("*"), approx_count_distinct("query_id")
    ).first()
    return max(
        1,
        ceil(
            (_BYTES_PER_TERM * n_terms + _BYTES_PER_HIT * k * n_queries) / block_bytes
        ),
    )


def _build_query_blocks(weighted_terms: DataFrame, n_blocks: int) -> DataFrame:
    bucketed = weighted_terms.withColumn(
        "block", pmod(xxhash64("query_id"), lit(n_blocks))
    )
    return bucketed.groupBy("block").applyInArrow(
        lambda group: run_frugally(_pack_block, group), _QUERY_BLOCK_SCHEMA
    )


def _gains(
    lists: PostingLists, weights: np.ndarray, mean_length: float, k1: float, b: float
) -> np.ndarray:
    """Compute each posting's score contribution from corpus-wide `weights` and `mean_length`."""
    length_norms = k1 * (
        1 - b + b * np.bincount(lists.documents, lists.counts) / mean_length
    )
    impacts = np.ceil(
        lists.counts / (length_norms.take(lists.documents) + lists.counts) / IMPACT_UNIT
    )
    return (weights.repeat(lists.holders) * impacts).astype(np.int64)


def _search_pair(
    pair: pa.RecordBatch, top_hits: TopKHits, docs_searched: int, **scoring: float
) -> None:
    lists = PostingLists(*_unpack_integers(pair, *PostingLists._fields))
    doc_ids, vocabulary, term_weights = _unpack_integers(
        pair, "doc_ids", "vocabulary", "weights"
    )
    matched, list_indices = find(lists.terms, vocabulary)
    term_to_list = np.full(len(vocabulary), -1)
    weights = np.zeros(len(lists.terms))
    term_to_list[matched], weights[list_indices] = list_indices, term_weights[matched]
    index = ShardIndex(
        doc_ids.astype(np.int64),
        lists,
        _gains(lists, weights, **scoring),
        docs_searched,
    )

    thresholds, offsets, terms = _unpack_integers(
        pair, "floors", "query_offsets", "query_terms"
    )
    for query_index, query_lists in enumerate(
        np.split(term_to_list.take(terms), offsets[1:-1])
    ):
        index.search(
            query_lists[query_lists >= 0],
            top_hits,
            query_index,
            int(thresholds[query_index]),
        )


def _search_pairs(
    batches: Batches, k: int, searched_before: int, **scoring: float
) -> Batches:
    """Search each (shard, query block) pair, reusing a block's thresholds across shards."""
    hits_by_block, docs_searched = {}, Counter()
    for pair in _single_row_batches(batches):
        block = pair["block"][0].as_py()
        if block not in hits_by_block:
            hits_by_block[block] = TopKHits(*_unpack_integers(pair, "query_ids"), k)
        _search_pair(
            pair,
            hits_by_block[block],
            searched_before + docs_searched[block],
            **scoring,
        )
        docs_searched[block] += pair["n_documents"][0].as_py()
    yield from (hits.as_batch() for hits in hits_by_block.values())


def index_documents(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build an inverted index with one row per `shard_bytes` of text. Save it before searching.

    Terms are lowercased runs of letters and digits. Shards are independent, so an index of new
    documents can be appended to an existing one. Texts are never truncated; null and empty texts
    have no terms. Rows with a null id are dropped, and rows with duplicate ids are indexed as
    separate documents. Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(doc_id(), sanitized_text()).filter("doc_id IS NOT NULL")
    return map_batches(texts, _index_shards, _SHARD_SCHEMA, shard_bytes=shard_bytes)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the top `k` documents in a stored `index` for each query (`query_id`, `text`).

    Returns `query_id`, `rank` (1-based), `doc_id` and `score`; ties are broken by ascending id.
    Each distinct query term contributes idf * (k1 + 1) * f / (f + k1 * (1 - b + b * length / mean
    length)), where f is its frequency in the document and idf = ln(1 + (N - n + 0.5) / (n + 0.5))
    for a term in n of N documents. Both factors are quantized to 20 fractional bits. Shard and
    query block sizes do not affect the result.

    A document must share a term with the query, so null and empty texts never match, although such
    documents count towards N. If either input is empty, no rows are returned. Queries with a null
    id are dropped, and queries with the same id are merged into one with the union of their terms.
    """
    is_pilot = pmod(xxhash64("doc_ids"), lit(_SHARDS_PER_PILOT)) == 0
    count_cols = col("n_documents"), when(is_pilot, col("n_documents")), col("n_words")
    n_docs, n_pilot_docs, n_words = (
        total or 0 for total in index.agg(*map(F.sum, count_cols)).first()
    )
    options = {
        "k": k,
        "mean_length": n_words / n_docs if n_words else 1.0,
        "k1": k1,
        "b": b,
    }
    # Limit the Arrow batch size so that a worker receives one shard at a time.
    batch_limit = session_setting(
        index.sparkSession, _ARROW_BATCH_BYTES, str(BATCH_BYTES)
    )
    with batch_limit, scratch_tables(index.sparkSession) as save:
        weighted_terms = save(_weight_query_terms(index, queries, n_docs))
        n_blocks = _block_count(weighted_terms, k, block_bytes)

        def search_shards(
            shards: DataFrame, query_terms: DataFrame, docs_searched: int
        ) -> DataFrame:
            pairs = shards.join(
                save(_build_query_blocks(query_terms, n_blocks)).hint(
                    "shuffle_replicate_nl"
                )
            )
            return map_batches(
                pairs,
                _search_pairs,
                HITS_SCHEMA,
                searched_before=docs_searched,
                **options,
            )

        pilot_hits = search_shards(
            index.filter(is_pilot), weighted_terms.withColumn("floor", lit(0)), 0
        )
        pilot_hits = save(merge_hits(pilot_hits, k))
        thresholds = pilot_hits.selectExpr(
            "query_id", f"bigint(-get(hits, {k - 1}).loss) AS floor"
        )
        with_thresholds = lookup(weighted_terms, thresholds, ["query_id"]).fillna(
            0, "floor"
        )
        hits = rank_hits(
            search_shards(index.filter(~is_pilot), with_thresholds, n_pilot_docs).union(
                pilot_hits
            ),
            k,
        )
        score = (col("score") * (WEIGHT_UNIT * IMPACT_UNIT * (k1 + 1))).alias("score")
        return save_pass(
            hits.select("query_id", "rank", col("id").alias("doc_id"), score)
        )


def bm25_search(
    documents: DataFrame,
    queries: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    **options: float,
) -> DataFrame:
    """Index `documents` into a scratch table, then run `search_index` with the given `options`."""
    with scratch_tables(documents.sparkSession) as save:
        return search_index(
            save(index_documents(documents, shard_bytes)), queries, **options
        )
