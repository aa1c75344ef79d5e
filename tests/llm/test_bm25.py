"""Test sharded block-max WAND against brute-force BM25 scoring."""

from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import col

from gridorders.llm.bm25 import (
    bm25_search,
    index_documents,
    build_postings,
    search_index,
)
from gridorders.llm.top_k import TopKHits
from gridorders.llm.wand import IMPACT_UNIT, ShardIndex
from tests.llm.corpora import (
    generate_edge_case_rows,
    documents,
    generate_text,
    collect_sorted_tuples,
)
from tests.llm.wand_loop import Cursor, wand_loop


def terms(text):
    simple_lower_case = "".join(char.lower()[0] for char in text or "")
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", simple_lower_case)


def brute_force(rows, queries, k, k1=1.2, b=0.75):
    docs = [
        (doc_id, Counter(terms(text))) for doc_id, text in rows if doc_id is not None
    ]
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    avg_doc_length = sum(term_freqs.total() for _, term_freqs in docs) / len(docs)
    for query_id in sorted({query_id for query_id, _ in queries} - {None}):
        query_terms = {t for i, text in queries if i == query_id for t in terms(text)}
        scored = []
        for doc_id, term_freqs in docs:
            length_norm = k1 * (1 - b + b * term_freqs.total() / avg_doc_length)
            score = 0
            for term in sorted(query_terms & term_freqs.keys()):
                idf = log(
                    1 + (len(docs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
                )
                score += (
                    idf * (k1 + 1) * term_freqs[term] / (term_freqs[term] + length_norm)
                )
            scored += [(-score, doc_id)] if score else []
        for rank, (neg_score, doc_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, doc_id, pytest.approx(-neg_score, rel=1e-4)


def search(spark, rows, queries, **options):
    queries_df = documents(spark, queries).withColumnRenamed("doc_id", "query_id")
    return sorted(
        collect_sorted_tuples(
            bm25_search(documents(spark, rows), queries_df, **options)
        )
    )


def test_results_match_brute_force_regardless_of_sharding(spark, chance):
    rows = generate_edge_case_rows(chance, 250) + [
        (700 - i, "Tied, «tied» and ÉQUAL") for i in range(30)
    ]
    queries = rows[::7] + [
        (900, "équal"),
        (901, "new"),
        (902, "ba"),
        (902, "Zé!"),
        (None, "ba"),
    ]
    baseline = search(spark, rows, queries, k=7)
    assert baseline == list(brute_force(rows, queries, 7))
    assert baseline == search(
        spark, rows, queries, k=7, shard_bytes=20_000, block_bytes=40_000
    )


def test_corpus_is_scanned_once_across_query_blocks(spark, chance):
    rows = [(i, generate_text(chance, 40)) for i in range(200)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    corpus = documents(spark, rows).select("doc_id", "text")
    queries = corpus.withColumnRenamed("doc_id", "query_id")
    hits = bm25_search(
        corpus.mapInArrow(count_rows, corpus.schema), queries, block_bytes=5000
    )
    assert hits.count() == 2000 and rows_read.value == 200


def test_stored_index_is_searchable_after_appends(spark, chance, tmp_path):
    rows = [(i, generate_text(chance, 30)) for i in range(120)] + [
        (-1, None),
        (2**40, " ... "),
    ]
    for batch in rows[:70], rows[70:120], rows[120:]:
        index_documents(documents(spark, batch)).write.parquet(
            str(tmp_path), mode="append"
        )
    queries = documents(spark, rows[::9]).withColumn("query_id", col("doc_id"))
    hits = search_index(spark.read.parquet(str(tmp_path)), queries, k=4, k1=2.0, b=0.3)
    assert sorted(collect_sorted_tuples(hits)) == list(
        brute_force(rows, rows[::9], 4, k1=2.0, b=0.3)
    )


@pytest.mark.parametrize("words", [4, 150])
def test_pruning_skips_most_postings_without_changing_results(words):
    rng = np.random.default_rng(1)
    num_docs = 6000
    total_postings = 0

    def make_zipf_texts(count, length):
        ranks = (rng.zipf(1.2, length) % 5000 for _ in range(count))
        return pa.record_batch(
            {"text": [" ".join(map(str, term_ranks)) for term_ranks in ranks]}
        )

    postings = build_postings(make_zipf_texts(num_docs, 120))
    impacts = np.ceil(postings.counts / (postings.counts + 1.2) / IMPACT_UNIT)
    idf = np.ceil(
        1000 * np.log1p((num_docs - postings.holders + 0.5) / (postings.holders + 0.5))
    )
    term_scores = (idf.repeat(postings.holders) * impacts).astype(np.int64)
    index = ShardIndex(np.arange(num_docs), postings, term_scores, searched_before=0)
    for _ in range(20):
        query_mask = np.isin(
            postings.terms, build_postings(make_zipf_texts(1, words)).terms
        )
        top_k = TopKHits([0], 10)
        index.search(np.flatnonzero(query_mask), top_k, 0)
        scores = np.bincount(
            postings.documents, term_scores * query_mask.repeat(postings.holders)
        )
        assert top_k.ids[0].tolist() == np.argsort(-scores, kind="stable")[:10].tolist()
        assert top_k.scores[0].tolist() == scores[top_k.ids[0]].tolist()
        total_postings += postings.holders[query_mask].sum()
    assert index.effort.postings_read < total_postings / 2
    assert index.effort.fully_scored < 0.9 * index.effort.pivots < 20 * num_docs / 3


def test_windowed_search_matches_reference_wand(chance):
    postings = build_postings(
        pa.record_batch({"text": [generate_text(chance, 12) for _ in range(9000)]})
    )
    # Use few distinct scores to produce many ties.
    term_scores = (20 - np.log2(postings.holders).astype(int)).repeat(
        postings.holders
    ) * postings.counts
    index = ShardIndex(np.arange(9000), postings, term_scores, searched_before=0)
    indices_by_term = np.split(np.arange(len(term_scores)), np.cumsum(postings.holders))
    for num_terms in 1, 2, 5, 30:
        query_terms = np.unique(
            chance.choices(range(len(postings.terms)), postings.holders, k=num_terms)
        )
        index.search(query_terms, top_k := TopKHits([0], 10), 0)
        cursors = [
            Cursor(
                postings.documents[indices_by_term[i]].tolist(),
                term_scores[indices_by_term[i]],
            )
            for i in query_terms
        ]
        expected = [
            {"loss": neg_score, "id": doc_id}
            for neg_score, doc_id in wand_loop(cursors, 10)
        ]
        assert top_k.as_batch()["hits"].to_pylist() == [expected]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ... ")]])
def test_corpus_without_terms_returns_no_hits(spark, rows):
    assert search(spark, rows, [(1, "anything"), (2, None)]) == []
