"""Tests for the built-in queries on the sample corpus against reference libraries and brute force."""

from collections import Counter
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from pyarrow import parquet
from tokenizers import Tokenizer

from gridorders.llm import queries
from gridorders.llm.bpe import parse_ranks
from gridorders.llm.documents import tokenizer_file
from tests.llm import test_bm25, test_jaccard, test_repeats
from tests.llm.corpora import sort_rows, collect_sorted_tuples
from tests.llm.test_bpe import tiktoken_encoding


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture
def rows(folder):
    table = parquet.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


def encode_documents(rows, tokenizer_name, eos_id):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in rows:
        yield doc_id, np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, eos_id], "<u4"
        )


def test_packing_is_within_one_percent_of_lower_bound(spark, folder, rows):
    ids = dict(encode_documents(rows, "byte_bpe_50k.json", 0))
    pieces = queries.packed_sequences(spark, folder).collect()
    total_tokens = sum(map(len, ids.values()))
    assert all(
        row.ids_crc32 == crc32(ids[row.doc_id][row.start :][: row.length])
        for row in pieces
    )
    assert sum(row.length for row in pieces) == total_tokens
    assert max(row.offset + row.length for row in pieces) == 2048
    assert len({row.sequence_id for row in pieces}) <= 1.01 * total_tokens / 2048


def test_stored_tokens_match_reference_tokenizer(spark, folder, rows):
    expected, start = [], 0
    for doc_id, ids in encode_documents(rows, "word_bpe_49k.json", 2):
        expected.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert collect_sorted_tuples(queries.stored_tokens(spark, folder)) == sort_rows(
        expected
    )


def test_bpe_round_trip_matches_tiktoken(spark, folder, rows):
    ranks = parse_ranks(Path(tokenizer_file("byte_bpe_50k.tiktoken")).read_text())
    tokenizer, expected = tiktoken_encoding(ranks), []
    for doc_id, text in rows:
        ids = tokenizer.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, folder)) == sort_rows(
        expected
    )


def test_deduplicated_bytes_match_brute_force(spark, folder, rows):
    assert collect_sorted_tuples(
        queries.deduplicated_bytes(spark, folder)
    ) == sort_rows(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in test_repeats.brute_force(rows, 100)
    )


def test_near_duplicate_components_match_brute_force(spark, folder, rows):
    components_df = queries.near_duplicate_components(spark, folder)
    assert collect_sorted_tuples(components_df) == test_jaccard.brute_force(rows)


def test_bm25_top_results_match_brute_force(spark, folder, rows):
    expected = test_bm25.brute_force(
        rows, [row for row in rows if row[0] % 50 == 0], 10
    )
    assert sorted(
        collect_sorted_tuples(queries.best_matching_documents(spark, folder))
    ) == list(expected)


def test_nearest_neighbor_recall_is_at_least_90_percent(spark, folder):
    table = parquet.read_table(f"{folder}/embeddings.parquet").sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    expected = set()
    for query_idx in np.flatnonzero(ids % 20 == 0):
        ranked_ids = ids[
            np.argsort(-(vectors * vectors[query_idx]).sum(axis=1), kind="stable")
        ]
        expected.update(
            (ids[query_idx], neighbor_id)
            for neighbor_id in ranked_ids[ranked_ids != ids[query_idx]][:20]
        )
    actual = collect_sorted_tuples(
        queries.nearest_embeddings(spark, folder), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_shards_cover_all_documents_with_equal_counts(spark, folder, rows):
    sharded_rows = queries.stratified_shards(spark, folder).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode())) for doc_id, text in rows
    ]
    assert sorted(row[:3] for row in sharded_rows) == expected
    assert Counter(row.shard for row in sharded_rows) == dict.fromkeys(
        range(8), len(rows) / 8
    )
