"""Tests for stratified sharding: equal-sized shards that preserve the source distribution."""

from collections import Counter
from fractions import Fraction
from itertools import groupby
from zlib import crc32

import pytest
from pyspark.sql.functions import lit, xxhash64

from gridorders.llm.queries import stratified_shards
from gridorders.llm.sharding import interleave_into_shards, write_shards
from gridorders.operators.rows import row_hash
from tests.llm.corpora import (
    documents,
    sort_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)

SOURCES = {"hot": 1203, "books": 500, "code": 77, None: 40, "rare": 8, "single": 1}


def make_corpus(spark, count=None):
    sources = [source for source, size in SOURCES.items() for _ in range(size)]
    # A third of the rows have a null ID and text, making them exact duplicates within a source.
    rows = [
        (i, f"t{i}", name) if i % 3 else (None, None, name)
        for i, name in enumerate(sources)
    ]
    df = spark.createDataFrame(
        rows[:count], "doc_id bigint, text string, source string"
    )
    return with_conflicting_columns(df.selectExpr("*", "map('k', doc_id) AS notes"))


@pytest.mark.parametrize("shards", [1, 7])
def test_shards_and_slot_ranges_preserve_source_distribution(
    spark, many_slices, shards
):
    corpus_df = make_corpus(spark)
    sharded_df = interleave_into_shards(corpus_df, shards)
    assert collect_sorted_tuples(
        sharded_df.drop("shard", "slot")
    ) == collect_sorted_tuples(corpus_df.drop("shard", "slot"))
    rows = sharded_df.orderBy("slot").collect()
    total = sum(SOURCES.values())
    for shard in range(shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(len(shard_rows) - total / shards) < 1
        for window in (shard_rows, shard_rows[20:120]):
            source_counts = Counter(row.source for row in window)
            for source, size in SOURCES.items():
                share = size / total
                assert abs(
                    source_counts[source] - share * len(window)
                ) <= 1 + share * len(SOURCES)


def test_slots_match_reference_interleaving(spark, many_slices):
    df = make_corpus(spark).select("doc_id", "text", "source")
    hashed = df.select("*", row_hash(df, 5), xxhash64(lit(5), "source")).collect()
    keyed_rows = []
    for source, size in SOURCES.items():
        shuffled = sorted(
            (row for row in hashed if row.source == source), key=lambda row: row[3]
        )
        phase = Fraction(2 * (shuffled[0][4] % 2**20) + 1, 2**21)
        keyed_rows += [
            ((rank + phase) / size, row[:3]) for rank, row in enumerate(shuffled)
        ]
    indexed_rows = enumerate(row for _, row in sorted(keyed_rows))
    shards = groupby(indexed_rows, key=lambda item: item[0] * 8 // len(hashed))
    expected = [
        (*row, shard, slot)
        for shard, group in shards
        for slot, (_, row) in enumerate(group)
    ]
    assert collect_sorted_tuples(interleave_into_shards(df, 8, seed=5)) == sort_rows(
        expected
    )


def test_null_empty_and_very_long_texts_are_measured_in_bytes(spark, tmp_path):
    long_text = "é" * 1_000_000
    df = documents(spark, [(1, None), (2, ""), (3, long_text)]).withColumn(
        "source", lit("web")
    )
    df.write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_sorted_tuples(
        stratified_shards(spark, str(tmp_path)), "doc_id", "size", "text_crc32"
    )
    assert actual == [(1, 1, 0), (2, 1, 0), (3, 2_000_001, crc32(long_text.encode()))]


def test_order_depends_on_seed_but_not_partitioning(spark):
    baseline, repartitioned, reseeded = (
        collect_sorted_tuples(
            interleave_into_shards(
                make_corpus(spark).repartition(num_partitions), 8, seed=seed
            )
        )
        for num_partitions, seed in [(1, 0), (6, 0), (1, 1)]
    )
    assert baseline == repartitioned != reseeded


def test_shuffles_rows_differing_only_in_map_or_variant_columns(spark):
    columns = (
        "'web' AS source",
        "map('k', id) AS notes",
        "parse_json(string(id)) AS `raw.json`",
    )
    sharded_df = interleave_into_shards(spark.range(50).selectExpr(*columns), 1)
    slots = [
        slot
        for _, slot in collect_sorted_tuples(sharded_df.selectExpr("notes.k", "slot"))
    ]
    assert sorted(slots) == list(range(50)) != slots


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_rows_than_shards(spark, count):
    assignments = collect_sorted_tuples(
        interleave_into_shards(make_corpus(spark, count), 8), "shard", "slot"
    )
    assert len(set(assignments)) == count and all(slot == 0 for _, slot in assignments)


def test_output_is_partitioned_by_shard(spark, tmp_path):
    sharded_df = interleave_into_shards(
        spark.range(40).selectExpr("id", "id % 2 AS source"), 4
    )
    write_shards(sharded_df, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out" / "shard=3")).count() == 10
