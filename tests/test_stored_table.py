"""Tests for VersionedTable, using a dictionary as the reference model."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from gridorders.sinks.stored_table import VersionedTable
from tests.builders import collect_multiset, make_df, collect_tuples

COLUMNS = "key bigint, value string"


@pytest.fixture
def stored(spark, tmp_path):
    schema = {"key": "bigint", "value": "string"}
    return VersionedTable(
        spark, str(tmp_path / "table"), schema, ["key"], max_change_parts=2
    )


def test_new_table_is_empty(stored):
    assert stored.version() == -1
    assert stored.read().columns == ["key", "value"] and stored.read().isEmpty()


@pytest.mark.parametrize("bulk_rows", [5, 30_000])
def test_minor_and_major_compaction_preserve_changes(spark, stored, bulk_rows):
    rng = random.Random(5)
    expected = {key: str(rng.random()) for key in range(bulk_rows)}
    stored.upsert(0, make_df(spark, COLUMNS, expected.items()))
    for version in range(1, 7):
        changed_keys = rng.sample([None, *range(8)], 5)
        upserts = {key: rng.choice([None, f"v{version}"]) for key in changed_keys[:3]}
        existing_df = stored.rows_matching(
            make_df(spark, "key bigint", [(key,) for key in changed_keys])
        )
        assert dict(collect_tuples(existing_df)) == {
            key: expected.pop(key) for key in changed_keys if key in expected
        }
        stored.replace(version, existing_df, make_df(spark, COLUMNS, upserts.items()))
        expected |= upserts
    assert collect_multiset(stored.read()) == dict.fromkeys(expected.items(), 1)

    base_was_rewritten = any(
        "versions-0-to-0" in folder for folder in stored.unused_folders()
    )
    assert base_was_rewritten == (bulk_rows == 5)


def test_failed_write_preserves_previous_state(spark, stored):
    stored.upsert(0, make_df(spark, COLUMNS, [(1, "old")]))
    failing_df = spark.range(1).select(
        col("id").alias("key"), raise_error("stop").alias("value")
    )
    with pytest.raises(Exception, match="stop"):
        stored.upsert(1, failing_df)
    assert collect_tuples(stored.read()) == [(1, "old")]
    stored.upsert(1, make_df(spark, COLUMNS, [(1, "new")]))
    assert collect_tuples(stored.read()) == [(1, "new")]


def test_uncommitted_files_are_ignored(spark, stored, tmp_path):
    stored.upsert(0, make_df(spark, COLUMNS, [(1, "old")]))
    orphan = tmp_path / "table" / "versions-1-to-1-abc"
    spark.sql("SELECT 1L key, 'lost' value, 1L _version, false _deleted").write.parquet(
        str(orphan)
    )
    assert collect_tuples(stored.read()) == [(1, "old")]
    assert list(map(Path, stored.unused_folders())) == [orphan]


def test_replay_ignores_latest_version_and_rejects_older_versions(spark, stored):
    stored.upsert(3, make_df(spark, COLUMNS, [(1, "first")]))
    stored.upsert(3, make_df(spark, COLUMNS, [(1, "again")]))
    assert collect_tuples(stored.read()) == [(1, "first")]
    with pytest.raises(ValueError, match="already at version 3"):
        stored.upsert(0, make_df(spark, COLUMNS, []))
