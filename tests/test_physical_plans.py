"""Tests for the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count, spark_partition_id

from gridorders.analytics.equipment import impact_at_order_time
from gridorders.analytics.monitoring import priority_open_orders
from gridorders.config import YEAR_END_2025
from gridorders.incremental.extract import StoredExtract
from gridorders.operators.joins import lookup, lookup_optional
from gridorders.plans import steps
from gridorders.plans.extract import service_order_extract
from gridorders.plans.impact import equipment_impact_totals
from gridorders.plans.notes import note_categories
from gridorders.sources.catalog import CatalogTable
from gridorders.sources.schemas import VERSION_KEY
from gridorders.sources.tables import Tables, parquet_folder_sources
from gridorders.streaming.interruptions import InterruptionBursts
from gridorders.streaming.notes import RepeatedDescriptions
from tests.builders import collect_multiset

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(settings, capsys):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(plan_of, monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


@pytest.fixture
def folder(data_dir):
    return data_dir / "sf0.001"


def test_report_needs_no_python_udfs_nested_loop_joins_or_broadcasts(
    spark, folder, settings, plan_of
):
    settings(NO_BROADCASTS)
    plan = plan_of(steps.main_report_in_portuguese(spark, folder))
    assert not re.search("Python|Arrow|Cartesian|Broadcast|SinglePartition", plan)
    assert len(re.findall(r"FileScan.*order_notes", plan)) == 1


def test_order_filters_are_pushed_down(spark, folder, plan_of):
    plan = plan_of(service_order_extract(spark, folder))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(created_at.*In\(subtype", plan
    )


def test_impact_window_filter_is_pushed_down_for_string_dates(spark, folder, plan_of):
    plan = plan_of(equipment_impact_totals(spark, folder))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(reference_date,2025-10-02\)", plan
    )


def test_unused_columns_are_pruned(spark, folder, plan_of):
    assert "execution_note" not in plan_of(note_categories(spark, folder))


def test_every_ranking_window_applies_group_limit_before_shuffle(
    spark, folder, plan_of
):
    plan = plan_of(priority_open_orders(spark, folder))
    limits = re.findall(r"WindowGroupLimit .*, Partial", plan)
    assert limits and len(limits) == len(re.findall(r"Window \[", plan))


def test_bucketing_notes_by_version_key_avoids_one_shuffle(
    spark, folder, settings, plan_of
):
    settings(NO_BROADCASTS)
    Tables(spark, folder)["order_notes"].write.bucketBy(8, *VERSION_KEY).saveAsTable(
        "notes"
    )
    bucketed_sources = {
        **parquet_folder_sources(folder),
        "order_notes": CatalogTable("notes"),
    }
    baseline_shuffles, bucketed_shuffles = (
        plan_of(service_order_extract(spark, sources)).count("Exchange")
        for sources in (folder, bucketed_sources)
    )
    assert bucketed_shuffles == baseline_shuffles - 1


def test_null_join_keys_do_not_cause_partition_skew(spark, settings, many_slices):
    settings(NO_BROADCASTS)
    df = spark.range(8000).selectExpr("id", "if(id % 10 = 0, id, NULL) AS key")
    joined_df = lookup_optional(
        df, df.selectExpr("key", "id AS value"), "key", salt="id"
    )
    assert max(collect_multiset(joined_df.select(spark_partition_id())).values()) < 1200


def test_lookup_against_aggregate_uses_skew_join(spark, settings, plan_of):
    settings(
        {
            **NO_BROADCASTS,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 1) AS key", "id"
    )
    joined_df = lookup(df, df.groupBy("key").agg(count("*")), ["key"])
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("job", [impact_at_order_time])
def test_largest_table_is_scanned_once(spark, folder, written_plans, plan_of, job):
    final_plan = plan_of(job(spark, folder))
    assert "".join(written_plans).count("interruptions.parquet") == 1
    assert "interruptions.parquet" not in final_plan


def test_small_merge_pushes_key_filters_into_all_large_scans(
    spark, folder, tmp_path, written_plans
):
    tables = Tables(spark, folder)
    extract = StoredExtract(spark, str(tmp_path), YEAR_END_2025)
    extract.create(tables)
    extract.merge(tables, tables["service_orders"].limit(20))
    scans = re.findall(r"FileScan.*", written_plans[-1])
    large_scans = [
        scan for scan in scans if not re.search("scratch-|code_lists|localities", scan)
    ]
    assert len(large_scans) == 8 and all(
        re.search(r"PushedFilters: .*In\(", scan) for scan in large_scans
    )


@pytest.mark.parametrize(
    ("kind", "pushed"),
    [
        (RepeatedDescriptions, r"In\(digest"),
        (InterruptionBursts, r"GreaterThanOrEqual\(ended_at"),
    ],
)
def test_small_batch_scans_stored_state_once_with_pushed_filter(
    spark, folder, tmp_path, written_plans, kind, pushed
):
    job = kind(spark, str(tmp_path))
    df = Tables(spark, folder)[kind.inputs[0]]
    for version, batch_df in enumerate([df, df.limit(50), df.limit(20)]):
        written_plans.clear()
        job.merge(job.prepare(batch_df), version)
    (scan,) = re.findall(r"FileScan.*versions-.*", "".join(written_plans))
    assert re.search(f"PushedFilters: .*{pushed}", scan)
