"""Tests for the files that jobs write on success and on failure. All data is synthetic."""

import logging
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyarrow import parquet
from pyspark.sql.functions import raise_error

from gridorders.config import YEAR_END_2025
from gridorders.plans.orders import orders_newest_first_export
from gridorders.plans.publishing import Destinations, publish, publish_reports
from gridorders.plans.reports import service_order_report
from gridorders.quality.validation import order_validation
from gridorders.sinks.reports import publish_with_marker, write_parquet
from gridorders.sources.parquet import ParquetFiles
from gridorders.sources.schemas import SCHEMAS, SchemaError
from gridorders.sources.tables import Tables
from gridorders.sources.workbooks import Workbooks
from gridorders.storage import checkpoint_to_storage, scratch_tables, shared_folder
from tests.builders import generate_edge_case_tables, sources, collect_tuples


def read_column_in_file_order(folder, column):
    files = sorted(Path(folder).glob("*.parquet"))
    assert len(files) > 1
    return [
        value
        for file in files
        for value in parquet.read_table(file)[column].to_pylist()
    ]


def make_orders_with_same_description(spark, num_orders):
    return sources(
        spark,
        service_orders=[{"order_no": i} for i in range(num_orders)],
        order_notes=[
            {"order_no": i, "description": "ver rede"} for i in range(num_orders)
        ],
    )


def test_both_reports_are_sorted_across_files(spark, many_slices, tmp_path, caplog):
    destinations = Destinations.below(str(tmp_path))
    with caplog.at_level(logging.INFO, "gridorders"):
        publish(
            Tables(spark, make_orders_with_same_description(spark, 50)),
            YEAR_END_2025,
            destinations,
        )
    for folder in (destinations.main, destinations.repeats):
        assert read_column_in_file_order(folder, "order_no") == list(
            reversed(range(50))
        )
    assert Path(destinations.marker).read_bytes() == b""
    assert "publish the reports: done in" in caplog.text


def test_interrupted_publish_leaves_no_marker_and_rerun_recovers(spark, tmp_path):
    def interrupt(folder):
        raise KeyboardInterrupt

    destinations = Destinations.below(str(tmp_path))
    publish_reports(
        spark, make_orders_with_same_description(spark, 9), output=destinations
    )
    new_inputs = make_orders_with_same_description(spark, 2)
    with pytest.raises(KeyboardInterrupt):
        publish(
            Tables(spark, new_inputs),
            YEAR_END_2025,
            destinations,
            after_write=interrupt,
        )
    assert not Path(destinations.marker).exists()

    totals_df = publish_reports(spark, new_inputs, output=destinations)
    assert (
        collect_tuples(totals_df, "row_count", "column_count", "marker_present")
        == [(2, 33, True)] * 2
    )
    assert not list(tmp_path.glob(".*withdrawn"))


def test_failed_write_raises_and_leaves_no_marker(spark, tmp_path):
    marker = tmp_path / "refresh"
    marker.touch()
    failing_df = spark.range(1).select(raise_error("disk on fire").cast("int"))
    outputs = {str(tmp_path / "one"): spark.range(1), str(tmp_path / "two"): failing_df}
    with pytest.raises(Exception, match="disk on fire"):
        publish_with_marker(spark, outputs, str(marker))
    assert not marker.exists()


def test_source_schema_error_preserves_previous_publication(spark, tmp_path):
    (tmp_path / "refresh").touch()
    inputs = sources(spark)
    inputs["area_status"] = inputs["area_status"].drop("status")
    with pytest.raises(SchemaError):
        publish_reports(spark, inputs, output=str(tmp_path))
    assert [entry.name for entry in tmp_path.iterdir()] == ["refresh"]


def test_non_empty_file_is_rejected_as_marker(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    with pytest.raises(ValueError, match="not an empty file"):
        publish_with_marker(
            spark, {str(tmp_path / "one"): spark.range(1)}, str(unrelated_file)
        )
    assert unrelated_file.read_text() == "keep me"


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_parquet_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(
        ValueError, match="notes.txt, which is not part of an earlier output"
    ):
        write_parquet(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize(
    "entry", [".git", "_archive", "part-time", "month=2025-01/_archive"]
)
def test_hidden_and_similar_names_are_not_treated_as_previous_output(
    spark, tmp_path, entry
):
    (tmp_path / entry).mkdir(parents=True)
    with pytest.raises(ValueError, match="not part of an earlier output"):
        write_parquet(
            spark.sql("SELECT 1 AS id, '2025-01' AS month"), str(tmp_path), "month"
        )
    assert (tmp_path / entry).exists()


@pytest.mark.parametrize("job", [service_order_report, orders_newest_first_export])
def test_output_cannot_overwrite_input_table(spark, tmp_path, job):
    inputs = sources(spark, crews=[{"crew_id": 1}])
    folder = str(tmp_path / "our crews")
    inputs["crews"].write.parquet(folder)
    for source in (ParquetFiles(folder), spark.read.parquet(folder)):
        with pytest.raises(ValueError, match="overlaps the input crews"):
            job(spark, {**inputs, "crews": source}, output=folder)
    with pytest.raises(ValueError, match="overlaps the input"):
        write_parquet(spark.read.parquet(folder), folder)
    assert collect_tuples(spark.read.parquet(folder), "crew_id") == [(1,)]


def test_publish_fails_fast_when_folder_has_no_workbooks(spark, tmp_path):
    (tmp_path / "sheets").mkdir()
    inputs = {**sources(spark), "area_status": Workbooks(str(tmp_path / "sheets"))}
    with pytest.raises(ValueError, match="no .xlsx workbook"):
        publish_reports(spark, inputs, output=str(tmp_path / "reports"))
    assert not (tmp_path / "reports").exists()


def test_scratch_tables_are_removed_on_context_exit(spark):
    with scratch_tables(spark) as save:
        (file,) = save(spark.range(3, numPartitions=1)).inputFiles()
        assert Path(urlparse(file).path).exists()
    assert not Path(urlparse(file).path).parents[1].exists()


def test_overlapping_outputs_are_rejected(spark, tmp_path):
    nested_destinations = Destinations(
        f"{tmp_path}/a", f"{tmp_path}/a/b", f"{tmp_path}/refresh"
    )
    with pytest.raises(ValueError, match="overlap"):
        publish_reports(spark, sources(spark), output=nested_destinations)


def test_export_is_sorted_across_files(spark, many_slices, tmp_path):
    times = [datetime(2025, 1, 1) + timedelta(hours=i * 37 % 100) for i in range(100)]
    rows = [{"order_no": i, "created_at": time} for i, time in enumerate(times)]
    orders_newest_first_export(
        spark, sources(spark, service_orders=rows), output=str(tmp_path)
    )
    assert read_column_in_file_order(tmp_path, "sort_position") == list(range(1, 101))
    assert read_column_in_file_order(tmp_path, "created_at") == sorted(
        times, reverse=True
    )


def test_validation_keeps_all_columns_and_overwrites_both_outputs(spark, tmp_path):
    rows_by_table = generate_edge_case_tables(seed=2)
    for _ in range(2):
        result_df = order_validation(
            spark, sources(spark, **rows_by_table), output=str(tmp_path)
        )
        assert result_df.count() == len(rows_by_table["service_orders"])
    columns = list(SCHEMAS["service_orders"])
    assert parquet.read_table(tmp_path / "accepted").column_names == columns
    assert parquet.read_table(tmp_path / "quarantine").column_names == [
        *columns,
        "problems",
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_checkpoints_are_written_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint_to_storage(spark.range(3))
    assert shared_folder(spark).startswith(f"file:{checkpoint_dir}/")
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing and checkpointed_df.count() == 3
    )
