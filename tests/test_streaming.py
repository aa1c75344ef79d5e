"""Test that each streaming job matches its DuckDB query despite out-of-order data and restarts."""

import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException

from gridorders.sources.schemas import SchemaError
from gridorders.streaming import sql
from gridorders.streaming.interruptions import DailyImpact, InterruptionBursts
from gridorders.streaming.job import read_parquet_stream
from gridorders.streaming.notes import EnrichedNotes, RepeatedDescriptions
from gridorders.streaming.orders import FirstResponses, LatestOrders
from tests.builders import (
    make_arrow_table,
    generate_edge_case_tables,
    table,
    collect_tuples,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql

ROWS = generate_edge_case_tables(seed=4)

STATEMENTS = {
    LatestOrders: sql.LATEST_ORDERS,
    FirstResponses: sql.FIRST_RESPONSES,
    EnrichedNotes: sql.ENRICHED_NOTES,
    RepeatedDescriptions: sql.REPEATED_DESCRIPTIONS,
    DailyImpact: sql.DAILY_IMPACT,
    InterruptionBursts: sql.INTERRUPTION_BURSTS,
}


class Inbox:
    """A landing directory for the files of one streaming input."""

    def __init__(self, spark, parent_dir, name):
        self.name = name
        self.folder = parent_dir / f"arriving-{name}"
        self.folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self.folder), name, files_per_batch=1
        )

    def deliver(self, rows):
        file_index = len(list(self.folder.iterdir()))
        parquet.write_table(
            make_arrow_table(self.name, rows), self.folder / f"{file_index}.parquet"
        )
        return self.stream


@pytest.mark.parametrize("kind", STATEMENTS)
def test_crash_after_commit_preserves_exactly_once_results(spark, tmp_path, kind):
    inboxes = [Inbox(spark, tmp_path, name) for name in kind.inputs]
    static_dfs = [table(spark, name, ROWS[name]) for name in kind.static_inputs]

    class CrashingJob(kind):
        def merge(self, batch, version):
            super().merge(batch, version)
            if version == 1:
                raise RuntimeError("stopped on purpose")

    def write_chunk(offset):
        return [inbox.deliver(ROWS[inbox.name][offset::3]) for inbox in inboxes]

    write_chunk(0)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        CrashingJob(spark, str(tmp_path / "job"), *static_dfs).catch_up(*write_chunk(1))
    result = kind(spark, str(tmp_path / "job"), *static_dfs).catch_up(*write_chunk(2))
    assert_same_rows(result, run_sql(write_tables(tmp_path, ROWS), STATEMENTS[kind]))


def test_files_with_missing_column_are_rejected_at_startup(spark, tmp_path):
    parquet.write_table(
        make_arrow_table("order_notes", []).drop_columns("gen"), tmp_path / "0.parquet"
    )
    with pytest.raises(SchemaError, match="lacks the columns gen"):
        read_parquet_stream(spark, str(tmp_path), "order_notes")


@pytest.mark.parametrize(
    ("kind", "column"),
    [
        (DailyImpact, "electrical_zone"),
        (DailyImpact, "net_impact"),
        (LatestOrders, "created_at"),
    ],
)
def test_stream_reports_missing_column_in_new_file_and_recovers_once_fixed(
    spark, tmp_path, kind, column
):
    (name,) = kind.inputs
    inbox = Inbox(spark, tmp_path, name)
    job = kind(spark, f"{tmp_path}/job")
    job.catch_up(inbox.deliver(ROWS[name][::2]))
    second_batch = make_arrow_table(name, ROWS[name][1::2])
    path = inbox.folder / "second.parquet"
    parquet.write_table(second_batch.drop_columns(column), path)
    with pytest.raises(
        StreamingQueryException, match=f"second.parquet lacks the columns {column}"
    ):
        job.catch_up(inbox.stream)
    parquet.write_table(second_batch, path)
    expected = run_sql(write_tables(tmp_path, ROWS), STATEMENTS[kind])
    assert_same_rows(job.catch_up(inbox.stream), expected)


def test_late_record_merges_two_bursts(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "interruptions")
    job = InterruptionBursts(spark, f"{tmp_path}/job")

    def ingest_and_get_bursts(*days):
        stream = inbox.deliver(
            [{"reference_date": f"2025-03-{day:02d}"} for day in days]
        )
        bursts = collect_tuples(
            job.catch_up(stream), "started_at", "ended_at", "interruption_count"
        )
        return sorted((start.day, end.day, count) for start, end, count in bursts)

    assert ingest_and_get_bursts(1, 2, 3, 5, 6, 6, 20) == [(1, 3, 3), (5, 6, 3)]
    assert ingest_and_get_bursts(4) == [(1, 6, 7)]


def test_first_order_is_flagged_when_another_repeats_its_description(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "order_notes")
    job = RepeatedDescriptions(spark, f"{tmp_path}/job")

    def ingest_and_get_flagged(*order_nos):
        stream = inbox.deliver(
            [{"order_no": order_no, "description": ""} for order_no in order_nos]
        )
        return sorted(order_no for order_no, _ in collect_tuples(job.catch_up(stream)))

    assert ingest_and_get_flagged(5, 5) == []
    assert ingest_and_get_flagged(3) == [3, 5]
    assert ingest_and_get_flagged(5) == [3, 5]
    assert ingest_and_get_flagged() == [3, 5]
