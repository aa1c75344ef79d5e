"""Tests for how many times the publishing jobs scan their inputs. All data is synthetic."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, udf

from gridorders.config import YEAR_END_2025
from gridorders.incremental.history import ReportHistory
from gridorders.operators.rows import find_duplicate_rows
from gridorders.plans import reports, sql
from gridorders.plans.publishing import Destinations
from gridorders.plans.restart_drill import publish_reports_after_stop
from gridorders.sources.schemas import EXTRACT_SCHEMA, JOINED_ORDERS
from gridorders.sources.tables import Tables
from gridorders.storage import scratch_tables
from tests import builders
from tests.builders import assert_rows, collect_multiset, make_records
from tests.comparison import assert_same_rows, run_sql
from tests.test_history import TIMES, periods, make_publication

CODE = "81234AB123"
# The first record is in the impact window only as of 30 days before year end.
# The second is in the window both then and at year end.
INTERRUPTIONS = make_records(
    "reference_date net_impact",
    ("2025-09-15", 10.0),
    ("2025/12/01", 1.0),
    ("no date", 100.0),
)


@pytest.fixture
def counting(spark):
    """Return a function that instruments a DataFrame to count how many times it is scanned."""

    def track_scans(df):
        rows_read = spark.sparkContext.accumulator(0)
        row_count = df.count()

        def record_read():
            rows_read.add(1)
            return True

        tracked_df = df.filter(udf(record_read, "boolean").asNondeterministic()())
        return tracked_df, lambda: rows_read.value / row_count

    return track_scans


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the optimized plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


def test_restart_drill_scans_large_tables_once_across_attempts(spark, counting):
    orders = [{"order_no": 1, "unit_id": 1}, {"order_no": 2}]
    inputs = builders.sources(
        spark,
        service_orders=orders,
        order_notes=[{**row, "description": CODE} for row in orders],
        dispatches=orders,
        consumer_units=[{"unit_id": 1}],
        interruptions=INTERRUPTIONS,
    )
    scan_counters = {}
    for name in "dispatches", "consumer_units", "interruptions":
        inputs[name], scan_counters[name] = counting(inputs[name])
    assert_rows(
        publish_reports_after_stop(spark, inputs),
        (1, True, True, 2, 2, 22.0, 22.0),
        (2, False, False, None, None, None, None),
        (3, True, True, 2, 2, 2.0, 2.0),
    )
    assert [get_scan_count() for get_scan_count in scan_counters.values()] == [1, 1, 1]


def test_restart_drill_matches_uninterrupted_run_on_edge_cases(spark, tmp_path):
    (tmp_path / "in").mkdir()
    folder = builders.write_tables(
        tmp_path / "in", builders.generate_edge_case_tables(seed=2)
    )
    result_df = publish_reports_after_stop(spark, folder, output=str(tmp_path / "out"))
    assert_same_rows(result_df, run_sql(folder, sql.PUBLISH_REPORTS_AFTER_STOP))
    main_report_df = spark.read.parquet(Destinations.below(str(tmp_path / "out")).main)
    assert_same_rows(main_report_df, run_sql(folder, sql.SERVICE_ORDER_REPORT))


def test_prejoined_orders_get_impact_for_each_as_of_time(spark):
    rows = [(1, CODE), (1, CODE), (None, CODE), (2, None), (3, "80000GERAL")]
    df = builders.make_df(spark, "order_no bigint, description string", rows)
    null_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in EXTRACT_SCHEMA.items()
        if name not in df.columns
    }
    inputs = builders.sources(spark, interruptions=INTERRUPTIONS)
    tables = Tables(spark, {**inputs, JOINED_ORDERS: df.withColumns(null_columns)})
    earlier_as_of = YEAR_END_2025.as_of.replace(day=1)
    with reports.kept_candidates(tables, YEAR_END_2025, earlier_as_of) as candidates:
        for as_of, impact in (earlier_as_of, 11.0), (YEAR_END_2025.as_of, 1.0):
            impacts_df = candidates[as_of].select("order_no", "net_impact")
            assert_rows(impacts_df, (1, impact), (None, impact), (2, None), (3, 0.0))


@pytest.mark.parametrize(
    ("texts", "repeats"),
    [([None, None, "", "", "a", "A", "b", "b"], ["", "b"]), ([], [])],
)
def test_materialized_duplicate_counts_limit_plan_to_two_input_scans(
    spark, texts, repeats
):
    df = builders.make_df(spark, "text string", [(text,) for text in texts]).persist()
    with scratch_tables(spark) as save:
        duplicates_df = find_duplicate_rows(df, ["text"], save)
        assert (
            duplicates_df._jdf.queryExecution()
            .sparkPlan()
            .toString()
            .count("InMemoryTableScan")
            <= 2
        )
        assert collect_multiset(duplicates_df) == {(text,): 2 for text in repeats}
    df.unpersist()


def test_history_avoids_redundant_publication_scans(
    spark, tmp_path, counting, written_plans
):
    history = ReportHistory(spark, str(tmp_path))
    rows = [(1, "a", 1.0), (None, None, None)]
    for time, expected_scans in (TIMES[0], 2), (TIMES[0], 1), (TIMES[1], 1):
        publication_df, get_scan_count = counting(make_publication(spark, rows))
        history.add(publication_df, time, copy=False)
        assert get_scan_count() == expected_scans and "Join" not in written_plans[-1]
    assert history.times() == TIMES[:2]
    assert periods(history) == {(*row, TIMES[0], None): 1 for row in rows}


def test_history_can_start_with_empty_publication_and_duplicate_rows(spark, tmp_path):
    history = ReportHistory(spark, str(tmp_path))
    for time, rows in zip(TIMES, [[], [(None, None, None)] * 2, []]):
        history.add(make_publication(spark, rows), time)
    assert history.times() == TIMES[:3]
    assert periods(history) == {(None, None, None, *TIMES[1:3]): 1}
