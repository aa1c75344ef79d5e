"""Shuffle volume tests for jobs that process wide rows and long text. All data is synthetic."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, udf

from gridorders.config import YEAR_END_2025
from gridorders.incremental.history import ReportHistory
from gridorders.learning.topics import UNSPECIFIC_TOPIC, description_topics
from gridorders.operators import joins
from gridorders.operators.rows import find_duplicate_rows
from gridorders.plans import reports
from gridorders.plans.publishing import Destinations, publish
from gridorders.quality.changes import compare_publications
from gridorders.sources.tables import Tables
from tests import builders
from tests.builders import collect_multiset

BYTES_PER_UNIT = {"B": 1, "KiB": 2**10, "MiB": 2**20}
ORDERS, TEXT_BYTES = 500, 64 * 80


@pytest.fixture
def shuffled_bytes(settings, capsys):
    """Disable auto-broadcast and return a function that runs a query and sums its shuffle bytes."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def measure(rows):
        rows.collect()
        rows.explain("formatted")
        stage_pattern = (
            r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)"
        )
        sizes = re.findall(stage_pattern, capsys.readouterr().out)
        return sum(float(size) * BYTES_PER_UNIT[unit] for size, unit in sizes)

    return measure


@pytest.fixture
def before_writes(monkeypatch):
    """Register a callback to run on each DataFrame written to Parquet, and collect its results."""

    def register_hook(callback):
        results = []
        original_write = DataFrameWriter.parquet

        def patched_write(writer, *args, **kwargs):
            results.append(callback(writer._df.select("*")))
            original_write(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", patched_write)
        return results

    return register_hook


def last_stage(rows):
    """Return the part of the physical plan that runs after the last shuffle."""
    return re.split(
        r"\bExchange", rows._jdf.queryExecution().executedPlan().toString()
    )[0]


def make_large_report(spark, impact_expr):
    text = f"array_join(transform(sequence(1, {TEXT_BYTES // 64}), n -> sha2(id || -n, 256)), '')"
    column_exprs = {"order_no": "id", "description": text, "net_impact": impact_expr}
    return spark.range(ORDERS).select(
        *(
            expr(column_exprs.get(name, "NULL")).cast(dtype).alias(name)
            for name, dtype in reports.MAIN_REPORT_SCHEMA.items()
        )
    )


def test_history_shuffles_only_changed_rows(
    spark, tmp_path, shuffled_bytes, before_writes
):
    history = ReportHistory(spark, str(tmp_path))
    sizes = before_writes(shuffled_bytes)
    for day in 1, 2:
        history.add(
            make_large_report(spark, f"if(id < 5, {day}, 0)"), datetime(2025, 1, day)
        )
    assert 0 < sum(sizes) + shuffled_bytes(history.read()) < ORDERS * TEXT_BYTES / 2
    assert history.read().count() == ORDERS + 5


def test_saturated_bloom_filters_do_not_affect_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 8)
    history = ReportHistory(spark, str(tmp_path))
    day1 = datetime(2025, 1, 1)
    day2 = datetime(2025, 1, 2)
    history.add(make_large_report(spark, "0"), day1)
    history.add(make_large_report(spark, "id % 2"), day2, copy=False)
    periods = (day1, None), (day1, day2), (day2, None)
    assert collect_multiset(history.read(), "valid_from", "valid_to") == dict.fromkeys(
        periods, ORDERS / 2
    )


def test_report_joins_name_lookups_after_last_shuffle(
    spark, tmp_path, monkeypatch, before_writes
):
    monkeypatch.setattr(reports, "_VERSIONS_IN_TASK", 1, raising=False)
    source_dir = builders.write_tables(
        tmp_path, builders.generate_edge_case_tables(seed=2)
    )
    stages = before_writes(last_stage)
    report_df = reports.service_order_report(spark, source_dir)
    assert "employee_no" in stages[-1] and "municipality" in stages[-1]
    enriched_df = reports.enriched_orders(Tables(spark, source_dir), YEAR_END_2025)
    assert collect_multiset(report_df) == collect_multiset(
        reports.main_report(enriched_df, YEAR_END_2025)
    )


def test_topics_aggregate_word_counts_before_shuffle(
    spark, shuffled_bytes, before_writes
):
    words = [consonant + vowel for consonant in "bcdfg" for vowel in "aeiou"]
    texts = [" ".join([*words, word_a, word_b]) for word_a in words for word_b in words]
    notes = [
        (order_no, text, "poda feita rede liberada")
        for order_no, text in enumerate(texts)
    ]
    # A word repeated across four notes of a single order does not count as recurring.
    notes += [(-1, "raro", note) for note in "abcd"]
    rows = builders.make_records("order_no description execution_note", *notes)
    sizes = before_writes(shuffled_bytes)
    topics = description_topics(
        spark, {"order_notes": builders.table(spark, "order_notes", rows)}
    )
    assert 0 < sum(sizes) < 20_000 * len(texts)
    assert (-1, UNSPECIFIC_TOPIC) in collect_multiset(topics, "order_no", "topic_id")


def test_duplicate_detection_does_not_shuffle_unique_texts(spark, shuffled_bytes):
    df = make_large_report(spark, "0")
    duplicates_df = find_duplicate_rows(
        df.union(df.filter("order_no < 3")), ["description"]
    )
    assert 0 < shuffled_bytes(duplicates_df) < ORDERS * TEXT_BYTES / 4
    assert collect_multiset(duplicates_df, "order_no") == {(0,): 2, (1,): 2, (2,): 2}


def test_reports_stay_consistent_after_cache_eviction_and_source_change(
    spark, tmp_path
):
    text_file = tmp_path / "text"
    text_file.write_text("before")
    orders = [{"order_no": 1}, {"order_no": 2}]
    inputs = builders.sources(spark, service_orders=orders, order_notes=orders)
    description_col = udf(lambda _: text_file.read_text())("order_no")
    inputs["order_notes"] = inputs["order_notes"].withColumn(
        "description", description_col
    )

    def change_source_and_clear_cache(folder):
        text_file.write_text("after")
        spark.catalog.clearCache()

    destinations = Destinations.below(str(tmp_path / "reports"))
    published = publish(
        Tables(spark, inputs),
        YEAR_END_2025,
        destinations,
        after_write=change_source_and_clear_cache,
    )
    assert [collect_multiset(df, "description") for df in published.values()] == [
        {("before",): 2}
    ] * 2


def test_comparison_shuffles_only_changed_orders(spark, tmp_path, shuffled_bytes):
    make_large_report(spark, "0").write.parquet(f"{tmp_path}/old")
    make_large_report(spark, "if(id = 7, 1, 0)").write.parquet(f"{tmp_path}/new")
    changes_df = compare_publications(spark, f"{tmp_path}/old", f"{tmp_path}/new")
    assert 0 < shuffled_bytes(changes_df) < ORDERS * TEXT_BYTES / 10
    assert collect_multiset(changes_df, "order_no", "column_name") == {
        (7, "net_impact"): 1
    }
