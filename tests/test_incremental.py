"""Test that incremental merges produce the same results as a full rebuild."""

from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest

from gridorders.config import YEAR_END_2025
from gridorders.incremental.extract import StoredExtract
from gridorders.incremental.impact import ImpactWindow
from gridorders.incremental.orders import CurrentOrders
from gridorders.plans.extract import build_extract
from gridorders.plans.impact import recent_totals
from gridorders.plans.orders import current_orders
from gridorders.sources.tables import Tables
from tests.builders import (
    generate_edge_case_tables,
    collect_multiset,
    sources,
    table,
    collect_tuples,
)
from tests.comparison import assert_same_rows

ROWS = generate_edge_case_tables(seed=3)


@pytest.mark.parametrize("deliveries", [(0, 1, 2), (2, 0, 2, 1, 0)])
def test_batch_merge_is_idempotent_and_order_independent(spark, tmp_path, deliveries):
    rows = ROWS["service_orders"]
    for batch_no in deliveries:
        CurrentOrders(spark, str(tmp_path)).merge(
            table(spark, "service_orders", rows[batch_no::3]), batch_no
        )
    stored = CurrentOrders(spark, str(tmp_path)).read().drop("batch_no")
    assert collect_multiset(stored) == collect_multiset(
        current_orders(table(spark, "service_orders", rows))
    )


def test_extract_merge_matches_full_rebuild_and_reports_change_types(spark, tmp_path):
    incremental_names = ("service_orders", "dispatches", "order_notes")
    full_tables = Tables(spark, sources(spark, **ROWS))
    initial_tables = full_tables.replacing(
        **{name: table(spark, name, ROWS[name][90:]) for name in incremental_names}
    )
    batches = [table(spark, name, ROWS[name][:90]) for name in incremental_names]
    before = {
        row[0]: row
        for row in collect_tuples(build_extract(initial_tables, YEAR_END_2025))
    }
    after = collect_tuples(build_extract(full_tables, YEAR_END_2025))

    def classify_change(row):
        if row[0] not in before:
            return "inserted"
        return "unchanged" if before[row[0]] == row else "updated"

    assert len(set(map(classify_change, after))) == 3
    extract = StoredExtract(spark, str(tmp_path), YEAR_END_2025)
    extract.create(initial_tables)
    extract.merge(full_tables, *batches)
    assert collect_multiset(extract.read()) == Counter(
        (*row, classify_change(row)) for row in after
    )
    extract.merge(full_tables, *batches)
    assert collect_multiset(extract.read()) == Counter(
        (*row, "unchanged") for row in after
    )


def test_window_advance_matches_full_recompute_with_late_data(spark, tmp_path):
    rows = ROWS["interruptions"]
    times = [datetime(2025, 12, 1), YEAR_END_2025.as_of, datetime(2026, 6, 30)]
    for step, as_of in enumerate(times):
        existing = table(spark, "interruptions", rows[: 300 * step])
        batch = table(spark, "interruptions", rows[300 * step : 300 * (step + 1)])
        expected = recent_totals(
            existing.union(batch), replace(YEAR_END_2025, as_of=as_of)
        )
        for _ in range(2):
            window = ImpactWindow(spark, str(tmp_path), YEAR_END_2025)
            window.advance(as_of, batch, existing)
            assert window.as_of() == as_of
            assert_same_rows(window.read(), expected.toArrow())


def test_window_advance_reports_added_kept_and_expired_totals(spark, tmp_path):
    def make_batch(*rows):
        columns = ("equipment_code", "reference_date", "net_impact")
        return table(spark, "interruptions", [dict(zip(columns, row)) for row in rows])

    initial = make_batch(
        ("old", "2025-09-10", 1.0),
        ("both", "2025-09-10", 1e30),
        ("both", "2025-11-01", 0.1),
    )
    window = ImpactWindow(spark, str(tmp_path), YEAR_END_2025)
    window.advance(datetime(2025, 12, 1), initial, make_batch())
    changes = window.advance(
        datetime(2025, 12, 31), make_batch(("new", "2025-12-05", 0.0)), initial
    )
    assert sorted(collect_tuples(changes.drop("equipment_class"))) == [
        ("both", 1e30, 0.1, "kept"),
        ("new", None, 0.0, "added"),
        ("old", 1.0, None, "expired"),
    ]


def test_window_advance_applies_new_batch_at_same_timestamp_and_skips_replays(
    spark, tmp_path
):
    def make_batch(*impacts):
        return table(
            spark, "interruptions", [{"net_impact": impact} for impact in impacts]
        )

    def advance_and_get_total(day, batch, existing, batch_id=None):
        window = ImpactWindow(spark, str(tmp_path), YEAR_END_2025)
        window.advance(
            datetime(2025, 12, day), make_batch(*batch), make_batch(*existing), batch_id
        )
        return window.read().first().net_impact

    assert advance_and_get_total(2, [1.0], []) == 1.0
    assert (
        advance_and_get_total(2, [10.0], [1.0])
        == advance_and_get_total(2, [1.0], [])
        == 11.0
    )
    assert advance_and_get_total(3, [], [1.0, 10.0]) == 11.0
    assert advance_and_get_total(3, [1.0], [1.0, 10.0], "morning") == 12.0
    assert advance_and_get_total(3, [1.0], [1.0, 10.0, 1.0], "evening") == 13.0
    with pytest.raises(ValueError, match="already describe 2025-12-03"):
        advance_and_get_total(2, [5.0], [])
