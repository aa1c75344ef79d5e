"""Tests for analytics queries, focused on boundaries. Uses synthetic, hand-computed cases."""

import math
from datetime import date, datetime, timedelta
from statistics import mean, stdev

from pytest import approx

from gridorders.analytics import (
    duplicates,
    equipment,
    handling,
    monitoring,
    places,
    storms,
    supply,
    units,
    workload,
)
from gridorders.config import YEAR_END_2025
from tests.builders import assert_rows, make_records, sources, collect_tuples

A, B, C, D = (f"81234AB12{digit}" for digit in range(4))
JULY = datetime(2025, 7, 1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


def make_equipment_notes(*codes):
    """Build one order note per equipment code, with order numbers starting at 1."""
    return make_records("order_no description", *enumerate(codes, 1))


def make_interruptions(*rows):
    """Build interruption records from (code, type, timestamp, impact) tuples."""
    formatted_rows = (
        (code, equipment_type, f"{ts:%Y-%m-%d %H:%M:%S}", impact)
        for code, equipment_type, ts, impact in rows
    )
    return make_records(
        "equipment_code equipment_type reference_date net_impact", *formatted_rows
    )


def make_collinear_orders(*eastings):
    """Build an order, unit and pole for each easting, with matching IDs starting at 1."""
    ids = range(1, len(eastings) + 1)
    return {
        "service_orders": [{"order_no": n, "unit_id": n} for n in ids],
        "consumer_units": [{"unit_id": n, "pole_id": n} for n in ids],
        "poles": [
            {"pole_id": n, "easting": x, "northing": 1.0} for n, x in zip(ids, eastings)
        ],
    }


def test_equipment_is_unattended_unless_referenced_by_open_order(spark):
    versions = [(1, 1, None), (2, 1, JULY), (2, 2, None)]
    impacts = [
        *((code, "PT", 5.0) for code in (A, B, C, D)),
        (B, "FU", 2.0),
        (D, "FU", 0.0),
    ]
    inputs = sources(
        spark,
        service_orders=make_records("order_no gen concluded_at", *versions),
        order_notes=make_equipment_notes(A, B, C),
        interruptions=make_records(
            "equipment_code equipment_type net_impact", *impacts
        ),
    )
    unattended_df = equipment.unattended_equipment(spark, inputs)
    assert_rows(unattended_df, (B, "C", 2.0, 1, JULY), (C, "T", 5.0, 0, None))


def test_90_day_windows_include_outer_bound_and_exclude_anchor_time(spark):
    offsets = [
        -90 * DAY - timedelta(seconds=1),
        -90 * DAY,
        0 * DAY,
        89 * DAY,
        90 * DAY,
        91 * DAY,
    ]
    inputs = sources(
        spark,
        service_orders=[
            {"order_no": n, "created_at": JULY, "concluded_at": JULY} for n in (1, 2)
        ],
        order_notes=make_equipment_notes(A, B),
        interruptions=make_interruptions(
            *[(A, "FU", JULY + offset, 2.0**n) for n, offset in enumerate(offsets)]
        ),
    )
    at_creation_df = equipment.impact_at_order_time(spark, inputs)
    assert_rows(at_creation_df, (1, A, JULY, "C", 1, 2.0), (2, B, JULY, None, 0, 0.0))
    before_after_df = equipment.impact_before_after_service(spark, inputs)
    assert_rows(before_after_df, (1, A, "C", JULY.date(), 1, 2, 2.0, 8.0 + 16.0))
    rolling_df = equipment.rolling_equipment_impact(spark, inputs).select(
        "day_impact", "impact_90d"
    )
    assert_rows(
        rolling_df,
        (1, 1),
        (2, 1 + 2),
        (4, 4),
        (8, 4 + 8),
        (16, 8 + 16),
        (32, 8 + 16 + 32),
    )


def test_repeat_orders_are_created_strictly_after_completion_and_within_90_days(spark):
    created_at = [JULY, JULY + 90 * DAY, JULY + 90 * DAY + TICK]
    orders = [
        (1, None, JULY),
        (2, None, JULY),
        *((n, ts, None) for n, ts in enumerate(created_at, 3)),
    ]
    inputs = sources(
        spark,
        service_orders=make_records("order_no created_at concluded_at", *orders),
        order_notes=make_equipment_notes(*[A] * 5),
    )
    assert_rows(
        equipment.equipment_repeat_orders(spark, inputs),
        (4, A, created_at[1], 2, 2, JULY),
    )


def test_breaks_impact_ties_by_code_and_priority_ties_by_age(spark):
    impacts = [
        (B, "FU", 3.0),
        (A, "FU", 3.0),
        (C, "FU", 4.0),
        (D, "FU", -1.0),
        (A, "PT", 9.0),
    ]
    orders = [(n, JULY - n % 2 * DAY) for n in range(1, 14)]
    inputs = sources(
        spark,
        interruptions=make_records(
            "equipment_code equipment_type net_impact", *impacts
        ),
        service_orders=make_records("order_no created_at", *orders),
        order_notes=make_equipment_notes(D, *[A, B] * 5, C, A),
    )
    pareto_df = equipment.equipment_impact_pareto(spark, inputs).drop("net_impact")
    assert_rows(
        pareto_df,
        (C, "C", 1, 0.4),
        (A, "C", 2, 0.7),
        (B, "C", 3, 1.0),
        (A, "T", 1, 1.0),
    )
    ranked_df = monitoring.priority_open_orders(spark, inputs).select(
        "priority_rank", "order_no"
    )
    assert_rows(ranked_df, *enumerate([12, 3, 5, 7, 9, 11, 13, 2, 4, 6], 1))


def test_gap_of_exactly_30_days_does_not_split_episode(spark):
    timestamps = [JULY, JULY, JULY + 30 * DAY, JULY + 60 * DAY + TICK]
    orders = zip(
        [5, 4, 3, 2],
        [1] * 4,
        timestamps,
        ["722", None, "722 ", "722"],
        [JULY, *[None] * 3],
    )
    rows = make_records("order_no unit_id created_at subtype concluded_at", *orders)
    episodes_df = units.unit_request_episodes(
        spark, sources(spark, service_orders=rows)
    )
    assert_rows(episodes_df, (1, JULY, timestamps[2], 4, 3, 2, 2))


def test_area_at_order_time_treats_valid_to_as_exclusive(spark):
    orders = [(1, 1, JULY - TICK), (2, 1, JULY), (3, 1, None), (4, None, JULY)]
    inputs = sources(
        spark,
        service_orders=make_records("order_no unit_id created_at", *orders),
        unit_areas=make_records(
            "unit_id area_id valid_to", (1, 8, JULY), (1, 7, JULY), (1, 9, None)
        ),
    )
    areas_df = units.area_at_order_time(spark, inputs).drop("unit_id", "created_at")
    assert_rows(
        areas_df,
        (1, 7, 9, True),
        (2, 9, 9, False),
        (3, None, 9, False),
        (4, None, None, False),
    )


def test_ageing_buckets_use_whole_days_and_inclusive_bounds(spark):
    as_of = YEAR_END_2025.as_of
    ages = [
        -TICK,
        0 * DAY,
        *(n * DAY - offset for n in (8, 31, 91) for offset in (TICK, 0 * DAY)),
    ]
    orders = [(n, as_of - age, None) for n, age in enumerate(ages)]
    orders += [(20, as_of - 91 * DAY, as_of + TICK), (21, as_of - 200 * DAY, as_of)]
    inputs = sources(
        spark, service_orders=make_records("order_no created_at concluded_at", *orders)
    )
    assert_rows(
        workload.open_order_ageing(spark, inputs), (None, "722", 2, 2, 2, 2, 7, 91)
    )


def test_turnaround_and_backlog_ignore_orders_completed_before_creation(spark):
    created_at = datetime(2024, 12, 31, 20)
    orders = [
        (n, created_at, created_at + timedelta(hours=h))
        for n, h in enumerate([0, 10, 20, 50, -1])
    ]
    inputs = sources(
        spark, service_orders=make_records("order_no created_at concluded_at", *orders)
    )
    turnaround = collect_tuples(workload.turnaround_percentiles(spark, inputs))
    assert turnaround == [(None, "722", 4, 20.0, 15.0, approx(20 + 0.7 * 30), 50.0)]
    backlog = [
        row[2:] for row in sorted(collect_tuples(workload.daily_backlog(spark, inputs)))
    ]
    assert backlog == [(0, 2, 1), (0, 1, 0), *[(0, 0, 0)] * 363]


def test_rollup_distinguishes_null_keys_from_subtotals(spark):
    inputs = sources(
        spark,
        service_orders=make_records(
            "order_no unit_id locality_id", (1, 1, 1), (2, 1, 2), (3, None, 9)
        ),
        localities=make_records(
            "locality_id region_code section_code", (1, "R", "S"), (2, "R", None)
        ),
    )
    assert_rows(
        workload.territory_rollup(spark, inputs).drop("district_code", "open_count"),
        ("section", "R", "S", 1, 1),
        ("section", "R", None, 1, 1),
        *[(level, "R", None, 2, 1) for level in ("district", "region")],
        *[(level, None, None, 1, 0) for level in ("section", "district", "region")],
        ("total", None, None, 3, 1),
    )


def test_monthly_change_uses_previous_calendar_month_and_scorecard_deduplicates_codes(
    spark,
):
    orders = [
        (n, 1, datetime(2025, month, 1)) for n, month in enumerate([1, 1, 2, 4], 1)
    ]
    inputs = sources(
        spark,
        service_orders=make_records("order_no unit_id created_at", *orders),
        order_notes=make_equipment_notes(
            f"#VCQSD #GML {A}", f"#VCQSD {A}", f"#gml {B}"
        ),
        unit_areas=[{"unit_id": n, "area_id": 5} for n in (1, 2, 2)],
        interruptions=[{"equipment_code": A, "net_impact": 6.0}],
    )
    assert_rows(
        monitoring.monthly_category_counts(spark, inputs).drop("subtype"),
        (date(2025, 1, 1), 1, 1, 0, 2, None),
        (date(2025, 2, 1), 0, 0, 1, 1, -1),
        (date(2025, 4, 1), 0, 0, 1, 1, 1),
    )
    assert_rows(
        monitoring.area_scorecard(spark, inputs),
        (5, None, "NÃO", 4, 4, 2, 6.0, 2, 2000.0),
    )


def test_deduplicates_visits_and_assigns_one_org_unit_pair_per_order(spark):
    visits = [(JULY, 1.0, 4.0), (JULY, 1.0, 4.0), (JULY + DAY, 9.0, 8.0)]
    visits += [(JULY + DAY, None, 8.0), (JULY + DAY, math.nan, 8.0)]
    orders = [
        (1, "C7", "t007", JULY),
        (2, "C7", "PORTAL", JULY),
        (3, "PORTAL", "PORTAL", None),
    ]
    columns = "order_no crew_id crew_type service_started_at km_start km_end"
    inputs = sources(
        spark,
        service_orders=make_records(
            "order_no created_by status_by concluded_at", *orders
        ),
        dispatches=make_records(columns, *((1, 1, 1, *visit) for visit in visits)),
        employees=make_records(
            "employee_id org_unit", ("7", "OPS"), ("7", "ENG"), (None, "RH")
        ),
    )
    workload_df = handling.crew_monthly_workload(spark, inputs)
    assert_rows(workload_df, (1, 1, JULY.date(), None, 3, 1, 2, 3.0, 2))
    assert_rows(handling.conclusion_mix(spark, inputs), ("722", None, 2, 1.0, 3, 1))
    handoffs_df = handling.org_unit_handoffs(spark, inputs)
    assert_rows(
        handoffs_df,
        ("ENG", "ENG", 1, 1, 1),
        ("ENG", None, 1, 1, 0),
        (None, None, 1, 0, 0),
    )


def test_major_event_days_exceed_historical_lognormal_threshold(spark):
    impacts = [10.0, 12.0] * 10 + [5000.0]
    interruptions = [
        (A, "FU", JULY + n * DAY, impact) for n, impact in enumerate([*impacts, -4.0])
    ]
    storm_day = JULY + 20 * DAY
    inputs = sources(
        spark,
        interruptions=make_interruptions(
            *interruptions, (A, "FU", datetime(2026, 1, 1), 1e9)
        ),
        service_orders=make_records(
            "order_no created_at", (1, storm_day), (2, storm_day + DAY)
        ),
    )
    log_impacts = list(map(math.log, impacts))
    threshold = approx(math.exp(mean(log_impacts) + 2.5 * stdev(log_impacts)))
    assert collect_tuples(storms.major_event_days(spark, inputs)) == [
        (storm_day.date(), 1, 5000, threshold, 1)
    ]


def test_distance_thresholds_are_inclusive_and_ties_break_by_lowest_id(spark):
    tables = make_collinear_orders(1500.0, 1000.0, 500.0, 2000.5)
    tables["poles"].append(
        {"pole_id": 9, "pole_status": "DS", "easting": 750.0, "northing": 1.0}
    )
    tables["consumer_units"].append({"unit_id": 9, "pole_id": 9})
    inputs = sources(spark, **tables)
    nearby_df = places.nearby_open_orders(spark, inputs)
    assert_rows(
        nearby_df,
        (1, 1, 2, 500.0),
        (2, 2, 1, 500.0),
        (3, 1, 2, 500.0),
        (4, 0, None, None),
    )
    assert_rows(places.nearest_active_pole(spark, inputs), (9, 9, 2, 250.0))
    grid_df = places.order_density_grid(spark, inputs).select("cell_x", "order_count")
    assert_rows(grid_df, (0, 1), (1, 2), (2, 1))
    hotspots_df = places.order_hotspots(spark, inputs, metres=500.0, min_orders=3)
    assert_rows(
        hotspots_df,
        (1, "border", 2),
        (2, "core", 2),
        (3, "border", 2),
        (4, "isolated", None),
    )


def test_duplicate_clusters_transitively_link_orders_matching_on_two_attributes(spark):
    inputs = sources(
        spark,
        service_orders=make_records(
            "order_no unit_id", (1, 1), (2, 1), (3, 2), (4, None), (5, None)
        ),
        order_notes=make_equipment_notes(
            f"poste {A}", f"chave {A}", f"chave {A}", "Ver rede", "Ver rede"
        ),
    )
    clusters_df = duplicates.duplicate_order_clusters(spark, inputs)
    assert_rows(clusters_df, (1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1))
    groups_df = duplicates.duplicate_description_groups(spark, inputs)
    assert_rows(groups_df, (f"chave {A}", 2, 2, 2, 3), ("Ver rede", 2, 2, 4, 5))
    phrases_df = duplicates.frequent_description_phrases(spark, inputs, min_share=0.4)
    assert_rows(phrases_df, (f"chave {A.lower()}", 2), ("ver rede", 2))


def test_area_interruption_frequency_covers_all_months_and_uses_latest_register_entry(
    spark,
):
    august = datetime(2025, 8, 1)
    interruptions = [(A, "FU", JULY, 4.0), (A, "PT", JULY, 2.0), (B, "FU", JULY, 3.0)]
    entries = [(1, A, 2), (2, A, 1), (3, B, 2)]
    inputs = sources(
        spark,
        interruptions=make_interruptions(*interruptions, (C, "FU", august, 9.0)),
        equipment_register=make_records("entry_id equipment_code area_id", *entries),
        unit_areas=make_records(
            "unit_id area_id", (1, 1), (2, 1), (3, 2), (4, 3), (5, None)
        ),
        area_status=[{"area_id": "3", "status": "Força Tarefa"}],
    )
    rates_df = supply.area_interruption_frequency(spark, inputs)
    assert_rows(
        rates_df.filter("month(month_start) = 7").drop("month_start"),
        (1, "NÃO", 2, 2, 6.0, 3.0, 1),
        (2, "NÃO", 1, 1, 3.0, 3.0, 1),
        (3, "SIM", 1, 0, 0.0, 0.0, 3),
        (None, "NÃO", 0, 0, 0.0, None, None),
    )
    august_df = rates_df.filter("month(month_start) = 8").select(
        "area_id", "net_impact"
    )
    assert_rows(august_df, (1, 0.0), (2, 0.0), (3, 0.0), (None, 9.0))


def test_suggests_nearest_equipment_in_range_when_reference_is_distant_or_missing(
    spark,
):
    entries = [(1, B, 1), (2, A, 2), (3, C, 2)]
    inputs = sources(
        spark,
        **make_collinear_orders(1000.0, 1500.0, 1501.0, 1250.0, 0.0, 9000.0),
        order_notes=make_equipment_notes(D, B, B, "luz fraca", B),
        equipment_register=make_records("entry_id equipment_code pole_id", *entries),
        interruptions=[{"equipment_code": A, "net_impact": 7.0}],
    )
    assert_rows(
        supply.order_equipment_by_place(spark, inputs),
        (1, D, None, "unchecked", None, None, None),
        (2, B, 500.0, "near", None, None, None),
        (3, B, 501.0, "far", A, 1.0, 7.0),
        (4, None, None, "unnamed", A, 250.0, 7.0),
        (5, B, None, "unchecked", None, None, None),
        (6, None, None, "unnamed", None, None, None),
    )
