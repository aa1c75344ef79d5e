"""Tests for report business rules against hand-computed results. All data is synthetic."""

import math
from dataclasses import replace
from datetime import UTC, date, datetime

import pytest

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.plans.areas import order_critical_areas
from gridorders.plans.extract import service_order_extract
from gridorders.plans.impact import equipment_impact_totals, order_interruption_impact
from gridorders.plans.reports import repeated_description_report, service_order_report
from gridorders.plans.staff import order_user_names
from tests.builders import collect_multiset, sources, collect_tuples


def march_date(day):
    return datetime(2025, 3, day)


def make_employee(employee_id, name, unit="OPS", status="ATIVO"):
    return {
        "employee_id": employee_id,
        "employee_name": name,
        "org_unit": unit,
        "employment_status": status,
    }


def test_extract_deduplicates_by_latest_conclusion_then_creation_then_dispatch(spark):
    inputs = sources(
        spark,
        service_orders=[
            {
                "order_no": 1,
                "gen": 1,
                "concluded_at": march_date(1),
                "status_code": "early",
            },
            {
                "order_no": 1,
                "gen": 2,
                "concluded_at": march_date(5),
                "status_code": "late",
            },
            {"order_no": 1, "gen": 3, "status_code": "open"},
            {
                "order_no": 2,
                "gen": 1,
                "created_at": march_date(9),
                "status_code": "newer",
            },
            {
                "order_no": 2,
                "gen": 2,
                "created_at": march_date(2),
                "status_code": "older",
            },
        ],
        dispatches=[
            {
                "order_no": 2,
                "service_started_at": march_date(10),
                "km_start": 0.0,
                "km_end": 99.0,
            },
            {
                "order_no": 2,
                "service_started_at": march_date(11),
                "km_start": 9.0,
                "km_end": 5.0,
            },
        ],
    )
    extract_df = service_order_extract(spark, inputs)
    assert collect_multiset(extract_df, "status_code", "km_travelled") == {
        ("late", None): 1,
        ("newer", -4.0): 1,
    }


def test_extract_keeps_orders_with_unmatched_lookups(spark):
    inputs = sources(
        spark,
        service_orders=[{"order_no": 1, "unit_id": 1}, {"order_no": 2, "unit_id": 2}],
        consumer_units=[{"unit_id": 1, "book_code": "007", "pole_id": 5}],
        poles=[{"pole_id": 5, "pole_status": "DS", "easting": 1.0, "northing": 2.0}],
        unit_areas=[
            {"unit_id": 1, "area_id": 3, "valid_to": march_date(1)},
            {"unit_id": 2, "area_id": 4},
        ],
    )
    actual = collect_tuples(
        service_order_extract(spark, inputs),
        "order_no",
        "book_code",
        "easting",
        "area_id",
    )
    assert sorted(actual) == [(1, "007", None, None), (2, None, None, 4)]


def test_start_date_and_subtypes_are_configurable(spark):
    orders = [
        {"order_no": 1, "subtype": "215", "created_at": march_date(2)},
        {"order_no": 2, "subtype": "215", "created_at": march_date(1)},
        {"order_no": 3, "subtype": "722", "created_at": march_date(2)},
    ]
    config = replace(YEAR_END_2025, since=date(2025, 3, 2), subtypes=("215",))
    extract_df = service_order_extract(
        spark, sources(spark, service_orders=orders), config
    )
    assert collect_tuples(extract_df, "order_no") == [(1,)]


@pytest.mark.parametrize(
    ("entry", "expected"),
    [
        (
            make_employee("7.0", "Ana"),
            ("C7 - Ana - OPS - ATIVO", "C7 - Ana - OPS", "ATIVO"),
        ),
        (make_employee("7", "Ana", unit=None), (None, None, "ATIVO")),
        (make_employee("7", "Ana", status=None), (None, "C7 - Ana - OPS", None)),
        (make_employee("7", None), ("C7", "C7", "ATIVO")),
        (make_employee("8", "Ana"), ("C7", "C7", None)),
    ],
)
def test_login_labels(spark, entry, expected):
    order = {"order_no": 1, "created_by": "C7", "status_by": "C7"}
    names_df = order_user_names(
        spark, sources(spark, service_orders=[order], employees=[entry])
    )
    assert collect_tuples(
        names_df, "created_by", "status_by", "status_by_employment"
    ) == [expected]


@pytest.mark.parametrize(
    ("matching", "expected"), [(True, "WEB - Bo - OPS - ATIVO"), (False, "WEB")]
)
def test_null_employee_ids_match_unless_disabled(spark, matching, expected):
    order = {"order_no": 1, "created_by": "WEB"}
    inputs = sources(
        spark, service_orders=[order], employees=[make_employee("tbd", "Bo")]
    )
    names_df = order_user_names(
        spark, inputs, replace(YEAR_END_2025, match_missing_numbers=matching)
    )
    assert collect_tuples(names_df, "created_by") == [(expected,)]


def test_only_distinct_labels_fan_out_order_into_repeated_descriptions(spark):
    inputs = sources(
        spark,
        service_orders=[
            {"order_no": 1, "created_by": "C7", "status_by": "C7"},
            {"order_no": 2, "created_by": "C8", "status_by": "C8"},
            {"order_no": 3},
        ],
        order_notes=[
            {"order_no": order_no, "description": f"texto {order_no}"}
            for order_no in (1, 2, 3)
        ],
        employees=[
            make_employee(id_, name) for id_ in ("7", None) for name in ("Ana", "Bia")
        ]
        + [make_employee("8", "Caio"), make_employee("008", "Caio")],
    )
    assert collect_multiset(service_order_report(spark, inputs), "order_no") == {
        (1,): 4,
        (2,): 1,
        (3,): 1,
    }
    assert collect_multiset(repeated_description_report(spark, inputs), "order_no") == {
        (1,): 4
    }


def test_area_labels_use_official_name(spark):
    inputs = sources(
        spark,
        service_orders=[{"order_no": unit, "unit_id": unit} for unit in (5, 6, 7)],
        unit_areas=[{"unit_id": 5, "area_id": 5}, {"unit_id": 6, "area_id": 6}],
        code_lists=[
            {"list_name": "area", "area_id": 5, "label": "Norte"},
            {"list_name": "area", "area_id": 6, "label": "Sul"},
        ],
        area_status=[
            {"area_id": raw_id, "area_name": "nrt", "status": "Força Tarefa"}
            for raw_id in ("5", "5.0", "6.5", None)
        ],
    )
    assert collect_multiset(
        order_critical_areas(spark, inputs), "critical_area", "area_label"
    ) == {
        ("SIM", "Norte (5) - CRÍTICO"): 1,
        ("NÃO", "Sul (6)"): 1,
        ("NÃO", None): 1,
    }


def test_switch_total_overrides_transformer_total_even_when_zero(spark):
    impacts_by_code = {
        "81111AAAAA": [("FU", 3.0), (None, 4.0), ("PT", 50.0), ("JP", 900.0)],
        "82222AAAAA": [("PT", 50.0)],
        "83333AAAAA": [("FU", math.nan), ("PT", 50.0)],
        "81111aaaaa": [],
        None: [("FU", 1.0)],
    }
    inputs = sources(
        spark,
        order_notes=[{"order_no": 1, "description": code} for code in impacts_by_code],
        interruptions=[
            {
                "equipment_code": code,
                "equipment_type": equipment_type,
                "net_impact": impact,
            }
            for code, rows in impacts_by_code.items()
            for equipment_type, impact in rows
        ],
    )
    actual = dict(
        collect_tuples(
            order_interruption_impact(spark, inputs), "equipment_code", "net_impact"
        )
    )
    assert actual == dict(zip(impacts_by_code, [7.0, 50.0, 0.0, 0.0, None]))


def test_impact_window_starts_at_as_of_time_of_day_and_has_no_upper_bound(spark):
    impact_by_date = {
        "2025-06-20": 1.0,
        "2025/06/20 12:00:00": 2.0,
        "2026-12-01": 4.0,
        None: 8.0,
    }
    rows = [
        {"reference_date": raw_date, "net_impact": impact}
        for raw_date, impact in impact_by_date.items()
    ]
    config = ReportConfig(as_of=datetime(2025, 6, 30, 12), impact_days=10)
    totals_df = equipment_impact_totals(
        spark, sources(spark, interruptions=rows), config
    )
    assert collect_tuples(totals_df, "interruption_count", "net_impact") == [(2, 6.0)]


@pytest.mark.parametrize(
    "wrong", [{"impact_days": 0}, {"as_of": datetime(2025, 1, 1, tzinfo=UTC)}]
)
def test_invalid_config_values_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        ReportConfig(**wrong)
