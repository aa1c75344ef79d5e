"""Tests for data quality audits on hand-computed cases. Names, logins and texts are synthetic."""

import math
from datetime import datetime

import pyarrow as pa
import pytest
from pyarrow import parquet

from gridorders.plans.reports import MAIN_REPORT_SCHEMA
from gridorders.quality import descriptions, keys, registers, validation
from gridorders.quality.changes import compare_publications
from gridorders.quality.fanout import extract_fanout_audit
from gridorders.quality.profile import report_column_profile
from gridorders.sources.schemas import SchemaError
from tests.builders import (
    ARROW_TYPES,
    assert_rows,
    make_records,
    sources,
    collect_tuples,
)


def test_pole_position_audit_classifies_invalid_coordinates(spark):
    poles = make_records(
        "pole_id easting northing",
        *[(n, 500_000.0, 7_200_000.0) for n in range(10, 20)],
        (1, math.nan, 7_200_000.0),
        (2, 0.0, 0.0),
        (3, 500_000.0, 720_000.0),
        (4, 500_000.0, 8_200_001.0),
        (5, 500_000.0, 8_200_000.0),
    )
    units = make_records("unit_id pole_id", (1, 3), (2, 3), (3, 4))
    poles.append({"pole_id": 6, "pole_status": "DS"})
    inputs = sources(spark, poles=poles, consumer_units=units)
    assert_rows(
        registers.pole_position_audit(spark, inputs).drop("easting", "northing"),
        (1, "missing", None, 0),
        (2, "zero", None, 0),
        (3, "dropped_digit", 7_200_000.0, 2),
        (4, "remote", None, 1),
    )


def test_area_sheet_audit_flags_misspelt_statuses_invalid_ids_and_empty_areas(spark):
    sheet_rows = make_records(
        "area_id status",
        ("1", "Força Tarefa"),
        ("1", "forca tarefa"),
        ("2", "força-tarefa"),
        ("2.5", "força tarefa"),
        ("3", "força tarefa"),
        ("x", "normal"),
    )
    memberships = make_records("unit_id area_id", (1, 1), (2, 2), (3, 2), (3, 2))
    memberships.append({"unit_id": 4, "area_id": 3, "valid_to": datetime(2024, 1, 1)})
    audit_df = registers.area_sheet_audit(
        spark, sources(spark, area_status=sheet_rows, unit_areas=memberships)
    )
    assert_rows(
        audit_df.select("typed_id", "unit_count", "problem"),
        ("2", 2, "misspelt_status"),
        ("2.5", 0, "unreadable_id"),
        ("3", 0, "empty_area"),
    )


def test_fanout_audit_counts_rows_for_tied_versions_without_materializing_join(spark):
    notes = [(1, gen, f"note {n}") for gen in (1, 2) for n in range(5000)] + [
        (1, 2, "only here")
    ]
    visits = [(1, gen, 0.0, float(n)) for gen in (1, 2) for n in range(gen - 1, 5000)]
    inputs = sources(
        spark,
        service_orders=[
            *make_records("order_no gen", (1, 1), (1, 2), (2, 1)),
            {"order_no": 1, "gen": 3, "created_at": datetime(2025, 2, 1)},
        ],
        order_notes=make_records("order_no gen description", *notes),
        dispatches=make_records("order_no gen km_start km_end", *visits),
    )
    tied_count = 5000 * 5000 + 5001 * 4999
    assert_rows(
        extract_fanout_audit(spark, inputs),
        (1, tied_count + 1, tied_count, 5000 * 5000 + 4999),
    )


def test_duplicate_keys_conflict_only_when_rows_differ(spark):
    employees = [
        ("7", "Ana"),
        ("007", "Ana"),
        ("8", "Bia"),
        ("8.0", None),
        ("8", "Bia"),
        ("x", "Eva"),
    ]
    inputs = sources(
        spark, employees=make_records("employee_id employee_name", *employees)
    )
    stats_by_table = {
        name: stats
        for name, *stats in collect_tuples(keys.source_key_audit(spark, inputs))
    }
    assert stats_by_table.pop("employees") == [6, 1, 2, 2, 1, 3]
    assert list(stats_by_table.values()) == [[0] * 6] * 6


def test_foreign_key_with_multiple_matches_is_counted_once(spark):
    inputs = sources(
        spark,
        consumer_units=make_records(
            "unit_id pole_id", (1, 1), (2, 2), (3, 3), (4, None)
        ),
        poles=make_records("pole_id pole_status", (1, "AT"), (1, "AT"), (2, "at")),
    )
    audit_df = keys.unmatched_reference_audit(spark, inputs)
    assert_rows(audit_df.filter("row_count > 0"), ("pole", 4, 1, 1, 2))


def test_classifies_logins_as_matched_unknown_ambiguous_or_no_number(spark):
    employees = [
        ("7", "Ana"),
        ("7.0", "Ana"),
        ("8", "Bia"),
        ("8", "Eva"),
        (None, "Ninguém"),
    ]
    logins = [(1, "C007", "t8"), (2, "C007", "E9"), (3, "PORTAL", "C007")]
    inputs = sources(
        spark,
        employees=make_records("employee_id employee_name", *employees),
        service_orders=make_records("order_no created_by status_by", *logins),
    )
    assert_rows(
        keys.login_directory_match(spark, inputs),
        ("C007", 7, 2, 1, 1, "matched", "Ana"),
        ("t8", 8, 0, 1, 2, "ambiguous", None),
        ("E9", 9, 0, 1, 0, "unknown", None),
        ("PORTAL", None, 1, 0, 0, "no_number", None),
    )


def test_validation_lists_all_failed_checks_in_order(spark):
    codes = {"order_type": 1, "subtype": "722", "status_type": 1, "status_code": "AB"}
    valid_order = {
        **codes,
        "created_by": "C7",
        "status_by": " CENTRAL",
        "locality_id": 1,
    }
    inputs = sources(
        spark,
        service_orders=[
            {**valid_order, "order_no": 1, "concluded_at": datetime(2025, 6, 1)},
            {
                **valid_order,
                "order_no": 2,
                "concluded_at": datetime(2025, 5, 31),
                "unit_id": 9,
            },
            {
                **valid_order,
                "order_no": 3,
                "created_at": None,
                "created_by": "tele",
                "subtype": "722 ",
            },
            {**valid_order, "order_no": 4, "status_code": None, "locality_id": None},
        ],
        code_lists=[{"list_name": name, **codes} for name in ("status", "subtype")],
        localities=[{"locality_id": 1}],
    )
    assert_rows(
        validation.order_validation(spark, inputs).select(
            "order_no", "accepted", "problems"
        ),
        (1, True, None),
        (2, False, "concluded_early,unknown_unit"),
        (3, False, "no_created_at,bad_login,unknown_subtype"),
        (4, False, "unknown_status,unknown_locality"),
    )


def test_funnel_assigns_each_interruption_to_first_failed_filter(spark):
    interruptions = [
        {"reference_date": "2025-02-30", "interruption_type": None, "net_impact": 1.0},
        {
            "reference_date": "2025-10-02 11:59:59",
            "equipment_code": None,
            "net_impact": 2.0,
        },
        {
            "reference_date": "2025/10/02 12:00:00",
            "equipment_type": None,
            "net_impact": 4.0,
        },
        {"interruption_type": None, "electrical_zone": "rede", "net_impact": 8.0},
        {"equipment_type": "JP", "equipment_code": None, "net_impact": math.nan},
    ]
    assert_rows(
        validation.interruption_filter_funnel(
            spark, sources(spark, interruptions=interruptions)
        ),
        ("unreadable_date", 1, 1.0),
        ("too_old", 1, 2.0),
        ("not_accidental", 1, 8.0),
        ("not_network", 0, 0.0),
        ("excluded_type", 1, 0.0),
        ("no_code", 0, 0.0),
        ("counted", 1, 4.0),
    )


def test_odometer_audit_compares_with_previous_visit_even_if_invalid(spark):
    readings = [
        (10.0, 20.0),
        (20.0, 20.0),
        (19.0, 5.0),
        (math.nan, 99.0),
        (6.0, 8.0),
        (7.0, 9.0),
    ]
    visits = [(n, 1, 1, datetime(2025, 3, n), *km) for n, km in enumerate(readings, 1)]
    columns = "order_no crew_id crew_type service_started_at km_start km_end"
    audit_df = validation.odometer_audit(
        spark, sources(spark, dispatches=make_records(columns, *visits))
    )
    actual_df = audit_df.select("order_no", "previous_km_end", "problem")
    assert_rows(actual_df, (3, 20.0, "reversed"), (6, 8.0, "rollback"))


def test_equipment_mentions_code_suggestions_and_hashtag_counts(spark):
    texts = ["81234AB123 e x81234ab123 #gml #gml", "81234AB125 #GML #gml", "89999ZZ999"]
    inputs = sources(
        spark,
        order_notes=make_records(
            "order_no description", *enumerate(texts), (3, "81234ab123")
        ),
        interruptions=[
            {"equipment_code": code} for code in ("81234AB123", "81234AB124")
        ],
    )
    assert_rows(
        descriptions.equipment_mentions(spark, inputs).filter("order_no = 0"),
        (0, 1, "81234AB123", True, True),
        (0, 2, "81234ab123", False, False),
    )
    assert_rows(
        descriptions.equipment_code_suggestions(spark, inputs),
        ("81234AB125", 1, "81234AB123", 1, 2),
        ("81234ab123", 1, "81234AB123", 0, 1),
        ("89999ZZ999", 1, None, None, 0),
    )
    assert_rows(
        descriptions.hashtag_census(spark, inputs), ("#gml", 2, 1), ("#GML", 1, 0)
    )


def test_column_profile_counts_code_points_and_treats_empty_string_as_non_null(spark):
    inputs = sources(
        spark,
        service_orders=[{"order_no": order_no} for order_no in range(4)],
        order_notes=make_records(
            "order_no description", (0, ""), (1, "🙂é"), (2, "🙂é")
        ),
    )
    profile = {
        name: stats
        for name, *stats in collect_tuples(report_column_profile(spark, inputs))
    }
    assert profile["description"] == [4, 1, 2, 2]
    assert profile["order_no"] == [4, 0, 4, None] and profile["latitude"] == [
        4,
        4,
        None,
        None,
    ]


def test_publication_diff_compares_column_value_sets_per_order(spark, tmp_path):
    def write_report(name, *rows, drop_columns=()):
        arrow_types = {
            column: ARROW_TYPES[dtype] for column, dtype in MAIN_REPORT_SCHEMA.items()
        }
        report = pa.Table.from_pylist(rows, pa.schema(arrow_types)).drop_columns(
            drop_columns
        )
        parquet.write_table(report, tmp_path / name)
        return str(tmp_path / name)

    columns = "order_no unit_id crew_name"
    dst_gap_row = {"order_no": 5, "status_at": datetime(2025, 3, 9, 2, 30, 0, 50_000)}
    old_path = write_report(
        "old",
        *make_records(
            columns, (1, 1, "a"), (2, 1, "a"), (2, 2, "b"), (4, 10, "a"), (4, 9, None)
        ),
        {"order_no": 5, "net_impact": 1.5},
    )
    new_path = write_report(
        "new",
        *make_records(columns, (2, 1, "b"), (2, 2, "a"), (3, 1, "a"), (4, 7, "a")),
        dst_gap_row,
    )
    assert_rows(
        compare_publications(spark, old_path, new_path),
        (1, None, "removed", None, None, None, None),
        (3, None, "added", None, None, None, None),
        (4, "unit_id", "changed", "9", "7", None, None),
        (4, "crew_name", "changed", None, None, None, None),
        (5, "net_impact", "changed", None, None, 1.5, None),
        (5, "status_at", "changed", None, "2025-03-09 02:30:00.050000", None, None),
    )
    with pytest.raises(SchemaError, match="lacks the columns category"):
        compare_publications(
            spark, old_path, write_report("cut", drop_columns=["category"])
        )
