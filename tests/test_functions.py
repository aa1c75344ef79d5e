"""Test column expressions against hand-computed results. All logins and text are synthetic."""

import math
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from gridorders.config import YEAR_END_2025 as RULES
from gridorders.functions import logins, numbers, text, times
from tests.builders import make_df, collect_tuples


def evaluate(spark, column_fn, values, dtype="string"):
    df = make_df(spark, f"value {dtype}", [(value,) for value in values])
    return dict(
        zip(
            values,
            (row[0] for row in collect_tuples(df.select(column_fn(col("value"))))),
        )
    )


def check(spark, column_fn, expected, dtype="string"):
    assert evaluate(spark, column_fn, list(expected), dtype) == expected


def test_to_nullable_long_parses_integers_in_decimal_and_scientific_notation(spark):
    expected = {
        "007": 7,
        "12.0": 12,
        "1e3": 1000,
        " 1.4007E4\t": 14007,
        "-5.": -5,
        "+.5e1": 5,
    }
    expected |= {
        "1200e-2": 12,
        "-0.0": 0,
        "0e99999999999999999999": 0,
        "0" * 50 + "1": 1,
    }
    expected |= {"9223372036854775807": 2**63 - 1, "-9223372036854775808.0": -(2**63)}
    check(spark, numbers.to_nullable_long, expected)


def test_to_nullable_long_returns_null_for_invalid_input(spark):
    invalid = [
        None,
        "",
        ".",
        "e3",
        "tbd",
        "12.5",
        "1,000",
        "1 2",
        "１２",
        "\xa07",
        "7d",
        "0x1F",
        "NaN",
    ]
    invalid += [
        "9223372036854775808",
        "1e19",
        "1e-999999999",
        "1e999999999",
        "1." + "0" * 40 + "1",
    ]
    check(spark, numbers.to_nullable_long, dict.fromkeys(invalid))


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.from_regex(r"-?[0-9]{1,20}(\.[05]{0,3})?(e-?[0-9]{1,2})?", fullmatch=True)
    )
)
def test_to_nullable_long_matches_exact_arithmetic(spark, literals):
    def parse_exact(literal):
        value = Fraction(literal)
        return (
            int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        )

    check(
        spark,
        numbers.to_nullable_long,
        {literal: parse_exact(literal) for literal in literals},
    )


def test_odometer_distance_keeps_negatives_and_maps_nan_to_null(spark):
    expected = {130.0: 30.0, 90.0: -10.0, None: None, math.nan: None}
    check(
        spark,
        lambda end: numbers.odometer_distance(lit(100.0), end),
        expected,
        "double",
    )


def test_extract_equipment_code_returns_first_match_verbatim(spark):
    expected = {
        "x 81234ab123 y 89999ZZZZZ": "81234ab123",
        "tel 5548999123456": "8999123456",
        "8１２３４AB123": "8１２３４AB123",
        "x" * 30_000 + "81234AB123": "81234AB123",
        "81234AB12": None,
        "": None,
        None: None,
    }
    check(
        spark,
        lambda value: text.extract_equipment_code(value, RULES.equipment_pattern),
        expected,
    )


def test_classify_keywords_respects_rule_order(spark):
    expected = {"#VCQSD e #GML": "#GML", "#GMLX": "#GML", "a#VCQSD": "#VCQSD"}
    expected |= dict.fromkeys(["#gml", "# GML", "", None], "OUTROS")
    check(
        spark,
        lambda value: text.classify_keywords(value, RULES.category_rules, "OUTROS"),
        expected,
    )
    check(
        spark,
        lambda value: text.classify_keywords(value, [], "OUTROS"),
        {"#GML": "OUTROS"},
    )


def test_status_match_ignores_only_case_and_surrounding_whitespace(spark):
    expected = dict.fromkeys(["\tFORÇA Tarefa\n", "\xa0força tarefa\u2003"], True)
    near_misses = [
        "forca tarefa",
        "forc\u0327a tarefa",
        "força  tarefa",
        "força-tarefa",
        None,
    ]
    expected |= dict.fromkeys(near_misses, False)
    check(
        spark, lambda value: text.equals_ignoring_case(value, "força tarefa"), expected
    )


def test_null_passes_exclusion_filter_and_recodes_to_default(spark):
    check(
        spark,
        lambda value: text.is_none_of(value, ["JP"]),
        {"JP": False, "jp": True, None: True},
    )
    classes = {"PT": "T", "T": "C", "pt": "C", None: "C"}
    check(spark, lambda value: text.recode_values(value, {"PT": "T"}, "C"), classes)


def test_bigrams_ignore_case_and_punctuation(spark):
    expected = {
        "Poda, já!\xa0PODA já 2": ["poda já", "já poda", "já 2"],
        "só": [],
        "": [],
    }
    check(spark, lambda value: text.distinct_bigrams(text.words(value)), expected)


def test_plain_words_excludes_codes_and_numbers(spark):
    check(
        spark,
        text.plain_words,
        {"Chave 81234AB123, rua São 12 ref8x": ["chave", "rua", "são"]},
    )


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ('a","b', "c"),
        ("a", 'b","c'),
    ]
    hashes = make_df(spark, "x string, y string", rows).select(
        text.fingerprint("x", "y")
    )
    assert hashes.distinct().count() == len(rows)


def test_extract_employee_id_accepts_only_staff_logins(spark):
    expected = {"c00123": 123, "T12x9": 12, "Ex5": 5}
    expected |= dict.fromkeys(
        ["W123", " C1", "CALLCENTER", "C１2", "C" + "9" * 19, "", None]
    )
    check(
        spark,
        lambda value: logins.extract_employee_id(value, RULES.staff_prefixes),
        expected,
    )


def test_parse_year_first_requires_full_match_and_valid_date(spark):
    expected = {
        "2025-03-04": datetime(2025, 3, 4),
        "2025/03/09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "0001-01-01": datetime(1, 1, 1),
        "1582-10-10": datetime(1582, 10, 10),
    }
    invalid = [
        "2025-02-29",
        "0000-01-01",
        "2025-03/04",
        "2025-3-4",
        "2025-03-04\n",
        " 2025-03-04",
    ]
    invalid += [
        "2025-03-04T01:00:00",
        "2025-03-04 24:00:00",
        "2025-03-04 23:59:60",
        "",
        None,
    ]
    check(spark, times.parse_year_first, expected | dict.fromkeys(invalid))


def test_date_pushdown_filter_applies_inclusive_lower_bound_to_both_formats(spark):
    days = [date(2025, 10, 2) + timedelta(days=offset) for offset in range(-400, 400)]
    expected = {
        f"{day:%Y{s}%m{s}%d}": day >= date(2025, 10, 2) for day in days for s in "-/"
    }
    check(
        spark,
        lambda value: times.date_pushdown_filter(value, date(2025, 10, 2)),
        expected,
    )


def test_nanoseconds_floor_to_microseconds_before_and_after_epoch(spark):
    nanos = [1999, 1000, 0, -1, -1000, -1001, 1_741_487_400_000_001_999, -(2**63) + 1]
    expected = {
        n: datetime(1970, 1, 1) + timedelta(microseconds=n // 1000) for n in nanos
    }
    check(spark, times.from_epoch_nanoseconds, expected | {None: None}, "bigint")


def test_elapsed_time_ignores_daylight_saving(spark):
    start = datetime(2025, 3, 9, 1)
    end = datetime(2025, 3, 9, 4, 0, 0, 360)
    hours = times.elapsed(
        times.timestamp_literal(start), times.timestamp_literal(end), timedelta(hours=1)
    )
    assert spark.range(1).select(hours).first()[0] == pytest.approx(
        3.0000001, abs=1e-12
    )


def test_parse_with_formats_requires_full_match_and_valid_timestamp(spark):
    formats = ["yyyy-MM-dd'T'HH:mm:ss.SSS", "yyyy/MM/dd HH:mm", "yyyyMMdd"]
    expected = {
        "2025-03-09T02:30:09.250": datetime(2025, 3, 9, 2, 30, 9, 250_000),
        "2025/04/03 23:59": datetime(2025, 4, 3, 23, 59),
        "20240229": datetime(2024, 2, 29),
    }
    invalid = [
        None,
        "",
        "20250229",
        "00000101",
        "20240229\n",
        "2025/04/03 24:00",
        "2025-04-03",
    ]
    expected |= dict.fromkeys([*invalid, "2025-03-09T02:30:09x250"])
    check(spark, lambda value: times.parse_with_formats(value, formats), expected)
    with pytest.raises(ValueError, match="has yy;"):
        times.parse_with_formats(lit(""), ["yy-MM-dd"])
