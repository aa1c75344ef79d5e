"""Audits of the pole register and the area sheet, which the reports use without validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, floor, hypot, least, lit, median, when

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.numbers import is_finite
from gridorders.functions.text import normalize_letters, first_matching_label
from gridorders.operators.joins import flag_membership, lookup
from gridorders.plans.areas import parse_area_status
from gridorders.plans.network import (
    POSITION_COLUMNS,
    active_poles,
    units_per_area,
    poles_with_valid_position,
)
from gridorders.sources.tables import Sources, Tables

_GRID_KM = 10_000


def _median_metres(poles: DataFrame, axis: str) -> Column:
    """Compute the median along one axis, bucketed to whole kilometres to bound cardinality."""
    km_bucket = least(floor(col(axis) / 1000), lit(_GRID_KM))
    return poles.agg(median(km_bucket) * 1000).scalar()


def pole_position_audit(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    max_metres: float = 1_000_000.0,
) -> DataFrame:
    """Report active poles with invalid coordinates, with the number of units affected.

    A position is 'missing', 'zero', or 'remote' (beyond `max_metres` from the network's median).
    If ten times its northing is in range, it is a 'dropped_digit' and that northing is suggested.
    """
    tables = Tables(spark, sources)
    x, y = (col(axis) for axis in POSITION_COLUMNS)
    medians = {
        f"median_{axis}": _median_metres(poles_with_valid_position(tables), axis)
        for axis in POSITION_COLUMNS
    }

    def is_within_range(northing: Column) -> Column:
        distance = hypot(x - col("median_easting"), northing - col("median_northing"))
        return distance <= max_metres

    problem_rules = [
        (~(is_finite(x) & is_finite(y)).eqNullSafe(True), "missing"),
        ((x <= 0) | (y <= 0), "zero"),
        (is_within_range(y), "sound"),
        (is_within_range(y * 10), "dropped_digit"),
    ]
    classified_df = (
        active_poles(tables, config)
        .withColumns(medians)
        .select(
            "pole_id",
            *POSITION_COLUMNS,
            first_matching_label(problem_rules, "remote").alias("problem"),
        )
    )
    unit_counts = (
        tables["consumer_units"].groupBy("pole_id").agg(count("*").alias("unit_count"))
    )
    return (
        classified_df.filter("problem != 'sound'")
        .distinct()
        .withColumn(
            "suggested_northing", when(col("problem") == "dropped_digit", y * 10)
        )
        .transform(lookup, unit_counts, ["pole_id"])
        .fillna({"unit_count": 0})
    )


def area_sheet_audit(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Report apparent critical-area entries that have no effect, with the number of units affected.

    The `problem` is 'unreadable_id', 'empty_area' (no unit belongs to the area), or
    'misspelt_status' (the status differs only in accents, spacing or punctuation).
    """
    tables = Tables(spark, sources)
    raw_sheet = tables["area_status"].withColumn("typed_id", col("area_id"))
    sheet = parse_area_status(raw_sheet, config)
    matches_critical = normalize_letters(col("status")) == normalize_letters(
        lit(config.critical_status)
    )
    problem_rules = [
        (col("area_id").isNull(), "unreadable_id"),
        (col("unit_count").isNull(), "empty_area"),
        (~col("marked"), "misspelt_status"),
    ]
    return (
        sheet.filter(matches_critical)
        .distinct()
        .transform(lookup, units_per_area(tables), ["area_id"])
        .transform(flag_membership, sheet.filter("critical"), ["area_id"], "marked")
        .withColumn("problem", first_matching_label(problem_rules, "sound"))
        .filter("problem != 'sound'")
        .select("typed_id", "area_name", "status", "area_id", "unit_count", "problem")
        .fillna({"unit_count": 0})
    )
