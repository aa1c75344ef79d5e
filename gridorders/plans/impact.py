"""Interruption impact: the number of customers without supply, per piece of equipment."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.numbers import nan_to_null
from gridorders.functions.text import is_none_of, recode_values
from gridorders.functions.times import (
    timestamp_literal,
    parse_year_first,
    date_pushdown_filter,
)
from gridorders.operators.joins import lookup_with_default
from gridorders.operators.rows import with_column_evaluated_once
from gridorders.plans.notes import with_equipment_code
from gridorders.sources.schemas import TEXT, VERSION_KEY
from gridorders.sources.tables import Sources, Tables

# Equipment classes. The same code can occur in both; impacts are never summed across classes.
SWITCH, TRANSFORMER = "C", "T"
EQUIPMENT_KEY = ("equipment_code", "equipment_class")


def _has_string_dates(interruptions: DataFrame) -> bool:
    return dict(interruptions.dtypes)["reference_date"] == TEXT


def interruption_time(interruptions: DataFrame) -> Column:
    """Return the interruption timestamp, or null if the date cannot be parsed."""
    reference_date = col("reference_date")
    return (
        parse_year_first(reference_date)
        if _has_string_dates(interruptions)
        else reference_date
    )


def interruption_impact() -> Column:
    """Return the impact, with null and NaN as 0. Negative values are corrections and are kept."""
    return coalesce(nan_to_null("net_impact"), lit(0.0))


def equipment_class(config: ReportConfig) -> Column:
    return recode_values(
        col("equipment_type"), {config.transformer_type: TRANSFORMER}, SWITCH
    )


def selection_rules(config: ReportConfig) -> dict[str, Column]:
    """Return the non-date predicates an interruption must satisfy, keyed by rejection reason."""
    return {
        "not_accidental": col("interruption_type") == config.interruption_type,
        "not_network": col("electrical_zone") == config.electrical_zone,
        "excluded_type": is_none_of(
            col("equipment_type"), config.excluded_equipment_types
        ),
        "no_code": col("equipment_code").isNotNull(),
    }


def parse_interruption_dates(
    interruptions: DataFrame, start: datetime | None = None
) -> DataFrame:
    """Parse dates into `reference_at`; keep rows with a valid date, from `start` on if given."""
    parsed = with_column_evaluated_once(
        interruptions, "reference_at", interruption_time(interruptions)
    )
    if start is None:
        return parsed.filter("reference_at IS NOT NULL")
    is_recent = col("reference_at") >= timestamp_literal(start)
    if _has_string_dates(interruptions):
        is_recent = (
            date_pushdown_filter(col("reference_date"), start.date()) & is_recent
        )
    return parsed.filter(is_recent)


def filter_recent_export(interruptions: DataFrame, config: ReportConfig) -> DataFrame:
    """Filter the export to rows that qualify as of `config.as_of` or later, with dates parsed."""
    filtered = interruptions.filter(reduce(and_, selection_rules(config).values()))
    recent = parse_interruption_dates(filtered, config.impact_start)
    return recent.withColumn("reference_date", col("reference_at")).drop("reference_at")


def qualifying_interruptions(
    interruptions: DataFrame, config: ReportConfig, start: datetime | None = None
) -> DataFrame:
    """Return the equipment key, `reference_at` and `impact` of accidental network interruptions."""
    filtered = interruptions.filter(reduce(and_, selection_rules(config).values()))
    return parse_interruption_dates(filtered, start).select(
        "equipment_code",
        equipment_class(config).alias("equipment_class"),
        "reference_at",
        interruption_impact().alias("impact"),
    )


def recent_totals(interruptions: DataFrame, config: ReportConfig) -> DataFrame:
    """Aggregate `interruption_count` and `net_impact` by code and class over the impact window.

    The window has no upper bound: records dated after the as-of time are included.
    """
    recent = qualifying_interruptions(interruptions, config, config.impact_start)
    return recent.groupBy(*EQUIPMENT_KEY).agg(
        count("*").alias("interruption_count"), F.sum("impact").alias("net_impact")
    )


def recent_impact_by_code(interruptions: DataFrame, config: ReportConfig) -> DataFrame:
    """Return each code's recent switch total, even if 0, falling back to its transformer total."""
    recent = qualifying_interruptions(interruptions, config, config.impact_start)
    switch_total, transformer_total = (
        F.sum(when(col("equipment_class") == class_code, col("impact")))
        for class_code in (SWITCH, TRANSFORMER)
    )
    return recent.groupBy("equipment_code").agg(
        when(switch_total.isNotNull(), SWITCH)
        .otherwise(TRANSFORMER)
        .alias("equipment_class"),
        coalesce(switch_total, transformer_total).alias("net_impact"),
    )


def with_net_impact(
    rows: DataFrame, totals: DataFrame, salt: str = "order_no"
) -> DataFrame:
    """Look up `net_impact` by `equipment_code`: 0 for unmatched codes, null for null codes."""
    return lookup_with_default(rows, totals, "equipment_code", "net_impact", 0.0, salt)


def equipment_interruption_impact(
    rows: DataFrame, interruptions: DataFrame, config: ReportConfig
) -> DataFrame:
    """Extract `equipment_code` from `description` and add its recent `net_impact`."""
    rows_with_code = with_equipment_code(rows, config)
    return with_net_impact(rows_with_code, recent_impact_by_code(interruptions, config))


def equipment_impact_totals(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Aggregate recent accidental network interruptions by equipment code and class."""
    return recent_totals(Tables(spark, sources)["interruptions"], config)


def order_interruption_impact(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Return the recent impact of the equipment referenced in each order note."""
    tables = Tables(spark, sources)
    notes = equipment_interruption_impact(
        tables["order_notes"], tables["interruptions"], config
    )
    return notes.select(*VERSION_KEY, "equipment_code", "net_impact")
