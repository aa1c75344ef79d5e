"""Extract equipment codes and programme categories from order descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.text import classify_keywords, extract_equipment_code
from gridorders.operators.rows import with_column_evaluated_once
from gridorders.sources.schemas import VERSION_KEY
from gridorders.sources.tables import Sources, Tables


def category(config: ReportConfig) -> Column:
    """Classify `description` into a programme category using the hashtag rules."""
    return classify_keywords(
        col("description"), config.category_rules, config.default_category
    )


def is_uncategorised(config: ReportConfig) -> Column:
    """Check that `description` is non-null and matches no hashtag rule."""
    return col("description").isNotNull() & (
        category(config) == config.default_category
    )


def with_category(rows: DataFrame, config: ReportConfig) -> DataFrame:
    return rows.withColumn("category", category(config))


def with_equipment_code(rows: DataFrame, config: ReportConfig) -> DataFrame:
    """Add `equipment_code`: the first code in `description`, or null."""
    code = extract_equipment_code("description", config.equipment_pattern)
    return with_column_evaluated_once(rows, "equipment_code", code)


def extract_order_equipment(notes: DataFrame, config: ReportConfig) -> DataFrame:
    """Return the distinct (`order_no`, `equipment_code`) pairs from the notes of all versions."""
    order_equipment = with_equipment_code(notes, config).select(
        "order_no", "equipment_code"
    )
    return order_equipment.dropna(subset=["equipment_code"]).distinct()


def note_equipment_codes(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Return the first equipment code in each order description."""
    notes = Tables(spark, sources)["order_notes"]
    return with_equipment_code(notes, config).select(*VERSION_KEY, "equipment_code")


def note_categories(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Return the category of each order description, applying the hashtag rules in order."""
    notes = Tables(spark, sources)["order_notes"]
    return with_category(notes, config).select(*VERSION_KEY, "category")
