"""Critical supply areas, as flagged for the task force in a manually maintained spreadsheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.numbers import to_nullable_long
from gridorders.functions.text import equals_ignoring_case, format_area_label
from gridorders.operators.joins import flag_membership
from gridorders.plans.network import current_memberships
from gridorders.sources.schemas import VERSION_KEY
from gridorders.sources.tables import Sources, Tables


def parse_area_status(sheet: DataFrame, config: ReportConfig) -> DataFrame:
    """Parse the sheet's `area_id` as a long and add the boolean column `critical`."""
    return sheet.withColumns(
        {
            "area_id": to_nullable_long(col("area_id")),
            "critical": equals_ignoring_case(col("status"), config.critical_status),
        }
    )


def with_critical_flag(
    rows: DataFrame, sheet: DataFrame, config: ReportConfig
) -> DataFrame:
    """Add the `critical_area` flag based on `area_id`. Unknown areas are never critical."""
    critical_areas = parse_area_status(sheet, config).filter("critical")
    flagged_df = flag_membership(rows, critical_areas, ["area_id"], "critical_area")
    flag_value = when(col("critical_area"), config.critical_flag).otherwise(
        config.ordinary_flag
    )
    return flagged_df.withColumn("critical_area", flag_value)


def mark_critical_areas(
    rows: DataFrame, sheet: DataFrame, config: ReportConfig
) -> DataFrame:
    """Add `critical_area` and replace the official `area_name` with a formatted `area_label`."""
    is_critical = col("critical_area") == config.critical_flag
    label = format_area_label(
        col("area_name"), col("area_id"), is_critical, config.critical_suffix
    )
    return (
        with_critical_flag(rows, sheet, config)
        .withColumn("area_label", label)
        .drop("area_name")
    )


def area_status_load(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Load the manually maintained area status sheets into one typed DataFrame."""
    return parse_area_status(Tables(spark, sources)["area_status"], config)


def order_critical_areas(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Join each order row to its unit's current areas, then flag and label the critical ones."""
    tables = Tables(spark, sources)
    tables.check("service_orders", "unit_areas", "code_lists", "area_status")
    return (
        tables["service_orders"]
        .join(current_memberships(tables), "unit_id", "left")
        .join(tables.code_list("area"), "area_id", "left")
        .transform(mark_critical_areas, tables["area_status"], config)
        .select(*VERSION_KEY, "area_id", "critical_area", "area_label")
    )
