"""Filter monitored orders and select the current version of each order number."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, when

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.times import elapsed, timestamp_literal
from gridorders.operators.ordered import with_global_row_number
from gridorders.operators.rows import latest_per_key
from gridorders.sinks.reports import write_parquet
from gridorders.sources.tables import Sources, Tables

# Version precedence, descending with nulls last: a concluded version outranks a newer open one.
VERSION_ORDER_COLUMNS = ("concluded_at", "created_at", "gen", "cpu")


def is_since_start(config: ReportConfig) -> Column:
    return col("created_at") >= timestamp_literal(config.since)


def has_monitored_subtype(config: ReportConfig) -> Column:
    return col("subtype").isin(list(config.subtypes))


def filter_monitored_orders(orders: DataFrame, config: ReportConfig) -> DataFrame:
    """Keep rows with a monitored subtype that were created on or after the start date."""
    return orders.filter(is_since_start(config) & has_monitored_subtype(config))


def current_orders(orders: DataFrame) -> DataFrame:
    """Return the latest version of each order number, ranked by `VERSION_ORDER_COLUMNS`."""
    return latest_per_key(orders, ["order_no"], VERSION_ORDER_COLUMNS)


def current_orders_with_locality(tables: Tables) -> DataFrame:
    """Return current orders with their region, district and section; null if unmatched."""
    orders = current_orders(tables["service_orders"])
    return orders.join(tables["localities"], "locality_id", "left")


def is_open() -> Column:
    return col("concluded_at").isNull()


def turnaround_hours() -> Column:
    """Return hours from creation to conclusion; null if negative or either timestamp is missing."""
    created_at = col("created_at")
    concluded_at = col("concluded_at")
    return when(
        concluded_at >= created_at,
        elapsed(created_at, concluded_at, timedelta(hours=1)),
    )


def latest_order_versions(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the latest version of each order number, with its version count."""
    orders = Tables(spark, sources)["service_orders"]
    value_columns = orders.columns[1:]
    sort_key = struct(
        *VERSION_ORDER_COLUMNS,
        *(name for name in value_columns if name not in VERSION_ORDER_COLUMNS),
    )
    latest_per_order = (
        orders.distinct()
        .groupBy("order_no")
        .agg(F.max(sort_key).alias("latest"), count("*").alias("version_count"))
    )
    return latest_per_order.selectExpr(
        "order_no", *(f"latest.{name}" for name in value_columns), "version_count"
    )


def orders_newest_first_export(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    output: str | None = None,
) -> DataFrame:
    """Export the monitored order rows, numbered and sorted newest first across all files."""
    tables = Tables(spark, sources)
    output = tables.output_folder(output, "order-export")
    orders = filter_monitored_orders(tables["service_orders"], config).select(
        "order_no", "cpu", "gen", "created_at", "subtype", "status_code", "concluded_at"
    )
    sort_order = [desc(name) for name in ("created_at", "order_no", "cpu", "gen")]
    return write_parquet(
        with_global_row_number(orders, sort_order, "sort_position"), output
    )
