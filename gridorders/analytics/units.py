"""Consumer unit history: repeat requests and supply area changes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    struct,
    when,
)

from gridorders.operators.ordered import LastBefore, scan_in_order
from gridorders.operators.rows import union_by_name
from gridorders.operators.runs import condense_events, merge_spans
from gridorders.plans.orders import current_orders, is_open
from gridorders.sources.tables import Sources, Tables


def unit_request_episodes(
    spark: SparkSession, sources: Sources, gap: timedelta = timedelta(days=30)
) -> DataFrame:
    """Sessionize each unit's orders into episodes with at most `gap` between consecutive orders.

    Only episodes with multiple orders are returned, to identify customers with repeat requests.
    """
    orders = current_orders(Tables(spark, sources)["service_orders"])
    spans = condense_events(
        orders.dropna(subset=["unit_id", "created_at"]),
        ["unit_id", "subtype"],
        "created_at",
        gap,
        F.min(struct("created_at", "order_no")).alias("first_order"),
        count("*").alias("orders"),
        count_if(is_open()).alias("open"),
    )
    episodes = merge_spans(
        spans,
        ["unit_id"],
        gap,
        F.min("first_order")["order_no"].alias("first_order_no"),
        F.sum("orders").alias("order_count"),
        count_distinct("subtype").alias("subtype_count"),
        F.sum("open").alias("open_count"),
    )
    return episodes.filter("order_count > 1")


def area_at_order_time(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the supply area of each order's unit at creation time, along with its current area.

    This as-of join unions each unit's orders and membership end times, then scans them in reverse
    chronological order, starting from the current membership. The last membership scanned before
    an order is the one that was valid when the order was created.
    """
    tables = Tables(spark, sources)
    orders = current_orders(tables["service_orders"])
    memberships = (
        tables["unit_areas"]
        .filter("area_id IS NOT NULL")
        .groupBy("unit_id", col("valid_to").alias("time"))
        .agg(F.min("area_id").alias("area_id"))
        .withColumn("open_area_id", when(col("time").isNull(), col("area_id")))
    )
    timeline = scan_in_order(
        union_by_name(
            [
                orders.selectExpr("order_no", "unit_id", "created_at AS time"),
                memberships,
            ]
        ),
        ["unit_id"],
        [col("open_area_id").isNull(), desc("time"), asc_nulls_last("order_no")],
        area_passed=LastBefore("area_id"),
        area_now=LastBefore("open_area_id"),
    )
    area_at_creation = when(col("time").isNotNull(), col("area_passed"))
    return timeline.filter("order_no IS NOT NULL").select(
        "order_no",
        "unit_id",
        col("time").alias("created_at"),
        area_at_creation.alias("area_then"),
        "area_now",
        (area_at_creation != col("area_now")).eqNullSafe(True).alias("moved"),
    )
