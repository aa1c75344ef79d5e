"""Workload metrics: order volume by territory, turnaround times, backlog and ageing."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    grouping_id,
    lit,
    struct,
    to_date,
)

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.numbers import sum_or_zero
from gridorders.functions.times import (
    calendar_day,
    explode_date_range,
    timestamp_literal,
)
from gridorders.operators.ordered import exact_quantiles
from gridorders.operators.rows import union_by_name, with_placeholders
from gridorders.plans.orders import (
    current_orders_with_locality,
    is_open,
    turnaround_hours,
)
from gridorders.sources.tables import Sources, Tables
from gridorders.storage import checkpoint_to_storage

TERRITORY = ("region_code", "district_code", "section_code")

# Age bands in whole days, with inclusive bounds.
AGE_BANDS = {"days_0_7": (0, 7), "days_8_30": (8, 30), "days_31_90": (31, 90)}


def territory_rollup(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count orders, open orders and distinct units by section, district, region and in total.

    `level_name` distinguishes subtotals from groups with a null code. A unit can have orders in
    several sections, so unit counts are not additive.
    """
    orders = current_orders_with_locality(Tables(spark, sources))
    unit_totals = orders.groupBy(*TERRITORY, "unit_id").agg(
        count("*").alias("orders"), count_if(is_open()).alias("open")
    )
    level = lit(["section", "district", "region", "total"])[bit_count(grouping_id())]
    rollup = unit_totals.rollup(*TERRITORY).agg(
        level.alias("level_name"),
        F.sum("orders").alias("order_count"),
        F.sum("open").alias("open_count"),
        count_distinct("unit_id").alias("unit_count"),
    )
    # A rollup over empty input has no grand total row, so add a placeholder for it.
    return (
        with_placeholders(rollup, "level_name", ["total"])
        .groupBy("level_name", *TERRITORY)
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("order_count", "open_count", "unit_count")
            )
        )
    )


def turnaround_percentiles(spark: SparkSession, sources: Sources) -> DataFrame:
    """Summarize hours from creation to conclusion per region and subtype, with exact quantiles.

    Open orders and orders concluded before their creation time are excluded.
    """
    orders = current_orders_with_locality(Tables(spark, sources))
    group_cols = ["region_code", "subtype"]
    durations = orders.select(*group_cols, turnaround_hours().alias("hours"))
    return exact_quantiles(
        durations, group_cols, "hours", median_hours=0.5, p90_hours=0.9
    ).selectExpr(
        *group_cols,
        "count AS order_count",
        "mean AS mean_hours",
        "median_hours",
        "p90_hours",
        "max AS max_hours",
    )


def daily_backlog(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Count opened, concluded and outstanding orders per district and day.

    Covers every day from the start date through the as-of date, including days with no activity.
    The backlog includes orders from before the start date. Orders concluded before their creation
    time are excluded.
    """
    start_date = config.since
    end_date = config.as_of.date()
    orders = current_orders_with_locality(Tables(spark, sources)).filter(
        "created_at IS NOT NULL AND (concluded_at IS NULL OR concluded_at >= created_at)"
    )
    events = orders.unpivot(
        "district_code", ["created_at", "concluded_at"], "event", "time"
    )
    daily_counts = events.groupBy(
        "district_code", to_date("time").alias("calendar_day")
    ).agg(
        count_if(col("event") == "created_at").alias("opened_count"),
        count_if(col("event") == "concluded_at").alias("concluded_count"),
    )
    filled_counts = fill_missing_days(daily_counts, start_date, end_date).filter(
        "calendar_day IS NOT NULL"
    )
    cumulative_window = Window.partitionBy("district_code").orderBy("calendar_day")
    backlog = F.sum(col("opened_count") - col("concluded_count")).over(
        cumulative_window
    )
    in_date_range = col("calendar_day").between(
        calendar_day(start_date), calendar_day(end_date)
    )
    return filled_counts.withColumn("backlog", backlog).filter(in_date_range)


def fill_missing_days(
    daily_counts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Zero-fill counts per `district_code` and `calendar_day` from `start_date` to `end_date`."""
    keys = ["district_code", "calendar_day"]
    daily_counts = checkpoint_to_storage(daily_counts)
    districts = daily_counts.select("district_code").distinct()
    date_spine = districts.withColumn(
        "calendar_day", explode_date_range(start_date, end_date)
    )
    agg_exprs = (
        sum_or_zero(name).alias(name)
        for name in daily_counts.columns
        if name not in keys
    )
    return union_by_name([daily_counts, date_spine]).groupBy(*keys).agg(*agg_exprs)


def open_order_ageing(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Count orders outstanding at the as-of time by age band, per district and subtype.

    Orders concluded after the as-of time also count as outstanding. Age is measured in complete
    24-hour days.
    """
    as_of = timestamp_literal(config.as_of)
    outstanding = current_orders_with_locality(Tables(spark, sources)).filter(
        (col("created_at") <= as_of) & (is_open() | (col("concluded_at") > as_of))
    )
    age = floor(
        (as_of - col("created_at")).cast("long") / timedelta(days=1).total_seconds()
    )
    return outstanding.groupBy("district_code", "subtype").agg(
        *(
            count_if(age.between(*bounds)).alias(band)
            for band, bounds in AGE_BANDS.items()
        ),
        count_if(age > 90).alias("days_over_90"),
        F.min(struct("created_at", "order_no"))["order_no"].alias("oldest_order_no"),
        F.max(age).alias("oldest_days"),
    )
