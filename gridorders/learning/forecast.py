"""Four-week forecast of daily new orders per district, for crew planning."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    to_date,
    try_divide,
    weekday,
    when,
)

from gridorders.analytics.workload import fill_missing_days
from gridorders.functions.times import calendar_day
from gridorders.plans.orders import current_orders_with_locality
from gridorders.sources.tables import Sources, Tables

# Window lengths in days. All are whole weeks, so that every weekday has equal weight.
HORIZON, HALF_YEAR, YEAR = 28, 182, 364

# Smoothing pseudo-counts: the order count at which an observed ratio weighs as much as its prior.
WEEKDAY_EVIDENCE, SEASON_EVIDENCE = 1000, 200


def _lagged_order_count(min_lag: int, max_lag: int, *partition_cols: Column) -> Column:
    """Count a district's orders from `min_lag` to `max_lag` days before the first forecast day."""
    orders_in_range = when(
        col("days_back").between(min_lag, max_lag), col("orders")
    ).otherwise(0)
    return F.sum(orders_in_range).over(
        Window.partitionBy("district_code", *partition_cols)
    )


def _sum_across_districts(column: str) -> Column:
    """Sum `column` across all districts, each of which has one row per forecast day."""
    return F.sum(column).over(Window.partitionBy("calendar_day"))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def forecast_district_orders(
    spark: SparkSession, sources: Sources, cutoff: date = date(2025, 12, 1)
) -> DataFrame:
    """Forecast daily orders for 28 days from `cutoff`, alongside actuals and a flat baseline.

    The forecast is the product of the last four weeks' volume across all districts, a seasonal
    factor from the same weeks a year earlier, the district's share, and its day-of-week profile.
    Profiles of low-volume districts are shrunk towards the global profile.
    """
    orders_df = current_orders_with_locality(Tables(spark, sources)).filter(
        "created_at IS NOT NULL"
    )
    daily_df = orders_df.groupBy(
        "district_code", to_date("created_at").alias("calendar_day")
    ).agg(count("*").alias("orders"))
    gap_filled_df = fill_missing_days(
        daily_df, cutoff, cutoff + timedelta(days=HORIZON - 1)
    )
    features_df = (
        gap_filled_df.withColumn(
            "days_back", datediff(calendar_day(cutoff), "calendar_day")
        )
        .withColumns(
            {
                "history_days": F.max("days_back").over(
                    Window.partitionBy("district_code")
                ),
                "latest": _lagged_order_count(1, HORIZON),
                "half_year": _lagged_order_count(1, HALF_YEAR),
                "on_weekday": _lagged_order_count(
                    1, HALF_YEAR, weekday("calendar_day")
                ),
                "latest_last_year": _lagged_order_count(YEAR + 1, YEAR + HORIZON),
                "horizon_last_year": _lagged_order_count(YEAR + 1 - HORIZON, YEAR),
            }
        )
        .filter(col("days_back").between(1 - HORIZON, 0) & (col("history_days") > 0))
    )

    has_last_year = (
        F.max("history_days").over(Window.partitionBy("calendar_day")) >= YEAR + HORIZON
    )
    last_year_ratio = (_sum_across_districts("horizon_last_year") + SEASON_EVIDENCE) / (
        _sum_across_districts("latest_last_year") + SEASON_EVIDENCE
    )
    seasonal_factor = when(has_last_year, last_year_ratio).otherwise(1.0)
    district_share = (
        sum(
            _safe_divide(col(name), _sum_across_districts(name))
            for name in ("latest", "half_year")
        )
        / 2
    )
    global_weekday_share = _safe_divide(
        _sum_across_districts("on_weekday"), _sum_across_districts("half_year")
    )
    weekday_share = (col("on_weekday") + WEEKDAY_EVIDENCE * global_weekday_share) / (
        col("half_year") + WEEKDAY_EVIDENCE
    )
    weekly_volume = _sum_across_districts("latest") * 7 / HORIZON
    return features_df.select(
        "district_code",
        "calendar_day",
        col("orders").alias("actual_orders"),
        (col("latest") / HORIZON).alias("baseline_orders"),
        (weekly_volume * seasonal_factor * district_share * weekday_share).alias(
            "forecast_orders"
        ),
    )
