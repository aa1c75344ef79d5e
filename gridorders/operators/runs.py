"""Gap-based sessionisation of events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from gridorders.functions.times import interval_literal, time_bucket


def condense_events(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *agg_exprs: Column,
) -> DataFrame:
    """Pre-aggregate events into spans (`started_at`, `ended_at`) per key and `gap`-sized bucket.

    Events in one time bucket are less than `gap` apart, so they belong to the same session. The
    row count per key is then bounded by the time range, regardless of the number of events.
    """
    grouped = events.groupBy(*keys, time_bucket(col(time_col), gap).alias("_period"))
    bounds = F.min(time_col).alias("started_at"), F.max(time_col).alias("ended_at")
    return grouped.agg(*bounds, *agg_exprs).drop("_period")


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, *agg_exprs: Column
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap` apart into one row per session."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans.withColumn(
        "_opens_run", col("started_at") > max_previous_end + interval_literal(gap)
    )
    sessionised_df = flagged_df.withColumn("_run", count_if("_opens_run").over(window))
    bounds = F.min("started_at").alias("started_at"), F.max("ended_at").alias(
        "ended_at"
    )
    return sessionised_df.groupBy(*keys, "_run").agg(*bounds, *agg_exprs).drop("_run")
