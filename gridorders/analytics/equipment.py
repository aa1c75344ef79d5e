"""Analytics on equipment interruptions and the orders that reference the equipment.

Orders and interruptions are both skewed towards one catch-all code, so these jobs avoid joining
them directly. They use daily aggregates, bounded by the number of calendar days, or running sums
over range-partitioned timelines.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    desc,
    inline,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.times import interval_literal
from gridorders.operators.joins import lookup
from gridorders.operators.ordered import (
    SumAfter,
    SumBefore,
    scan_in_order,
    trailing_sums,
)
from gridorders.operators.rows import union_by_name
from gridorders.plans.impact import (
    EQUIPMENT_KEY,
    SWITCH,
    TRANSFORMER,
    qualifying_interruptions,
    recent_impact_by_code,
    recent_totals,
)
from gridorders.plans.notes import extract_order_equipment
from gridorders.plans.orders import current_orders, is_open
from gridorders.sources.tables import Sources, Tables
from gridorders.storage import checkpoint_to_storage, scratch_tables

_INPUTS = ("service_orders", "order_notes", "interruptions")


def _equipment_orders(tables: Tables, config: ReportConfig) -> DataFrame:
    """Return one row per current order and referenced equipment code."""
    order_equipment = extract_order_equipment(tables["order_notes"], config)
    return lookup(
        order_equipment, current_orders(tables["service_orders"]), ["order_no"], "inner"
    )


def _metrics_by_class() -> dict[str, Column]:
    """Build interruption count and impact expressions for each equipment class."""
    metrics = {}
    for name in (SWITCH, TRANSFORMER):
        matches_class = col("equipment_class") == name
        metrics[f"count_{name}"] = matches_class.cast("long")
        metrics[f"impact_{name}"] = when(matches_class, col("impact")).otherwise(0.0)
    return metrics


def unattended_equipment(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Return equipment with recent impact but no open order, with a summary of its past orders.

    This identifies problem equipment with no work in progress. Notes without an order are ignored.
    """
    tables = Tables(spark, sources).check(*_INPUTS)
    order_stats = (
        _equipment_orders(tables, config)
        .groupBy("equipment_code")
        .agg(
            bool_or(is_open()).alias("attended"),
            F.count("*").alias("past_orders"),
            F.max("concluded_at").alias("last_concluded_at"),
        )
    )
    return (
        recent_impact_by_code(tables["interruptions"], config)
        .filter("net_impact > 0")
        .join(order_stats, "equipment_code", "left")
        .filter("attended IS NOT TRUE")
        .drop("attended")
        .fillna({"past_orders": 0})
    )


def impact_at_order_time(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Compute point-in-time equipment impact over the lookback window before each order's creation.

    As in the reports, switch interruptions take precedence if the window contains any; otherwise
    transformer interruptions are used.
    """
    tables = Tables(spark, sources).check(*_INPUTS)
    orders = _equipment_orders(tables, config).select(
        "order_no", "equipment_code", "created_at"
    )
    metrics = _metrics_by_class()
    key_cols = ["equipment_code"]
    with scratch_tables(spark) as save:
        probes = save(orders.filter("created_at IS NOT NULL"))
        events = qualifying_interruptions(tables["interruptions"], config)
        event_totals = events.groupBy(
            *key_cols, col("reference_at").alias("created_at")
        ).agg(*(F.sum(metric).alias(name) for name, metric in metrics.items()))
        matched = save(
            lookup(
                event_totals, probes.select(key_cols).distinct(), key_cols, "left_semi"
            )
        )
        lookback = timedelta(days=config.impact_days)
        totals = trailing_sums(
            probes, matched, key_cols, "created_at", lookback, list(metrics)
        )

    def select_by_class(
        switch_value: Column | str, transformer_value: Column | str
    ) -> Column:
        switch_case = when(col(f"count_{SWITCH}") > 0, switch_value)
        return switch_case.when(col(f"count_{TRANSFORMER}") > 0, transformer_value)

    count, impact = (
        select_by_class(
            col(f"{metric}_{SWITCH}"), col(f"{metric}_{TRANSFORMER}")
        ).otherwise(0)
        for metric in ("count", "impact")
    )
    return totals.select(
        *orders.columns,
        select_by_class(SWITCH, TRANSFORMER).alias("equipment_class"),
        count.alias("interruption_count"),
        impact.alias("net_impact"),
    )


def _before_after_metrics(equipment_class: str, days: int) -> Column:
    """Sum one class's daily counts and impacts over the `days` before and after each row."""
    by_day = Window.partitionBy("equipment_code").orderBy(unix_date("day"))
    windows = {
        "before": by_day.rangeBetween(-days, -1),
        "after": by_day.rangeBetween(1, days),
    }
    fields = [lit(equipment_class).alias("equipment_class")]
    for metric in ("count", "impact"):
        for period, window in windows.items():
            total = F.sum(f"{metric}_{equipment_class}").over(window)
            fields.append(coalesce(total, lit(0)).alias(f"{metric}_{period}"))
    return struct(*fields)


def impact_before_after_service(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Compare equipment interruptions before and after each order's conclusion to gauge its effect.

    Both windows cover whole calendar days and exclude the conclusion date.
    """
    tables = Tables(spark, sources).check(*_INPUTS)
    concluded = _equipment_orders(tables, config).filter(~is_open())
    conclusion_day = to_date("concluded_at").alias("day")
    orders = checkpoint_to_storage(
        concluded.select("order_no", "equipment_code", conclusion_day)
    )

    metrics = _metrics_by_class()
    events = qualifying_interruptions(tables["interruptions"], config).withColumns(
        metrics
    )
    timeline = union_by_name(
        [events.withColumn("day", to_date("reference_at")), orders]
    )
    daily = timeline.groupBy("equipment_code", "day").agg(
        F.count("order_no").alias("conclusions"),
        *(F.sum(name).alias(name) for name in metrics),
    )
    per_class = [
        _before_after_metrics(name, config.impact_days)
        for name in (SWITCH, TRANSFORMER)
    ]
    conclusion_metrics = (
        daily.withColumn("per_class", array(*per_class))
        .filter("conclusions > 0")
        .select("equipment_code", "day", inline("per_class"))
        .filter("count_before + count_after > 0")
    )
    return lookup(
        orders, conclusion_metrics, ["equipment_code", "day"], "inner"
    ).selectExpr(
        "order_no",
        *EQUIPMENT_KEY,
        "day AS concluded_on",
        "count_before",
        "count_after",
        "impact_before",
        "impact_after",
    )


def rolling_equipment_impact(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Compute rolling impact for each piece of equipment on each day it had an interruption.

    The window covers the current and preceding calendar days, so days without interruptions count
    towards its length.
    """
    days = config.impact_days
    events = qualifying_interruptions(Tables(spark, sources)["interruptions"], config)
    daily = events.groupBy(
        *EQUIPMENT_KEY, to_date("reference_at").alias("calendar_day")
    ).agg(F.sum("impact").alias("day_impact"), F.count("*").alias("day_count"))
    by_day = Window.partitionBy(*EQUIPMENT_KEY).orderBy(unix_date("calendar_day"))
    rolling_window = by_day.rangeBetween(1 - days, 0)
    return daily.withColumns(
        {
            f"count_{days}d": F.sum("day_count").over(rolling_window),
            f"impact_{days}d": F.sum("day_impact").over(rolling_window),
        }
    ).drop("day_count")


def equipment_impact_pareto(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Rank equipment by recent impact within each class and compute its cumulative share.

    Only positive totals are ranked. Ties are broken by ascending equipment code.
    """
    totals = recent_totals(Tables(spark, sources)["interruptions"], config).filter(
        "net_impact > 0"
    )
    ranked = scan_in_order(
        totals.selectExpr(*EQUIPMENT_KEY, "net_impact", "1 AS piece"),
        ["equipment_class"],
        [desc("net_impact"), "equipment_code"],
        pieces_above=SumBefore("piece"),
        impact_above=SumBefore("net_impact"),
        impact_below=SumAfter("net_impact"),
    )
    cumulative = col("impact_above") + col("net_impact")
    return ranked.select(
        *EQUIPMENT_KEY,
        "net_impact",
        (col("pieces_above") + 1).alias("impact_rank"),
        (cumulative / (cumulative + col("impact_below"))).alias("cumulative_share"),
    )


def equipment_repeat_orders(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    lookback: timedelta = timedelta(days=90),
) -> DataFrame:
    """Find rework: orders created soon after another order on the same equipment was concluded.

    Conclusions are numbered chronologically per equipment code. An order's predecessors are those
    numbered between the bounds of its `lookback` window, excluding its own conclusion if that is
    dated before its creation.
    """
    created = col("created_at")
    timestamps = {
        "start": created - interval_literal(lookback),
        "end": created,
        "own": col("concluded_at"),
    }
    events = (
        _equipment_orders(Tables(spark, sources), config)
        .withColumns(timestamps)
        .unpivot(["order_no", "equipment_code"], list(timestamps), "mark", "time")
        .filter("time IS NOT NULL")
        .withColumn("concludes", (col("mark") == "own").cast("int"))
    )
    running_counts = scan_in_order(
        events,
        ["equipment_code"],
        ["time", "concludes", "order_no"],
        number=SumBefore("concludes"),
    )
    per_order = running_counts.groupBy("order_no", "equipment_code").agg(
        *(
            F.max(when(col("mark") == event_type, col(column))).alias(
                f"{event_type}_{column}"
            )
            for event_type in timestamps
            for column in ("number", "time")
        )
    )
    order_ranges = checkpoint_to_storage(per_order.drop("start_time"))
    first_seq = col("start_number")
    last_seq = col("end_number") - 1
    own_seq = col("own_number")
    self_match_count = when(own_seq.between(first_seq, last_seq), 1).otherwise(0)
    repeats = order_ranges.select(
        "order_no",
        "equipment_code",
        col("end_time").alias("created_at"),
        (last_seq - first_seq + 1 - self_match_count).alias("predecessor_count"),
        when(own_seq == last_seq, last_seq - 1).otherwise(last_seq).alias("number"),
    ).filter("predecessor_count > 0")
    conclusions = order_ranges.selectExpr(
        "equipment_code",
        "own_number AS number",
        "order_no AS previous_order_no",
        "own_time AS previous_concluded_at",
    ).filter("number IS NOT NULL")
    return lookup(repeats, conclusions, ["equipment_code", "number"], "inner").drop(
        "number"
    )
