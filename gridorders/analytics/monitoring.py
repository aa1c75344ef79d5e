"""Dashboard aggregates built on the extract of monitored orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    month,
    when,
    year,
)

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.numbers import sum_or_zero
from gridorders.functions.times import calendar_day, month_start
from gridorders.operators.joins import lookup
from gridorders.operators.rows import top_per_key
from gridorders.plans.areas import mark_critical_areas
from gridorders.plans.extract import EXTRACT_INPUTS, build_extract
from gridorders.plans.impact import (
    equipment_interruption_impact,
    recent_impact_by_code,
    with_net_impact,
)
from gridorders.plans.network import units_per_area
from gridorders.plans.notes import with_category, with_equipment_code
from gridorders.plans.orders import is_open, filter_monitored_orders
from gridorders.sources.tables import Sources, Tables


def area_scorecard(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Return total and open orders, equipment impact and orders per 1,000 units by supply area.

    Each piece of equipment is counted once per area, regardless of how many orders reference it.
    """
    tables = Tables(spark, sources).check(
        *EXTRACT_INPUTS, "interruptions", "area_status"
    )
    totals = recent_impact_by_code(tables["interruptions"], config)
    per_equipment = (
        with_equipment_code(build_extract(tables, config), config)
        .groupBy("area_id", "area_name", "equipment_code")
        .agg(count("*").alias("orders"), count_if(is_open()).alias("open"))
        .transform(with_net_impact, totals, salt="area_id")
    )
    per_area = per_equipment.groupBy("area_id", "area_name").agg(
        F.sum("orders").alias("order_count"),
        F.sum("open").alias("open_count"),
        count("equipment_code").alias("equipment_count"),
        sum_or_zero("net_impact").alias("equipment_impact"),
    )
    flagged_areas = mark_critical_areas(per_area, tables["area_status"], config)
    return flagged_areas.join(units_per_area(tables), "area_id", "left").select(
        "area_id",
        "area_label",
        "critical_area",
        "order_count",
        "open_count",
        "equipment_count",
        "equipment_impact",
        coalesce("unit_count", lit(0)).alias("unit_count"),
        (1000 * col("order_count") / col("unit_count")).alias("orders_per_1000_units"),
    )


def priority_open_orders(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    top_n: int = 10,
) -> DataFrame:
    """Return the `top_n` open orders per district, ranked by recent equipment impact.

    Ties are broken by creation time, oldest first. Orders without positive impact are excluded.
    """
    tables = Tables(spark, sources).check(*EXTRACT_INPUTS, "interruptions")
    output_cols = ("order_no", "created_at", "subtype", "equipment_code", "net_impact")

    # An order is open only if all its monitored versions are, so filter before building the extract.
    versions = filter_monitored_orders(tables["service_orders"], config)
    concluded = versions.filter(~is_open()).select("order_no").distinct()
    open_orders = lookup(
        versions.filter(is_open()), concluded, ["order_no"], "left_anti"
    )
    candidates = (
        build_extract(tables.replacing(service_orders=open_orders), config)
        .transform(equipment_interruption_impact, tables["interruptions"], config)
        .filter("net_impact > 0")
    )
    sort_cols = [desc("net_impact"), "created_at", "order_no"]
    ranked = top_per_key(
        candidates, ["district_code"], sort_cols, top_n, "priority_rank"
    )
    return ranked.select("district_code", "priority_rank", *output_cols)


def monthly_category_counts(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Count orders per month and subtype, pivoted by category, with the month-over-month change.

    The change is null for the month containing the start date, which has no prior month to compare.
    """
    columns = {
        label: f"{label.lstrip('#').lower()}_orders"
        for _, label in config.category_rules
    }
    columns[config.default_category] = "other_orders"
    orders = with_category(build_extract(Tables(spark, sources), config), config)
    monthly = orders.groupBy(
        month_start("created_at").alias("month_start"), "subtype"
    ).agg(
        *(
            count_if(col("category") == label).alias(name)
            for label, name in columns.items()
        ),
        count("*").alias("order_count"),
    )
    month_index = year("month_start") * 12 + month("month_start")
    prev_month = Window.partitionBy("subtype").orderBy(month_index).rangeBetween(-1, -1)
    change = col("order_count") - coalesce(
        F.sum("order_count").over(prev_month), lit(0)
    )
    is_after_start_month = col("month_start") > calendar_day(config.since)
    return monthly.withColumn("monthly_change", when(is_after_start_month, change))
