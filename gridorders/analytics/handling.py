"""Order handling metrics: crew workload, handoffs between org units and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
)

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.numbers import sum_or_zero
from gridorders.functions.times import month_start
from gridorders.operators.joins import lookup
from gridorders.plans.extract import with_labels
from gridorders.plans.orders import current_orders, is_open
from gridorders.plans.staff import extract_employee_number, build_employee_directory
from gridorders.plans.visits import deduplicate_visits, valid_distance_km
from gridorders.sources.schemas import CREW_KEY
from gridorders.sources.tables import Sources, Tables


def crew_monthly_workload(spark: SparkSession, sources: Sources) -> DataFrame:
    """Aggregate visits, orders, working days and kilometres per crew and month.

    Visits with missing or decreasing odometer readings add no distance and count as unmeasured.
    """
    tables = Tables(spark, sources)
    visits = deduplicate_visits(tables["dispatches"]).dropna(
        subset=[*CREW_KEY, "service_started_at"]
    )
    # Count working days with a day-of-month bitmask to avoid a second distinct aggregation.
    day_bitmask = bit_or(expr("shiftleft(1L, dayofmonth(service_started_at))"))
    metrics = {
        "visit_count": count("*"),
        "order_count": count_distinct("order_no"),
        "working_days": bit_count(day_bitmask).cast("long"),
        "total_km": sum_or_zero(valid_distance_km()),
        "unmeasured_visits": count_if(valid_distance_km().isNull()),
    }
    monthly = visits.groupBy(
        *CREW_KEY, month_start("service_started_at").alias("month_start")
    ).agg(*(metric.alias(name) for name, metric in metrics.items()))
    with_crew_names = monthly.join(tables["crews"], list(CREW_KEY), "left")
    return with_crew_names.select(*CREW_KEY, "month_start", "crew_name", *metrics)


def org_unit_handoffs(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Count orders by the org unit that created them and the one that last updated them.

    If an employee number maps to multiple org units, the minimum is used so that each order is
    counted once. Logins without an employee number get a null org unit.
    """
    tables = Tables(spark, sources)
    units = (
        build_employee_directory(tables["employees"])
        .groupBy("employee_no")
        .agg(F.min("org_unit"))
    )
    orders = current_orders(tables["service_orders"])
    for role, login_col in (("creator", "created_by"), ("updater", "status_by")):
        with_employee = orders.withColumn(
            f"{role}_no", extract_employee_number(login_col, config)
        )
        orders = lookup(
            with_employee, units.toDF(f"{role}_no", f"{role}_unit"), [f"{role}_no"]
        )
    return orders.groupBy("creator_unit", "updater_unit").agg(
        count("*").alias("order_count"),
        count("concluded_at").alias("concluded_count"),
        count_if(col("creator_no") == col("updater_no")).alias("same_person_count"),
    )


def conclusion_mix(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the outcome distribution of concluded orders per subtype, with visit counts.

    Visits from all versions of an order are included and deduplicated.
    """
    tables = Tables(spark, sources).check("service_orders", "dispatches", "code_lists")
    visits = deduplicate_visits(tables["dispatches"])
    visit_counts = visits.groupBy("order_no").agg(count("*").alias("visits"))
    outcomes = (
        current_orders(tables["service_orders"])
        .filter(~is_open())
        .join(visit_counts, "order_no", "left")
        .transform(with_labels, tables, "conclusion")
        .groupBy("subtype", "conclusion_name")
        .agg(
            count("*").alias("order_count"),
            sum_or_zero("visits").alias("visit_count"),
            count_if(col("visits").isNull()).alias("unvisited_orders"),
        )
    )
    share = col("order_count") / F.sum("order_count").over(
        Window.partitionBy("subtype")
    )
    return outcomes.select(
        "subtype",
        "conclusion_name",
        "order_count",
        share.alias("subtype_share"),
        "visit_count",
        "unvisited_orders",
    )
