"""Map interruptions and orders to locations and supply areas using the equipment register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    try_divide,
    when,
)

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.text import first_matching_label
from gridorders.functions.times import month_start
from gridorders.operators.joins import lookup, lookup_optional
from gridorders.operators.neighbours import merge_coincident, nearest_within
from gridorders.operators.rows import latest_per_key, union_by_name
from gridorders.plans.areas import with_critical_flag
from gridorders.plans.extract import build_extract
from gridorders.plans.impact import qualifying_interruptions, recent_impact_by_code
from gridorders.plans.network import active_positions, has_position, units_per_area
from gridorders.plans.notes import with_equipment_code
from gridorders.sources.tables import Sources, Tables
from gridorders.storage import save_pass


def _get_latest_equipment(tables: Tables) -> DataFrame:
    """Return the latest register entry for each equipment code."""
    return latest_per_key(
        tables["equipment_register"], ["equipment_code"], ["entry_id"]
    )


def area_interruption_frequency(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Compute customer interruptions per consumer unit, by area and month.

    Each interruption is assigned to the area in its equipment's latest register entry, or to the
    null area if there is none. The result has a row for every area with current units or an
    interruption, for every month with an interruption in any area, and includes the manually
    maintained critical flag. Rate and rank are null for areas without units.
    """
    tables = Tables(spark, sources)
    tables.check("interruptions", "equipment_register", "unit_areas", "area_status")
    metric_cols = ("interruption_count", "net_impact")
    equipment_totals = (
        qualifying_interruptions(tables["interruptions"], config)
        .groupBy("equipment_code", month_start("reference_at").alias("month_start"))
        .agg(
            count("*").alias("interruption_count"), F.sum("impact").alias("net_impact")
        )
    )
    with_area = lookup(
        equipment_totals, _get_latest_equipment(tables), ["equipment_code"]
    )
    agg_exprs = (F.sum(name).alias(name) for name in metric_cols)
    totals = save_pass(with_area.groupBy("area_id", "month_start").agg(*agg_exprs))

    unit_counts = union_by_name(
        [units_per_area(tables).dropna(), totals.selectExpr("area_id", "0L unit_count")]
    )
    areas = unit_counts.groupBy("area_id").agg(F.max("unit_count").alias("unit_count"))
    months = totals.agg(collect_set("month_start")).scalar()
    flagged_areas = with_critical_flag(areas, tables["area_status"], config).withColumn(
        "months", months
    )
    area_months = flagged_areas.select(
        "area_id", explode("months").alias("month_start"), "critical_area", "unit_count"
    )
    rates = (
        lookup(area_months, totals, ["area_id", "month_start"], match_nulls=True)
        .fillna(0, metric_cols)
        .withColumn("impact_per_unit", try_divide("net_impact", "unit_count"))
    )
    rank = F.rank().over(
        Window.partitionBy("month_start").orderBy(desc("impact_per_unit"))
    )
    return rates.withColumn(
        "frequency_rank", when(col("unit_count") > 0, rank.cast("bigint"))
    )


def _find_nearest_equipment(
    positions: DataFrame, equipment: DataFrame, metres: float
) -> DataFrame:
    """Return the nearest equipment code and distance for each (`x`, `y`) with a match in range."""
    # Prefix the IDs so that query points cannot collide with equipment codes.
    query_points = positions.selectExpr(
        "concat('at ', x, ' ', y) AS id", "x", "y"
    ).distinct()
    candidates = merge_coincident(
        equipment.selectExpr("concat('#', equipment_code) AS id", "x", "y")
    )
    return query_points.join(
        nearest_within(query_points, candidates, metres), "id"
    ).selectExpr(
        "x",
        "y",
        "substring(neighbour, 2) AS proposed_code",
        "distance AS proposed_metres",
    )


def order_equipment_by_place(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    metres: float = 500.0,
) -> DataFrame:
    """Check whether the equipment referenced by each monitored order is near its customer.

    `outcome` is 'near' within `metres`, 'far' beyond that, 'unchecked' if either position is
    missing, or 'unnamed' if no equipment is referenced. For 'far' and 'unnamed' orders, the nearest
    equipment within `metres` is proposed, along with its recent impact. Ties are broken by the
    lowest equipment code.
    """
    tables = Tables(spark, sources)
    poles = active_positions(tables, config).toDF("pole_id", "x", "y")
    positioned_equipment = lookup(
        _get_latest_equipment(tables), poles, ["pole_id"], "inner"
    )
    equipment = save_pass(positioned_equipment.select("equipment_code", "x", "y"))

    orders = with_equipment_code(build_extract(tables, config), config).select(
        "order_no",
        col("equipment_code").alias("named_code"),
        when(has_position(), col("easting")).alias("x"),
        when(has_position(), col("northing")).alias("y"),
    )
    equipment_lookup = equipment.toDF("named_code", "named_x", "named_y")
    distance = expr("sqrt(pow(x - named_x, 2) + pow(y - named_y, 2))")
    outcome_rules = [
        (col("named_code").isNull(), "unnamed"),
        (distance <= metres, "near"),
        (distance > metres, "far"),
    ]
    outcome_cols = {
        "named_metres": distance,
        "outcome": first_matching_label(outcome_rules, "unchecked"),
    }
    joined = lookup_optional(
        orders, equipment_lookup, "named_code", salt="order_no"
    ).withColumns(outcome_cols)
    classified = save_pass(joined.drop("named_x", "named_y"))

    needs_proposal = col("outcome").isin("far", "unnamed") & col("x").isNotNull()
    impacts = recent_impact_by_code(tables["interruptions"], config).selectExpr(
        "equipment_code AS proposed_code", "net_impact AS proposed_impact"
    )
    nearest = _find_nearest_equipment(
        classified.filter(needs_proposal), equipment, metres
    )
    proposals = lookup(nearest, impacts, ["proposed_code"]).fillna(
        {"proposed_impact": 0.0}
    )
    with_proposals = lookup(classified.filter(needs_proposal), proposals, ["x", "y"])
    return union_by_name([with_proposals, classified.filter(~needs_proposal)]).drop(
        "x", "y"
    )
