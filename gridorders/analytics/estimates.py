"""Approximate aggregates from fixed-size sketches, where exact results don't justify a full shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from gridorders.functions.times import format_year_month, month_start
from gridorders.plans.visits import valid_distance_km
from gridorders.sinks.reports import write_parquet
from gridorders.sources.tables import Sources, Tables

# 2^14 HyperLogLog registers: a standard error of about 0.8% in at most 16 kB.
SKETCH_BITS = 14

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
TRAVEL_QUANTILES = {"p50_km": 0.5, "p90_km": 0.9, "p99_km": 0.99}


def monthly_unit_sketches(tables: Tables) -> DataFrame:
    """Return the order row count and a mergeable HLL sketch of unit ids per region and month."""
    orders = tables["service_orders"].dropna(subset=["created_at", "unit_id"])
    with_region = orders.join(tables["localities"], "locality_id", "left")
    return with_region.groupBy(
        "region_code", month_start("created_at").alias("month_start")
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("unit_id", SKETCH_BITS).alias("units"),
    )


def units_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct units per region and `period_name`."""
    return sketches.groupBy("region_code", "period_name").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("units")).alias("estimated_units"),
    )


def approx_requesting_units(
    spark: SparkSession, sources: Sources, output: str | None = None
) -> DataFrame:
    """Persist sketches and estimate distinct units with orders per region, monthly and overall."""
    sketches = monthly_unit_sketches(Tables(spark, sources))
    stored = write_parquet(
        sketches, Tables(spark, sources).output_folder(output, "unit-sketches")
    )
    periods = explode(array(format_year_month("month_start"), lit("all")))
    return units_by_period(stored.withColumn("period_name", periods))


def approx_travel_quantiles(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute approximate travel distance quantiles per crew type and month.

    Quantiles are observed values, without interpolation. Visits with missing or decreasing odometer
    readings are excluded.
    """
    visits = Tables(spark, sources)["dispatches"].select(
        "crew_type",
        month_start("service_started_at").alias("month_start"),
        valid_distance_km().alias("km"),
    )
    quantiles = percentile_approx(
        "km", list(TRAVEL_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        visits.dropna(subset=["month_start", "km"])
        .groupBy("crew_type", "month_start")
        .agg(
            count("*").alias("visit_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(TRAVEL_QUANTILES)
            ),
        )
    )
