"""Deduplicate crew visits and compute their travel distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gridorders.functions.numbers import is_finite, nan_to_null, odometer_distance
from gridorders.sources.schemas import CREW_KEY
from gridorders.sources.tables import Sources, Tables


def deduplicate_visits(dispatches_df: DataFrame) -> DataFrame:
    """Replace NaN odometer readings with null and drop duplicate visits."""
    readings = {name: nan_to_null(name) for name in ("km_start", "km_end")}
    return dispatches_df.withColumns(readings).distinct()


def with_crew_and_distance(visits_df: DataFrame, crews_df: DataFrame) -> DataFrame:
    """Add `crew_name` and `km_travelled`. Negative distances are kept as recorded."""
    distance = odometer_distance(col("km_start"), col("km_end"))
    joined_df = visits_df.join(crews_df, list(CREW_KEY), "left")
    return joined_df.select(
        *visits_df.columns, "crew_name", distance.alias("km_travelled")
    )


def has_odometer_readings() -> Column:
    return is_finite("km_start") & is_finite("km_end")


def valid_distance_km() -> Column:
    """Return a visit's distance if both readings are finite and end >= start, otherwise null."""
    start, end = col("km_start"), col("km_end")
    return when(has_odometer_readings() & (end >= start), end - start)


def dispatch_distances(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return deduplicated crew visits with the crew name and distance travelled."""
    tables = Tables(spark, sources)
    return with_crew_and_distance(
        deduplicate_visits(tables["dispatches"]), tables["crews"]
    )
