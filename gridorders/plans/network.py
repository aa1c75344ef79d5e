"""Network locations of consumer units: poles, positions and supply areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.numbers import is_finite, nan_to_null
from gridorders.operators.joins import lookup
from gridorders.operators.projection import utm_to_lat_lon
from gridorders.operators.rows import first_per_key
from gridorders.plans.orders import current_orders
from gridorders.sources.tables import Sources, Tables

POSITION_COLUMNS = ("easting", "northing")


def with_lat_lon(df: DataFrame, config: ReportConfig) -> DataFrame:
    """Replace the UTM `easting` and `northing` columns with `latitude` and `longitude`."""
    return utm_to_lat_lon(df, config.utm_zone, config.southern_hemisphere)


def active_poles(tables: Tables, config: ReportConfig) -> DataFrame:
    """Return the position from every active pole record; a pole can have several."""
    active = tables["poles"].filter(col("pole_status") == config.active_pole_status)
    return active.select(
        "pole_id", *(nan_to_null(axis).alias(axis) for axis in POSITION_COLUMNS)
    )


def current_memberships(tables: Tables) -> DataFrame:
    """Return the current area memberships (null `valid_to`); a unit can have several."""
    return tables["unit_areas"].filter("valid_to IS NULL").select("unit_id", "area_id")


def units_per_area(tables: Tables) -> DataFrame:
    """Return the distinct `unit_count` for each area that has current members."""
    memberships = current_memberships(tables).distinct()
    return memberships.groupBy("area_id").agg(count("*").alias("unit_count"))


def has_position() -> Column:
    """Check that `easting` and `northing` are positive and finite, as needed for distances."""
    x, y = (col(axis) for axis in POSITION_COLUMNS)
    return (x > 0) & (y > 0) & is_finite(x) & is_finite(y)


def poles_with_valid_position(tables: Tables) -> DataFrame:
    """Return the pole records whose coordinates are valid for distance calculations."""
    return tables["poles"].filter(has_position())


def active_positions(tables: Tables, config: ReportConfig) -> DataFrame:
    """Return each pole's minimum valid (`easting`, `northing`) among its active records."""
    active = poles_with_valid_position(tables).filter(
        col("pole_status") == config.active_pole_status
    )
    return first_per_key(active.drop("pole_status"), ["pole_id"], POSITION_COLUMNS)


def positioned_orders(tables: Tables, config: ReportConfig) -> DataFrame:
    """Inner-join current orders to the minimum valid position of their unit's active pole."""
    units = lookup(
        tables["consumer_units"], active_positions(tables, config), ["pole_id"], "inner"
    )
    orders = current_orders(tables["service_orders"])
    return lookup(
        orders, units.select("unit_id", *POSITION_COLUMNS), ["unit_id"], "inner"
    )


def pole_coordinates(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """The whole pole register in latitude and longitude, for maps."""
    return with_lat_lon(Tables(spark, sources)["poles"], config)


def unit_supply_points(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Left-join every consumer unit to its active pole positions and current supply areas."""
    tables = Tables(spark, sources).check(
        "consumer_units", "poles", "unit_areas", "code_lists"
    )
    return (
        tables["consumer_units"]
        .join(active_poles(tables, config), "pole_id", "left")
        .join(current_memberships(tables), "unit_id", "left")
        .join(tables.code_list("area"), "area_id", "left")
        .select(
            "unit_id", "book_code", "pole_id", *POSITION_COLUMNS, "area_id", "area_name"
        )
    )
