"""Spatial analytics: order density, neighbours and hotspots, using pole coordinates in metres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    when,
)

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.text import first_matching_label
from gridorders.operators.density import density_clusters
from gridorders.operators.joins import lookup
from gridorders.operators.neighbours import (
    merge_coincident,
    nearest_within,
    weight_within,
)
from gridorders.operators.rows import first_per_key, top_per_key
from gridorders.plans.network import (
    POSITION_COLUMNS,
    positioned_orders,
    poles_with_valid_position,
    with_lat_lon,
)
from gridorders.plans.orders import is_open
from gridorders.sources.tables import Sources, Tables
from gridorders.storage import checkpoint_to_storage

_COORDINATE_COLUMNS = ["x", "y"]


def _select_coordinates(orders: DataFrame) -> DataFrame:
    return checkpoint_to_storage(
        orders.selectExpr("order_no", "easting AS x", "northing AS y")
    )


def _weighted_points(orders: DataFrame) -> DataFrame:
    """Merge co-located orders into weighted points so a catch-all unit is searched only once."""
    return merge_coincident(orders.withColumnRenamed("order_no", "id"))


def order_density_grid(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    cell_metres: float = 1000.0,
) -> DataFrame:
    """Count orders per grid cell for a heat map, with each cell centre's latitude and longitude."""
    axes = dict(zip(("cell_x", "cell_y"), POSITION_COLUMNS))
    cells = (floor(col(axis) / cell_metres).alias(cell) for cell, axis in axes.items())
    per_cell = (
        positioned_orders(Tables(spark, sources), config)
        .groupBy(*cells)
        .agg(
            count("*").alias("order_count"),
            count_if(is_open()).alias("open_count"),
            count_distinct("unit_id").alias("unit_count"),
        )
    )
    centres = {axis: (col(cell) + 0.5) * cell_metres for cell, axis in axes.items()}
    return with_lat_lon(per_cell.withColumns(centres), config)


def nearby_open_orders(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    metres: float = 500.0,
) -> DataFrame:
    """Return each open order's neighbour count and nearest neighbour, for combining trips.

    Neighbours are other open orders within a Euclidean distance of `metres`, ignoring locality
    boundaries. Co-located orders are neighbours at distance 0. The lowest order number breaks ties.
    """
    orders = _select_coordinates(
        positioned_orders(Tables(spark, sources), config).filter(is_open())
    )
    second_orders = top_per_key(
        orders, _COORDINATE_COLUMNS, ["order_no"], 2, "place"
    ).filter("place = 2")
    second_ids = second_orders.selectExpr(*_COORDINATE_COLUMNS, "order_no AS second_id")
    points = checkpoint_to_storage(
        _weighted_points(orders).join(second_ids, _COORDINATE_COLUMNS, "left")
    )
    with_counts = points.join(
        weight_within(points, points, metres).toDF("id", "in_reach"), "id"
    )
    neighbour_stats = with_counts.join(
        nearest_within(points, points, metres), "id", "left"
    )

    is_colocated = col("weight") > 1
    colocated_id = expr("if(order_no = id, second_id, id)")
    return lookup(orders, neighbour_stats, _COORDINATE_COLUMNS).select(
        "order_no",
        (col("in_reach") - 1).alias("neighbour_count"),
        when(is_colocated, colocated_id)
        .otherwise(col("neighbour"))
        .alias("nearest_order_no"),
        when(is_colocated, 0.0).otherwise(col("distance")).alias("nearest_metres"),
    )


def nearest_active_pole(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    metres: float = 500.0,
) -> DataFrame:
    """Find the nearest active pole for each unit that is unmapped because its pole is inactive.

    Distance is measured from the inactive pole, and the lowest pole id breaks ties. Units with no
    active pole within `metres` are returned with a null `active_pole_id`.
    """
    tables = Tables(spark, sources)
    is_active = col("pole_status").eqNullSafe(config.active_pole_status)
    valid_poles = poles_with_valid_position(tables).withColumn("active", is_active)
    positions = first_per_key(
        valid_poles, ["pole_id"], [desc("active"), *POSITION_COLUMNS]
    )
    poles = checkpoint_to_storage(
        positions.selectExpr("pole_id AS id", "easting AS x", "northing AS y", "active")
    )
    inactive = poles.filter("NOT active")
    targets = merge_coincident(poles.filter("active"))
    nearest_poles = inactive.join(
        nearest_within(inactive, targets, metres), "id", "left"
    )
    return lookup(
        tables["consumer_units"].select("unit_id", "pole_id"),
        nearest_poles.selectExpr(
            "id AS pole_id",
            "neighbour AS active_pole_id",
            "distance AS distance_metres",
        ),
        ["pole_id"],
        "inner",
    )


def order_hotspots(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    metres: float = 100.0,
    min_orders: int = 25,
) -> DataFrame:
    """Cluster orders by density to identify candidate network sections for planned renewal.

    An order is 'core' if at least `min_orders` lie within `metres`, 'border' if it neighbours a
    core order, and 'isolated' otherwise. The hotspot id is the cluster's lowest core order number.
    """
    orders = _select_coordinates(positioned_orders(Tables(spark, sources), config))
    clustered = density_clusters(_weighted_points(orders), metres, min_orders)
    label_rules = [(col("is_core"), "core"), (col("cluster").isNotNull(), "border")]
    return lookup(orders, clustered, _COORDINATE_COLUMNS).select(
        "order_no",
        first_matching_label(label_rules, "isolated").alias("point_kind"),
        col("cluster").alias("hotspot_id"),
    )
