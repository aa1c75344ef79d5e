"""Route planning: group open orders into crew trips and sequence their stops."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.operators import tours
from gridorders.operators.ordered import SumAfter, SumBefore, scan_in_order
from gridorders.operators.rows import union_by_name
from gridorders.plans.extract import build_extract
from gridorders.plans.network import POSITION_COLUMNS, has_position
from gridorders.sources.tables import Sources, Tables
from gridorders.storage import save_pass

_STOP_COLUMNS = ["order_no", "district_code", *POSITION_COLUMNS]
_TRIP_PLAN_SCHEMA = (
    "order_no bigint, district_code string, easting double, northing double,"
    " trip_id bigint, stop_no int, leg_metres double"
)
# A grid with 2**20 cells per axis, each 16 metres wide, covers a whole UTM zone.
_CELL_METRES, _GRID_BITS = 16, 20

# Pickle the planner module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tours)


def hilbert_index() -> Column:
    """Return the Hilbert curve index of a row's position. Nearby indices imply nearby positions."""
    x, y = (
        f"int(least({axis} / {_CELL_METRES}, {2**_GRID_BITS - 1}))"
        for axis in POSITION_COLUMNS
    )
    # Each step appends the quadrant number and transforms the quadrant to the base orientation.
    return expr(
        f"""aggregate(
        sequence({_GRID_BITS - 1}, 0), struct({x} AS x, {y} AS y, 0L AS place),
        (at, bit) -> struct(
            if(getbit(at.y, bit) = 1, at.x, if(getbit(at.x, bit) = 1, ~at.y, at.y)) AS x,
            if(getbit(at.y, bit) = 1, at.y, if(getbit(at.x, bit) = 1, ~at.x, at.x)) AS y,
            4 * at.place + ((3 * getbit(at.x, bit)) ^ getbit(at.y, bit)) AS place)).place"""
    )


def _assign_patches(
    stops: DataFrame, max_stops: int, trips_per_patch: int
) -> DataFrame:
    """Split each district into balanced spatial partitions (`patch`) along the Hilbert curve.

    Boundaries fall on multiples of `max_stops`, so that patches divide into whole trips.
    """
    indexed = stops.withColumns({"place": hilbert_index(), "one": lit(1)})
    counts = {"earlier": SumBefore("one"), "later": SumAfter("one")}
    ranked = scan_in_order(indexed, ["district_code"], ["place", "order_no"], **counts)
    num_trips = f"((earlier + later) div {max_stops} + 1)"
    patch = expr(
        f"earlier div {max_stops} * ceil({num_trips} / {trips_per_patch}) div {num_trips}"
    )
    return ranked.select(*_STOP_COLUMNS, patch.alias("patch"))


def plan_stops(
    stops: DataFrame, max_stops: int, trip_metres: float, patch_stops: int = 1024
) -> DataFrame:
    """Add `trip_id`, `stop_no` and `leg_metres` to `stops`, which must all have a position.

    Each task plans a spatial partition (patch) of up to roughly `patch_stops` stops, which avoids
    skew from large districts or many orders at one location.
    """

    def plan_patch(patch: pa.Table) -> pa.Table:
        patch = patch.sort_by("order_no").drop_columns("patch")
        points = np.column_stack([patch["easting"], patch["northing"]])
        trips = tours.plan_trips(points, max_stops, trip_metres)
        order_nos = patch["order_no"].to_numpy()
        stop_indices = np.concatenate(trips)
        trip_ids = np.repeat(
            [order_nos[trip].min() for trip in trips], list(map(len, trips))
        )
        stop_nos = np.concatenate(
            [np.arange(1, len(trip) + 1, dtype=np.int32) for trip in trips]
        )
        legs = (
            points[stop_indices]
            - points[np.where(stop_nos > 1, np.roll(stop_indices, 1), stop_indices)]
        )
        trip_cols = {
            "trip_id": trip_ids,
            "stop_no": stop_nos,
            "leg_metres": np.hypot(*legs.T),
        }
        return pa.table(
            dict(zip(patch.column_names, patch.take(stop_indices).columns)) | trip_cols
        )

    if max_stops < 1 or not 0 < trip_metres < math.inf:
        raise ValueError(
            "A trip must have room for a stop, and a positive, finite cost"
        )
    patches = _assign_patches(stops, max_stops, max(1, patch_stops // max_stops))
    return patches.groupBy("district_code", "patch").applyInArrow(
        plan_patch, _TRIP_PLAN_SCHEMA
    )


def open_order_trips(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    max_stops: int = 8,
    trip_metres: float = 10_000,
) -> DataFrame:
    """Plan crew trips for the open monitored orders in each district.

    A trip has up to `max_stops` orders and uses its lowest `order_no` as its ID. The planner
    heuristically minimizes the sum of the straight-line `leg_metres` between stops plus a fixed
    round-trip cost of `trip_metres` per trip. A null district is treated as its own group. Orders
    without a valid position are returned with no trip. The result is independent of input row
    order and partitioning.
    """
    extract = build_extract(Tables(spark, sources), config)
    orders = save_pass(extract.filter("concluded_at IS NULL").select(_STOP_COLUMNS))
    is_routable = coalesce(has_position(), lit(False))
    return union_by_name(
        [
            plan_stops(orders.filter(is_routable), max_stops, trip_metres),
            orders.filter(~is_routable),
        ]
    )
