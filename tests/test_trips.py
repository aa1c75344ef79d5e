"""Test trip plans against the exact optimum for small inputs and a lower bound for large ones."""

import math
from collections import defaultdict
from datetime import datetime
from itertools import pairwise

import numpy as np
import pytest

from gridorders.analytics.trips import hilbert_index, open_order_trips, plan_stops
from gridorders.operators.tours import plan_trips
from gridorders.plans import sql
from tests.builders import (
    collect_multiset,
    make_df,
    make_records,
    sources,
    collect_tuples,
)
from tests.comparison import assert_same_rows, run_sql

STOPS = "order_no bigint, district_code string, easting double, northing double"


def distances(points):
    return np.linalg.norm(points[:, None] - points, axis=2)


def optimal_cost(points, max_stops, trip_cost):
    """Compute the minimum cost by bitmask DP over (visited set, last stop, stops in current trip)."""
    num_points = len(points)
    dist_matrix = distances(points)
    dp = np.full((1 << num_points, num_points, max_stops), np.inf)
    for visited in range(1 << num_points):
        unvisited = np.array(
            [stop for stop in range(num_points) if not visited >> stop & 1], int
        )
        dp[visited | 1 << unvisited, unvisited, 0] = trip_cost + (
            dp[visited].min() if visited else 0
        )
        extended_costs = dp[visited, :, None, :-1] + dist_matrix[:, unvisited, None]
        dp[visited | 1 << unvisited, unvisited, 1:] = extended_costs.min(axis=0)
    return dp[-1].min()


def lower_bound(points, max_stops, trip_cost):
    """Return a cost lower bound: k trips form a k-tree spanning forest, so use the minimum one."""
    dist_matrix = distances(points)
    dist_to_tree = np.full(len(points), np.inf)
    mst_weights = []
    unvisited, stop = np.ones(len(points), bool), 0
    for _ in range(len(points) - 1):
        unvisited[stop] = False
        dist_to_tree = np.where(
            unvisited, np.minimum(dist_to_tree, dist_matrix[stop]), np.inf
        )
        stop = dist_to_tree.argmin()
        mst_weights.append(dist_to_tree[stop])
    # A leg that costs more than a new trip is never needed. Prim's algorithm finishes each
    # cluster before crossing such an edge, so splitting at these edges yields the clusters.
    total = 0
    mst_weights = np.array([np.inf, *mst_weights])
    for cluster in np.split(mst_weights, np.flatnonzero(mst_weights > trip_cost))[1:]:
        num_trips = math.ceil(len(cluster) / max_stops)
        total += num_trips * trip_cost + np.sort(cluster)[:-num_trips].sum()
    return total


def validate_and_get_cost_ratio(plan_df, max_stops=8, trip_cost=10_000):
    """Validate the plan's constraints and return the ratio of its cost to the lower bound."""
    trips = defaultdict(list)
    districts = defaultdict(list)
    for row in plan_df.filter("trip_id IS NOT NULL").orderBy("stop_no").collect():
        trips[row.trip_id].append(row)
        districts[row.district_code].append(row[2:4])
    for trip_id, stops in trips.items():
        assert [stop.stop_no for stop in stops] == list(range(1, len(stops) + 1))
        assert (
            len(stops) <= max_stops and len({stop.district_code for stop in stops}) == 1
        )
        assert trip_id == min(stop.order_no for stop in stops)
        legs = [0, *(math.dist(start[2:4], end[2:4]) for start, end in pairwise(stops))]
        assert [stop.leg_metres for stop in stops] == pytest.approx(legs)
    cost = sum(
        trip_cost + sum(stop.leg_metres for stop in stops) for stops in trips.values()
    )
    bounds = (
        lower_bound(np.array(points), max_stops, trip_cost)
        for points in districts.values()
    )
    return cost / sum(bounds)


@pytest.mark.parametrize("max_stops", [1, 3, 8])
def test_small_plans_are_near_optimal(max_stops):
    rng = np.random.default_rng(max_stops)
    for count in [*range(1, 11)] * 4:
        centres = rng.uniform(0, rng.choice([5e3, 2e4, 5e4]), (rng.integers(1, 9), 2))
        points = rng.choice(centres, count) + rng.normal(
            0, rng.choice([0, 1500]), (count, 2)
        )
        trips = plan_trips(points, max_stops, 10_000)
        assert sorted(np.concatenate(trips)) == list(range(count))
        cost = sum(
            10_000 + distances(points)[trip[:-1], trip[1:]].sum() for trip in trips
        )
        optimum = optimal_cost(points, max_stops, 10_000)
        assert (
            lower_bound(points, max_stops, 10_000) <= optimum + 1e-6
            and cost <= 1.1 * optimum
        )


def test_consecutive_hilbert_cells_are_adjacent(spark):
    cells = [
        (512_008.0 + 16 * x, 7_168_008.0 + 16 * y) for x in range(16) for y in range(16)
    ]
    sorted_df = make_df(spark, "easting double, northing double", cells).orderBy(
        hilbert_index()
    )
    assert {math.dist(*pair) for pair in pairwise(collect_tuples(sorted_df))} == {16}


def test_large_district_with_hotspot_is_planned_in_spatial_partitions(
    spark, many_slices
):
    rng = np.random.default_rng(7)
    points = rng.choice(rng.uniform(4e5, 5e5, (60, 2)), 2400) + rng.normal(
        0, 900, (2400, 2)
    )
    points[::3] = points[0]
    rows = [
        (i, "D1" if i % 9 else None, *point) for i, point in enumerate(points.tolist())
    ]
    plan_df = plan_stops(make_df(spark, STOPS, rows), 8, 10_000, patch_stops=256)
    assert sorted(collect_tuples(plan_df, *plan_df.columns[:4])) == rows
    assert validate_and_get_cost_ratio(plan_df) < 1.25
    assert collect_multiset(
        plan_stops(make_df(spark, STOPS, rows[::-1]), 8, 10_000, 256)
    ) == collect_multiset(plan_df)


def test_sample_backlog_is_fully_planned_near_lower_bound(spark, data_dir):
    plan_df = open_order_trips(spark, data_dir / "sf0.1")
    passthrough_cols = ", ".join(plan_df.columns[:4])
    backlog_query = (
        f"SELECT {passthrough_cols} FROM {sql.EXTRACT} WHERE concluded_at IS NULL"
    )
    assert_same_rows(
        plan_df.select(plan_df.columns[:4]), run_sql(data_dir / "sf0.1", backlog_query)
    )
    assert validate_and_get_cost_ratio(plan_df) < 1.25


def test_invalid_coordinates_get_no_trip_and_distant_orders_get_separate_trips(spark):
    eastings = [100.0, 400.0, 5000.0, 1e308, 0.0, -5.0, math.nan, math.inf, None]
    poles = [(i, easting, 9.0) for i, easting in enumerate(eastings)]
    orders = [*((i, i, None) for i in range(10)), (10, 0, datetime(2025, 7, 1))]
    tables = sources(
        spark,
        service_orders=make_records("order_no unit_id concluded_at", *orders),
        consumer_units=[{"unit_id": i, "pole_id": i} for i in range(9)],
        poles=make_records("pole_id easting northing", *poles),
    )
    plan_df = open_order_trips(spark, tables, max_stops=3, trip_metres=1000).orderBy(
        "order_no"
    )
    assert [row.trip_id for row in plan_df.collect()] == [0, 0, 2, 3, *[None] * 6]
