"""Test radius search and density clustering against brute force, with and without skewed cells."""

import random

import numpy as np
import pytest

from gridorders.operators.density import density_clusters
from gridorders.operators.neighbours import (
    merge_coincident,
    nearest_within,
    weight_within,
)
from tests.builders import make_df, collect_tuples

COLUMNS = "id bigint, x double, y double, weight bigint"
RADIUS = 100.0

pytestmark = pytest.mark.parametrize("max_cell_points", [4, 1000])


@pytest.fixture(scope="module")
def points():
    """Generate dense clusters, a grid with ties and exact-radius distances, a line, and noise."""
    rng = random.Random(3)
    coords = {(rng.gauss(0, 15), rng.gauss(0, 15)) for _ in range(120)}
    coords |= {(rng.gauss(170, 15), rng.gauss(20, 0.001)) for _ in range(80)}
    coords |= {(1000.0 + 20 * i, 20.0 * j) for i in range(9) for j in range(9)}
    coords |= {(-400.0, 99.0 * step) for step in range(12)}
    coords |= {(rng.uniform(-900, 1500), rng.uniform(-900, 900)) for _ in range(250)}
    ids = rng.sample(range(10_000), len(coords))
    return [
        (id_, x, y, rng.choice([1, 1, 1, 9]))
        for id_, (x, y) in zip(ids, sorted(coords))
    ]


def distances(queries, points):
    offsets = np.array(queries)[:, None, 1:3] - np.array(points)[:, 1:3]
    return np.sqrt((offsets * offsets).sum(axis=2))


def test_weight_within_matches_brute_force(spark, points, max_cell_points):
    ids, _, _, weights = zip(*points)
    expected = zip(ids, (distances(points, points) <= RADIUS) @ np.array(weights))
    df = make_df(spark, COLUMNS, points)
    assert sorted(
        collect_tuples(weight_within(df, df, RADIUS, max_cell_points))
    ) == sorted(expected)


def test_nearest_within_matches_brute_force(spark, points, max_cell_points):
    targets = points[::2] + [(20_000 + i, 5.0, 5.0, 1) for i in range(10)]
    expected = []
    for (query_id, *_), row in zip(points, distances(points, targets)):
        candidates = (
            (dist, target[0])
            for dist, target in zip(row, targets)
            if target[0] != query_id
        )
        distance, neighbour_id = min(candidates)
        if distance <= RADIUS:
            expected.append((query_id, neighbour_id, distance))
    queries = make_df(spark, COLUMNS, points)
    merged = merge_coincident(make_df(spark, COLUMNS, targets))
    actual = nearest_within(queries, merged, RADIUS, max_cell_points)
    assert sorted(collect_tuples(actual)) == sorted(expected)


def test_density_clusters_matches_brute_force(spark, points, max_cell_points):
    ids, weights = (np.array([point[column] for point in points]) for column in (0, 3))
    within_radius = distances(points, points) <= RADIUS
    is_core = within_radius @ weights >= 11
    labels = np.where(is_core, ids, np.inf)
    for _ in points:
        labels = np.where(within_radius & is_core, labels, np.inf).min(axis=1)
    assert (~is_core & np.isfinite(labels)).any() and np.isinf(labels).any()

    actual = density_clusters(
        make_df(spark, COLUMNS, points), RADIUS, 11, max_cell_points
    )
    expected = zip(
        ids, is_core, (None if np.isinf(label) else label for label in labels)
    )
    assert sorted(collect_tuples(actual, "id", "is_core", "cluster")) == sorted(
        expected
    )
