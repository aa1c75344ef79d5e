"""Choose crew base sites by clustering order locations with weighted k-means.

A single k-means run often converges to a poor local optimum, so several runs share each Spark pass
over the points. Between passes, the driver holds only each run's sites and aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby
from itertools import count as counting
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    element_at,
    expr,
    min_by,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.numbers import number_array
from gridorders.plans.network import POSITION_COLUMNS, positioned_orders
from gridorders.sources.tables import Sources, Tables
from gridorders.storage import save_pass

type Site = tuple[float, float]

_NUM_RUNS = 12
_CANDIDATES_PER_SITE = 5
_CONVERGENCE_RATIO = 0.9999

# Partial aggregates for one site of a run. Negative slots hold the run's sampled candidates instead.
_RUN_STATS_SCHEMA = pa.schema(
    dict.fromkeys(["run", "slot"], pa.int64())
    | dict.fromkeys(["orders", *POSITION_COLUMNS, "squared", "lot"], pa.float64())
)


class _RunEvaluation(NamedTuple):
    """A run's cost, sites, non-empty cluster centroids (`centres`) and candidate sites (`draws`)."""

    cost: float
    sites: list[Site]
    centres: list[Site]
    draws: list[Site]


def _evaluate_runs(
    points: DataFrame, runs: list[list[Site]], seed: int
) -> list[_RunEvaluation]:
    """Evaluate all runs in a single pass, assigning every point to each run's nearest site.

    Candidate sites are sampled with weight equal to the order count times the squared distance to
    the nearest site: each point gets an exponential sampling key at that rate, and the point with
    the smallest key is selected.
    """
    shape = len(runs), _CANDIDATES_PER_SITE, 1
    multipliers = (
        np.random.default_rng(seed).integers(2**64, size=shape, dtype=np.uint64) | 1
    )

    def compute_batch_stats(batch: pa.RecordBatch, run_id: int) -> Iterator[tuple]:
        x, y, weights, hashes = (column.to_numpy() for column in batch.columns)
        costs = weights
        if runs[run_id]:
            site_x, site_y = np.array(runs[run_id]).T[:, :, None]
            sq_distances = (x - site_x) ** 2 + (y - site_y) ** 2
            nearest, costs = (
                sq_distances.argmin(axis=0),
                sq_distances.min(axis=0) * weights,
            )
            sums = (
                np.bincount(nearest, values)
                for values in (weights, x * weights, y * weights, costs)
            )
            yield from (
                (run_id, slot, *stats, None)
                for slot, stats in enumerate(zip(*sums))
                if stats[0]
            )
        eligible = np.flatnonzero(costs)
        if len(eligible):
            uniform = (
                hashes[eligible].view(np.uint64) * multipliers[run_id] + 1.0
            ) / 2.0**64
            for trial, sample_keys in enumerate(-np.log(uniform) / costs[eligible]):
                selected = eligible[sample_keys.argmin()]
                yield run_id, -1 - trial, 0.0, x[selected], y[
                    selected
                ], 0.0, sample_keys.min()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row
                for run_id in range(len(runs))
                for row in compute_batch_stats(batch, run_id)
            ]
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_RUN_STATS_SCHEMA)

    hashed = points.select(*POSITION_COLUMNS, "orders", xxhash64(*POSITION_COLUMNS))
    partial_stats = hashed.mapInArrow(
        process_partition, from_arrow_schema(_RUN_STATS_SCHEMA)
    )
    totals = partial_stats.groupBy("run", "slot").agg(
        F.sum("squared").alias("cost"),
        array(
            *(try_divide(F.sum(axis), F.sum("orders")) for axis in POSITION_COLUMNS)
        ).alias("centre"),
        array(*(min_by(axis, "lot") for axis in POSITION_COLUMNS)).alias("draw"),
    )
    evaluations = []
    for run_id, (*rows,) in groupby(sorted(totals.collect()), key=lambda row: row.run):
        centroids = [tuple(row.centre) for row in rows if row.slot >= 0]
        candidates = [tuple(row.draw) for row in rows if row.slot < 0]
        evaluations.append(
            _RunEvaluation(
                sum(row.cost for row in rows), runs[run_id], centroids, candidates
            )
        )
    return evaluations


def choose_sites(points: DataFrame, count: int) -> list[Site]:
    """Cluster points weighted by `orders` into `count` sorted sites, with no empty clusters.

    Each run is initialised with greedy k-means++, which adds the best of a few sampled candidates
    one site at a time. Lloyd iterations then move each site to its cluster's centroid, reseeding
    empty clusters from new candidates, until the cost converges. The lowest-cost run is returned.
    """
    if points.count() <= count:
        return sorted(map(tuple, points.select(*POSITION_COLUMNS).collect()))
    seeds = counting()
    active_runs = _evaluate_runs(points, [[]] * _NUM_RUNS, next(seeds))
    for _ in range(count):
        trials = [
            sorted([*run.sites, candidate])
            for run in active_runs
            for candidate in run.draws
        ]
        active_runs = list(
            map(
                min,
                batched(
                    _evaluate_runs(points, trials, next(seeds)), _CANDIDATES_PER_SITE
                ),
            )
        )

    best_run = min(active_runs)
    while active_runs:
        updated_sites = [
            sorted((run.centres + run.draws + run.sites)[:count]) for run in active_runs
        ]
        evaluations = _evaluate_runs(points, updated_sites, next(seeds))
        best_run = min(
            [best_run, *(run for run in evaluations if len(run.centres) == count)]
        )
        active_runs = [
            new
            for new, old in zip(evaluations, active_runs)
            if new.cost < _CONVERGENCE_RATIO * old.cost
        ]
    return best_run.sites


def _assign_nearest_site(points: DataFrame, sites: list[Site]) -> DataFrame:
    """Add the nearest `site_no` and the `squared` distance to it. Ties go to the lowest number."""
    distance_exprs = (
        f"pow(easting - {x!r}D, 2) + pow(northing - {y!r}D, 2)" for x, y in sites
    )
    with_distances = points.withColumn(
        "distances", expr(f"array({', '.join(distance_exprs)})")
    )
    min_sq_distance = array_min(col("distances").cast("array<double>"))
    site_no = array_position("distances", min_sq_distance).cast("int")
    return with_distances.withColumns({"site_no": site_no, "squared": min_sq_distance})


def crew_base_sites(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    count: int = 20,
) -> DataFrame:
    """Return k-means crew base sites, each with its order count and total squared distance."""
    orders = positioned_orders(Tables(spark, sources), config)
    points = save_pass(
        orders.groupBy(*POSITION_COLUMNS).agg(F.count("*").alias("orders"))
    )
    sites = choose_sites(points, count)
    sites_array = number_array(sites, "array<double>")
    coordinates = (
        element_at(sites_array, col("site_no"))[index].alias(axis)
        for index, axis in enumerate(POSITION_COLUMNS)
    )
    return (
        _assign_nearest_site(points, sites)
        .groupBy("site_no")
        .agg(
            *coordinates,
            F.sum("orders").alias("order_count"),
            F.sum(col("squared") * col("orders")).alias("squared_metres"),
        )
    )
