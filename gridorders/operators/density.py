"""Exact density-based clustering of weighted points.

Grid-based DBSCAN (Ester et al., KDD 1996), following Gan and Tao, "DBSCAN revisited" (SIGMOD 2015).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from gridorders.operators.components import connected_components
from gridorders.operators.joins import flag_membership, lookup
from gridorders.operators.neighbours import (
    CELL_COLUMNS,
    MAX_CELL_POINTS,
    groups_within,
    weight_within,
    with_cell,
)
from gridorders.storage import checkpoint_to_storage


def _with_core_flag(
    gridded: DataFrame, radius: float, min_weight: int, max_cell_points: int
) -> DataFrame:
    """Add `is_core`, skipping the neighbour search for cells that reach `min_weight` alone."""
    is_sparse = col("weight") < min_weight
    sparse_cells = (
        gridded.groupBy(*CELL_COLUMNS)
        .agg(F.sum("weight").alias("weight"))
        .filter(is_sparse)
    )
    sparse_points = lookup(gridded, sparse_cells, CELL_COLUMNS, "left_semi")
    non_core = weight_within(sparse_points, gridded, radius, max_cell_points).filter(
        is_sparse
    )
    flagged = flag_membership(gridded, non_core, ["id"], "_not_core")
    return flagged.select(*gridded.columns, (~col("_not_core")).alias("is_core"))


def density_clusters(
    points: DataFrame,
    radius: float,
    min_weight: int,
    max_cell_points: int = MAX_CELL_POINTS,
) -> DataFrame:
    """Add `is_core` and `cluster` (null for noise) to each point (`id`, `x`, `y`, `weight`).

    A point is core if the total weight within `radius` is at least `min_weight`. Core points
    connected by steps within `radius` form a cluster, labelled with its smallest core id. Border
    points take the smallest cluster label among the core points within `radius`.
    """
    # Cells are small enough that all points in a cell are within `radius` of each other.
    cell_size = radius / 1.5
    gridded = checkpoint_to_storage(with_cell(points, cell_size))
    flagged = checkpoint_to_storage(
        _with_core_flag(gridded, radius, min_weight, max_cell_points)
    )

    # A cell's core points therefore collapse into one graph node; other points are separate nodes.
    core_nodes = (
        flagged.filter("is_core")
        .groupBy(*CELL_COLUMNS, "is_core")
        .agg(F.min("id").alias("node"))
    )
    with_core_node = lookup(flagged, core_nodes, [*CELL_COLUMNS, "is_core"])
    nodes = with_core_node.withColumn("node", coalesce("node", "id"))
    probes = nodes.withColumn("id", col("node"))
    cores = probes.filter("is_core")
    edges = checkpoint_to_storage(
        groups_within(probes, cores, radius, cell_size, max_cell_points)
    )

    core_edges = lookup(edges, core_nodes.selectExpr("node AS id"), ["id"], "left_semi")
    clusters = connected_components(core_edges.toDF("a", "b"))
    labelled_edges = lookup(
        edges, clusters.withColumnRenamed("node", "neighbour"), ["neighbour"]
    )
    min_cluster = F.min(coalesce("component", "neighbour")).alias("cluster")
    node_clusters = labelled_edges.groupBy(col("id").alias("node")).agg(min_cluster)
    return lookup(nodes, node_clusters, ["node"]).select(
        *points.columns, "is_core", "cluster"
    )
