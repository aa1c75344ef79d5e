"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from gridorders.operators.joins import lookup
from gridorders.storage import save_pass, scratch_tables


def _find_local_roots(
    edges: DataFrame, rank_fn: str, edges_per_chunk: int
) -> DataFrame:
    """Map each node to the connected node with the lowest `rank_fn` value found by any one task."""

    def contract_chunk(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        chunk = pa.Table.from_batches(buffered)
        ids, ranks = (np.concatenate(chunk.columns[start::2]) for start in (0, 1))
        _, first_seen, endpoints = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = ids[first_seen]
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch({"node": nodes, "root": nodes[root]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered, num_edges = [], 0
        for batch in batches:
            buffered.append(batch)
            num_edges += batch.num_rows
            if num_edges >= edges_per_chunk:
                yield contract_chunk(buffered)
                buffered, num_edges = [], 0
        if buffered:
            yield contract_chunk(buffered)

    ranked = edges.selectExpr(
        "a", f"{rank_fn}(a) AS rank_a", "b", f"{rank_fn}(b) AS rank_b"
    )
    local_roots = ranked.mapInArrow(contract_partition, "node bigint, root bigint")
    return local_roots.groupBy("node").agg(
        expr(f"min_by(root, {rank_fn}(root)) AS component")
    )


def map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each `node` in `column` with its `component`, leaving unmatched nodes unchanged."""
    roots = components.selectExpr(f"node AS {column}", "component AS _leader")
    joined = lookup(df, roots, [column])
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def connected_components(
    edges: DataFrame, edges_per_chunk: int = 1_000_000
) -> DataFrame:
    """Map each `node` in `edges` (`a`, `b`) to its `component`'s smallest id, ignoring self-loops.

    In each pass, every task contracts about `edges_per_chunk` edges into root nodes, keeping only
    the edges between different roots. The first pass ranks nodes by id, which collapses stars
    immediately. Later passes rank by hash, which shrinks even a chain of ascending ids by a
    constant factor each time. Edges are never grouped by node, so neither a high-degree node nor
    a giant component overloads a single task.
    """
    with scratch_tables(edges.sparkSession) as save:
        remaining = save(_deduplicate_edges(edges))
        passes: list[DataFrame] = []
        while True:
            num_partitions = max(1, ceil(remaining.count() / edges_per_chunk))
            rank_fn = "xxhash64" if passes else "bigint"
            roots = _find_local_roots(
                remaining.coalesce(num_partitions), rank_fn, edges_per_chunk
            )
            if num_partitions == 1:
                break
            passes.append(save(roots))
            # Relabel and deduplicate a star's leaves first, so its centre is not a hot key later.
            relabelled = map_to_components(remaining, "b", passes[-1]).distinct()
            remaining = save(
                _deduplicate_edges(map_to_components(relabelled, "a", passes[-1]))
            )
        if not passes:
            return save_pass(roots)

        # A component's smallest node is its own root in the first pass, so it enters the second.
        for pass_roots in reversed(passes[1:]):
            roots = map_to_components(pass_roots, "component", roots)
        roots = save(roots)
        min_nodes = (
            roots.groupBy("component").agg(F.min("node")).toDF("node", "component")
        )
        return save_pass(
            map_to_components(
                passes[0], "component", map_to_components(roots, "component", min_nodes)
            )
        )
