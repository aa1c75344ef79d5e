"""Inverted lists of rotated vectors, scanned one block of dimensions at a time.

Based on Gao and Long, "High-dimensional approximate nearest neighbor search: with reliable and
efficient distance comparison operations" (SIGMOD 2023). An extra coordinate maps all vectors onto
the unit sphere, where the nearest point is the one with the largest inner product. After a random
rotation, the first d of D coordinates account for about d / D of any squared distance, so a
candidate can be pruned if its partial distance far exceeds that fraction of the current radius.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np

_BLOCK_WIDTH = 24
_ROUNDING_TOLERANCE = 1e-4
_KMEANS_ITERATIONS = 12
_ROWS_PER_BATCH = 2048


def norms(vectors: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each vector, even if the squared norm would overflow."""
    return np.hypot.reduce(vectors, axis=1, initial=0)


@dataclass(frozen=True)
class SphereTransform:
    """Maps vectors and queries to rotated points on the unit sphere.

    The inner product of a transformed vector and query equals the original inner product, divided
    by the query's norm and by the radius used to transform the vector.
    """

    rotation: np.ndarray

    @classmethod
    def random(cls, dimensions: int, seed: int) -> SphereTransform:
        gaussian = np.random.default_rng(seed).standard_normal(
            (dimensions + 1, dimensions + 1)
        )
        return cls(np.linalg.qr(gaussian)[0].astype(np.float32))

    def of_vectors(self, vectors: np.ndarray, radius: float) -> np.ndarray:
        """Transform vectors with norm at most `radius`. Much shorter vectors lose precision."""
        scaled = vectors / radius
        extra_coordinate = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        return (
            np.column_stack([scaled, extra_coordinate]).astype(np.float32)
            @ self.rotation
        )

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        return (queries / norms(queries)[:, None]).astype(np.float32) @ self.rotation[
            :-1
        ]


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, max(1, len(points) // _ROWS_PER_BATCH))
    return np.concatenate(
        [
            np.argmax(batch @ centroids.T - half_squared_norms, axis=1)
            for batch in batches
        ]
    )


def fit_centroids(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run Lloyd's k-means from the first `n_clusters` pre-shuffled points; drop empty clusters."""
    centroids = points[:n_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        labels = nearest_centroids(points, centroids)
        sizes = np.bincount(labels)
        sums = np.column_stack([np.bincount(labels, column) for column in points.T])
        centroids = (sums[sizes > 0] / sizes[sizes > 0, None]).astype(np.float32)
    return centroids


def count_preceding_vectors(
    queries: np.ndarray, centroids: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """For each query and inverted list, count the vectors in lists earlier in the probe order."""
    order = np.argsort(-(queries.astype(float) @ centroids.T), axis=1, kind="stable")
    n_preceding = np.empty(order.shape, np.int64)
    np.put_along_axis(
        n_preceding, order, np.cumsum(sizes[order], axis=1) - sizes[order], axis=1
    )
    return n_preceding


def _block_edges(dimensions: int) -> list[int]:
    return (
        np.linspace(0, dimensions, ceil(dimensions / _BLOCK_WIDTH) + 1)
        .astype(int)
        .tolist()
    )


def to_column_blocks(points: np.ndarray) -> bytes:
    """Serialize `points` as consecutive blocks, each with a range of dimensions for all points."""
    edges = _block_edges(points.shape[1])
    return b"".join(points[:, start:stop].tobytes() for start, stop in pairwise(edges))


def scan(
    queries: np.ndarray, squared_radii: np.ndarray, blocks: np.ndarray, caution: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, point) index pairs that are not pruned at any block, ordered by query.

    A pair is pruned after d dimensions if its estimated distance exceeds the query's radius by a
    factor of 1 + caution / sqrt(d). The probability of missing a true neighbour decays as
    exp(-caution**2). Later blocks are read only for the remaining pairs; the final check is exact.
    """
    dimensions = queries.shape[1]
    n_points = len(blocks) // dimensions
    for start, stop in pairwise(_block_edges(dimensions)):
        block = blocks[start * n_points : stop * n_points].reshape(n_points, -1)
        query_block = np.ascontiguousarray(queries[:, start:stop])
        fraction = min(1, stop / dimensions * (1 + caution / np.sqrt(stop)) ** 2)
        thresholds = (fraction * squared_radii + _ROUNDING_TOLERANCE).astype(np.float32)
        if start == 0:
            partial_distances = (
                (query_block**2).sum(axis=1)[:, None]
                - 2 * query_block @ block.T
                + (block**2).sum(axis=1)
            )
            candidates = np.flatnonzero(partial_distances <= thresholds[:, None])
            query_indices, point_indices = np.divmod(candidates, n_points)
        else:
            diffs = query_block.take(query_indices, axis=0) - block.take(
                point_indices, axis=0
            )
            partial_distances += np.einsum("ij,ij->i", diffs, diffs)
            candidates = np.flatnonzero(
                partial_distances <= thresholds.take(query_indices)
            )
            query_indices = query_indices.take(candidates)
            point_indices = point_indices.take(candidates)
        partial_distances = partial_distances.take(candidates)
    return query_indices, point_indices
