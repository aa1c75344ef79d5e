"""Approximate maximum inner product search using adaptive scans over inverted lists.

Lists are stored in cells of bounded size: small lists share a cell, and large lists span several.
A search routes each query to the cells of the lists it probes and scans their pages. Each page
holds vectors of similar norm and is scaled independently, so outliers do not reduce precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, length, lit, pmod, xxhash64

from gridorders.functions.numbers import number_array
from gridorders.llm.arrays import (
    Batches,
    binary_array,
    flatten_binary,
    flatten_list,
    list_array,
    lengths_to_offsets,
    run_offsets,
)
from gridorders.llm.dimension_scan import (
    SphereTransform,
    fit_centroids,
    to_column_blocks,
    nearest_centroids,
    norms,
    count_preceding_vectors,
    scan,
)
from gridorders.llm.documents import map_batches, run_frugally
from gridorders.llm.top_k import BLOCK_BYTES, HITS_SCHEMA, TopKHits, rank_hits
from gridorders.operators.joins import lookup
from gridorders.storage import save_pass, scratch_tables

_VECTORS_PER_PAGE = 512
_MIN_CELL_VECTORS = 2048
_ELEMENTS_PER_BATCH = 1 << 21
_HOLDOUT_QUERIES = 256
_SAMPLE_PER_LIST = 32
# Vectors with a norm above this quantile go into an outlier list that every query probes.
_CLUSTERED_FRACTION = 0.99
# So do those above this multiple of the median norm: at their scale, the rest would look alike.
_OUTLIER_RATIO = 100
# Maximum ratio between norms within a page.
_BAND_RATIO = 4
# Cap on the squared search radius. It far exceeds any real distance, so it never affects pruning.
_FAR = 1e6
_PAGE_SCHEMA = (
    "cell bigint, list bigint, size bigint, radius double, ids binary, blocks binary,"
    " vectors binary"
)
_ROUTED_QUERY_SCHEMA = (
    "query_id bigint, vector array<double>, probes binary, cells array<bigint>"
)


def _select_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    """Return one finite, non-zero `vector` of doubles per `id`, dropping invalid rows."""
    vector_expr = "cast(embedding AS array<double>) AS vector"
    typed = df.selectExpr(f"bigint({id_column}) AS id", vector_expr)
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid = typed.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return valid.groupBy("id").agg(F.max("vector").alias("vector"))


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to a matrix, truncating or zero-padding each to `dimensions` components."""
    components, offsets = flatten_list(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components.to_numpy()
    return matrix[:, :dimensions]


@dataclass(frozen=True)
class _CoarseQuantizer:
    """Assigns vectors to inverted lists. Its size is bounded by the training sample size.

    List 0 holds the vectors whose norm exceeds `radius`. Every other list belongs to a centroid.
    """

    sphere: SphereTransform
    radius: float
    centroids: np.ndarray

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        return _to_matrix(vectors, len(self.sphere.rotation) - 1)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        list_ids = np.zeros(len(vectors), np.int64)
        is_clustered = norms(vectors) <= self.radius
        points = self.sphere.of_vectors(vectors[is_clustered], self.radius)
        list_ids[is_clustered] = 1 + nearest_centroids(points, self.centroids)
        return list_ids

    def ahead(self, queries: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For each query and list, count the clustered vectors in higher-ranked lists."""
        counts = count_preceding_vectors(
            self.sphere.of_queries(queries), self.centroids, sizes[1:]
        )
        return np.pad(counts, ((0, 0), (1, 0)))


@dataclass(frozen=True)
class _CellLayout:
    """The vector count, first cell and cell count of each inverted list."""

    sizes: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def plan(cls, sizes: np.ndarray, capacity: int) -> _CellLayout:
        counts = np.maximum(1, -(-sizes // capacity))
        first_cells = []
        num_cells = 0
        free_slots = -1
        for size, count in zip(sizes, counts):
            if size > free_slots:
                num_cells = num_cells + count
                free_slots = capacity
            first_cells.append(num_cells - count)
            free_slots -= size
        return cls(sizes, np.array(first_cells), counts)

    def of_lists(self, probed: np.ndarray) -> np.ndarray:
        """Convert each row of a mask over lists into a mask over their cells."""
        starts = run_offsets(self.firsts)[:-1]
        return np.logical_or.reduceat(probed, starts, axis=1).repeat(
            self.counts[starts], axis=1
        )


def _fit_quantizer(
    sample: np.ndarray, sphere: SphereTransform, max_lists: int, k: int, recall: float
) -> tuple[_CoarseQuantizer, float]:
    """Fit a quantizer and estimate the fraction of vectors to probe, using holdout queries."""
    holdout, train = np.split(sample, [min(_HOLDOUT_QUERIES, len(sample) // 5)])
    if not len(holdout):
        return (
            _CoarseQuantizer(
                sphere, 1.0, np.zeros((1, len(sphere.rotation)), np.float32)
            ),
            1.0,
        )
    train_norms = norms(train)
    inlier_norms = train_norms[train_norms / _OUTLIER_RATIO <= np.median(train_norms)]
    radius = np.quantile(inlier_norms, _CLUSTERED_FRACTION, method="lower")
    points = sphere.of_vectors(train[train_norms <= radius], radius)
    centroids = fit_centroids(
        points, max(1, min(max_lists, len(points) // _SAMPLE_PER_LIST))
    )
    quantizer = _CoarseQuantizer(sphere, radius, centroids)

    list_ids = quantizer.assign(train)
    unit_queries = holdout / norms(holdout)[:, None]
    nearest = np.array(
        [np.argsort(-(train @ query), kind="stable")[:k] for query in unit_queries]
    )
    preceding = quantizer.ahead(
        holdout, np.bincount(list_ids, minlength=len(centroids) + 1)
    )
    probe_depths = np.take_along_axis(preceding, list_ids[nearest], axis=1)
    return quantizer, np.quantile(probe_depths, recall, method="higher") / len(points)


def _assign_lists(batches: Batches, lists: _CoarseQuantizer) -> Batches:
    for batch in batches:
        yield batch.append_column(
            "list", pa.array(lists.assign(lists.matrix(batch["vector"])))
        )


def _paginate_cell(cell: pa.Table, lists: _CoarseQuantizer) -> pa.Table:
    vectors = lists.matrix(cell["vector"].combine_chunks())
    ids = cell["id"].to_numpy()
    l2_norms = norms(vectors)
    list_ids = cell["list"].to_numpy()
    bands = np.floor(
        (np.log(lists.radius) - np.log(l2_norms)) / np.log(_BAND_RATIO)
    ).astype(int)
    order = np.lexsort((ids, bands, list_ids))
    pages = []
    for start, stop in pairwise(run_offsets(((list_ids << 32) + bands)[order])):
        for rows in np.array_split(
            order[start:stop], ceil((stop - start) / _VECTORS_PER_PAGE)
        ):
            radius = l2_norms[rows].max()
            pages.append(
                {
                    "cell": cell["cell"][0].as_py(),
                    "list": list_ids[rows[0]],
                    "size": len(rows),
                    "radius": radius,
                    "ids": ids[rows].tobytes(),
                    "blocks": to_column_blocks(
                        lists.sphere.of_vectors(vectors[rows], radius)
                    ),
                    "vectors": vectors[rows].tobytes(),
                }
            )
    return pa.Table.from_pylist(pages)


def _route_queries(
    batches: Batches, lists: _CoarseQuantizer, cells: _CellLayout, reach: float
) -> Batches:
    """Add a bitmask of each query's best lists, covering over `reach` vectors, and their cells."""
    for chunk in batches:
        for batch in pa.table(chunk).to_batches(
            max(1, _ELEMENTS_PER_BATCH // cells.counts.sum())
        ):
            probed = lists.ahead(lists.matrix(batch["vector"]), cells.sizes) <= reach
            masks = np.packbits(probed, axis=1)
            cell_mask = cells.of_lists(probed)
            probes = binary_array(
                masks.ravel(), np.arange(len(masks) + 1) * masks.shape[1]
            )
            cell_ids = list_array(
                cell_mask.nonzero()[1], lengths_to_offsets(cell_mask.sum(axis=1))
            )
            yield batch.append_column("probes", probes).append_column("cells", cell_ids)


def _iter_pages(
    cell: pa.Table,
) -> Iterator[tuple[int, float, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the pages with the largest norms first, as they tighten the search radii the most."""
    ordered = cell.sort_by([("radius", "descending"), ("ids", "ascending")])
    pages = ordered.select(["list", "radius", "size", "ids", "blocks", "vectors"])
    for list_id, radius, size, ids, blocks, vectors in zip(*pages.columns):
        yield (
            list_id.as_py(),
            radius.as_py(),
            np.frombuffer(ids.as_buffer(), np.int64),
            np.frombuffer(blocks.as_buffer(), np.float32),
            np.frombuffer(vectors.as_buffer()).reshape(size.as_py(), -1),
        )


def _scan_cell(
    cell: pa.Table,
    queries: pa.Table,
    k: int,
    lists: _CoarseQuantizer,
    caution: float,
    skip_own: bool,
) -> pa.Table:
    top_k = TopKHits(queries["query_id"].to_numpy(), k)
    if not queries.num_rows:
        return pa.table(top_k.as_batch())
    query_matrix = lists.matrix(queries["vector"].combine_chunks())
    masks = flatten_binary(queries["probes"].combine_chunks())[0].reshape(
        queries.num_rows, -1
    )
    points = lists.sphere.of_queries(query_matrix)
    query_norms = norms(query_matrix)
    for list_id, radius, ids, blocks, vectors in _iter_pages(cell):
        probing = np.flatnonzero(masks[:, list_id // 8] & (0x80 >> list_id % 8))
        for batch in np.array_split(
            probing, 1 + len(probing) * vectors.size // _ELEMENTS_PER_BATCH
        ):
            cosines = top_k.scores[batch, -1] / query_norms[batch] / radius
            batch_idx, hits = scan(
                points[batch], np.clip(2 - 2 * cosines, -1, _FAR), blocks, caution
            )
            for start, stop in pairwise(run_offsets(batch_idx).tolist()):
                query = batch[batch_idx[start]]
                rows = hits[start:stop]
                if skip_own:
                    rows = rows[ids[rows] != top_k.query_ids[query]]
                top_k.offer(
                    query, (vectors[rows] * query_matrix[query]).sum(axis=1), ids[rows]
                )
    return pa.table(top_k.as_batch())


@dataclass(frozen=True)
class VectorIndex:
    """A paged inverted-list index over a table's valid vectors. Create one with `build_index`."""

    pages: DataFrame
    lists: _CoarseQuantizer
    cells: _CellLayout
    probed_share: float
    caution: float = 2.1

    def route(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each valid query's `vector`, its `probes` list bitmask and the `cells` to scan."""
        dimensions = len(self.lists.sphere.rotation) - 1
        valid = _select_valid_vectors(queries, "query_id").withColumnRenamed(
            "id", "query_id"
        )
        return map_batches(
            valid.filter(f"exists(slice(vector, 1, {dimensions}), x -> x != 0)"),
            _route_queries,
            _ROUTED_QUERY_SCHEMA,
            lists=self.lists,
            cells=self.cells,
            reach=max(k, self.probed_share * self.cells.sizes.sum()),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        skip_own: bool = True,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Find the approximate `k` nearest neighbours of each query (`query_id`, `embedding`).

        Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the exact inner product of the
        original vectors in double precision. Ties go to the smaller id. `skip_own` excludes the
        vector with the same id as the query. A query gets fewer than `k` rows only if the index
        has too few vectors. Queries are validated and deduplicated as in `build_index`.

        Pages are read once. A cell that receives more than `block_bytes` of queries is replicated,
        and its queries are distributed across the replicas.
        """
        routed = save_pass(self.route(queries, k)).withColumn("cell", explode("cells"))
        query_bytes = F.sum(20 * F.size("vector") + length("probes") + 16 * k)
        replicas = routed.groupBy("cell").agg(
            F.ceil(query_bytes / block_bytes).alias("copies")
        )
        pages = lookup(self.pages, replicas, ["cell"], "inner")
        probes = lookup(routed.drop("cells"), replicas, ["cell"], "inner")
        pages = pages.withColumn("copy", expr("explode(sequence(0, copies - 1))")).drop(
            "copies"
        )
        probes = probes.withColumn("copy", pmod(xxhash64("query_id"), "copies")).drop(
            "copies"
        )

        options = {
            "k": k,
            "lists": self.lists,
            "caution": self.caution,
            "skip_own": skip_own,
        }
        cogrouped = pages.groupBy("cell", "copy").cogroup(
            probes.groupBy("cell", "copy")
        )
        hits = cogrouped.applyInArrow(
            lambda cell, batch: run_frugally(_scan_cell, cell, batch, **options),
            HITS_SCHEMA,
        )
        return rank_hits(hits, k).withColumnRenamed("id", "vec_id")

    def recall(self, queries: DataFrame, k: int = 20) -> float:
        """Measure the recall@k of `search` against an exhaustive scan of all lists."""
        exact = replace(self, probed_share=1.0, caution=np.inf).search(queries, k)
        approximate = self.search(queries, k).selectExpr(
            "query_id", "vec_id", "true AS found"
        )
        joined = exact.join(approximate, ["query_id", "vec_id"], "left")
        total, matched = joined.agg(F.count("*"), F.count("found")).first()
        return matched / total if total else 1.0


def _build_pages(
    assigned: DataFrame, lists: _CoarseQuantizer, cells: _CellLayout
) -> DataFrame:
    first, count = (
        number_array(arr.tolist(), "bigint") for arr in (cells.firsts, cells.counts)
    )
    cell = first[col("list")] + pmod(xxhash64("id", "list"), count[col("list")])
    grouped = assigned.withColumn("cell", cell).groupBy("cell")
    return grouped.applyInArrow(
        lambda table: run_frugally(_paginate_cell, table, lists), _PAGE_SCHEMA
    )


def build_index(
    embeddings: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    sample_size: int = 30_000,
    cell_bytes: int = 32 << 20,
    seed: int = 0,
) -> VectorIndex:
    """Build an index over `embeddings` (`vec_id`, `embedding`); other columns are ignored.

    The quantizer is trained on at most `sample_size` vectors. Some are held out as queries to
    estimate how much of the index must be probed to reach the target `recall` at `k`. Cells are
    limited to `cell_bytes`, so even a large number of identical vectors is spread across cells.

    Rows are dropped if the id is null, or if the vector is null, zero, or has a null or non-finite
    component. Duplicate ids are resolved by keeping the greatest vector. Vectors with fewer
    dimensions are zero-padded. An index built from an empty table returns no results.
    """
    spark = embeddings.sparkSession
    with scratch_tables(spark) as save:
        vectors = save(_select_valid_vectors(embeddings, "vec_id"))
        total, dimensions = vectors.selectExpr(
            "count(*)", "nvl(max(size(vector)), 1)"
        ).first()
        rand = xxhash64("id", lit(seed)) / 2.0**64 + 0.5
        sampled = (
            vectors.filter(rand * total <= 1.1 * sample_size)
            .orderBy(rand)
            .limit(sample_size)
        )
        sample = _to_matrix(sampled.toArrow()["vector"].combine_chunks(), dimensions)
        quantizer, probe_fraction = _fit_quantizer(
            sample, SphereTransform.random(dimensions, seed), isqrt(total), k, recall
        )

        schema = "id bigint, vector array<double>, list bigint"
        assigned = save(map_batches(vectors, _assign_lists, schema, lists=quantizer))
        sizes = np.zeros(len(quantizer.centroids) + 1, np.int64)
        for list_id, size in assigned.groupBy("list").count().collect():
            sizes[list_id] = size
        vectors_per_core = max(
            _MIN_CELL_VECTORS, total // spark.sparkContext.defaultParallelism
        )
        cells = _CellLayout.plan(
            sizes, min(vectors_per_core, ceil(cell_bytes / (12 * dimensions)))
        )
        return VectorIndex(
            save_pass(_build_pages(assigned, quantizer, cells)),
            quantizer,
            cells,
            probe_fraction,
        )
