"""Tests for approximate nearest neighbour search against brute-force inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from gridorders.llm.dimension_scan import SphereTransform, to_column_blocks, scan
from gridorders.llm.vector_search import build_index
from tests.llm.corpora import collect_sorted_tuples, with_conflicting_columns


def table(spark, rows):
    embeddings_df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<float>"
    ).coalesce(3)
    return with_conflicting_columns(embeddings_df).withColumn(
        "query_id", embeddings_df.vec_id
    )


def test_recall_is_high_and_scores_are_exact(spark, many_slices):
    rng = np.random.default_rng(3)
    centroids = rng.standard_normal((30, 64))[rng.integers(0, 30, 3000)]
    vectors = (0.6 * centroids + rng.standard_normal((3000, 64))) * rng.uniform(
        0.5, 2, (3000, 1)
    )
    vectors[2000:] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    embeddings_df = table(spark, list(enumerate(vectors.tolist())))
    index = build_index(embeddings_df, sample_size=2000)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    assert index.cells.sizes.sum() == 3000 and index.probed_share < 0.9

    results = index.search(queries_df, block_bytes=100_000).orderBy("rank").collect()
    true_positives = 0
    for query_id in range(0, 3000, 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        hits = [row for row in results if row.query_id == query_id]
        assert [row.rank for row in hits] == list(range(1, 21))
        assert [(-row.score, row.vec_id) for row in hits] == sorted(
            {(-scores[row.vec_id], row.vec_id) for row in hits}
        )
        exact_top_k = np.argsort(-scores, kind="stable")[:20]
        true_positives += len(set(exact_top_k.tolist()) & {row.vec_id for row in hits})
    assert index.recall(queries_df) == true_positives / len(results) >= 0.93


@pytest.mark.parametrize(
    ("factor", "count"), [(1e7, 1), (2e7, 1), (5e7, 1), (2e7, 200)]
)
def test_large_norm_outliers_do_not_degrade_recall(spark, factor, count):
    vectors = np.random.default_rng(4).standard_normal((6000, 32)).astype(np.float32)
    vectors[1 : 1 + count] = vectors[1] * factor
    embeddings_df = table(spark, list(enumerate(vectors.tolist())))
    results_df = build_index(embeddings_df).search(
        embeddings_df.filter("vec_id % 20 = 0")
    )
    scores = vectors[::20].astype(float) @ vectors.T
    scores[range(300), range(0, 6000, 20)] = -np.inf
    exact_top_k = np.argsort(-scores, axis=1, kind="stable")[:, :20]
    assert (
        np.mean(
            [
                row.vec_id in exact_top_k[row.query_id // 20]
                for row in results_df.collect()
            ]
        )
        > 0.93
    )


def test_search_probes_only_routed_cells_and_scans_pages_once(spark):
    rng = np.random.default_rng(6)
    vectors = 4 * rng.standard_normal((40, 32))[rng.integers(0, 40, 4000)]
    vectors += rng.standard_normal((4000, 32))
    vectors[3000:] = vectors[0]
    embeddings_df = table(spark, list(enumerate(vectors.tolist())))
    index = build_index(embeddings_df, cell_bytes=100 * 12 * 32)
    cell_sizes = [
        size
        for _, size in collect_sorted_tuples(index.pages.groupBy("cell").sum("size"))
    ]
    assert sum(cell_sizes) == 4000 and max(cell_sizes) < 150

    queries_df = embeddings_df.filter("vec_id % 20 = 0 AND vec_id < 3000")
    assert (
        index.route(queries_df, 20).agg(avg(F.size("cells"))).first()[0]
        < len(cell_sizes) / 2
    )
    # With about two queries per block, some cell replicas receive no queries.
    results_df = index.search(queries_df.filter("vec_id < 300"), block_bytes=2000)
    assert results_df.count() == 15 * 20
    plan = results_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        sum("Relation" in line and "blocks" in line for line in plan.splitlines()) == 1
    )


def test_scan_prunes_distant_vectors_early_and_retains_neighbours():
    vectors = np.random.default_rng(5).standard_normal((2000, 191))
    points = SphereTransform.random(191, seed=0).of_vectors(
        vectors, np.linalg.norm(vectors, axis=1).max()
    )
    blocks = np.frombuffer(to_column_blocks(points), np.float32).copy()
    # Overwrite all later blocks to match the query so that only the first can prune candidates.
    for start in range(24, 192, 24):
        blocks[start * 2000 : (start + 24) * 2000] = np.tile(
            points[0, start : start + 24], 2000
        )
    radius = np.array([0.3])
    assert len(scan(points[:1], radius, blocks, caution=np.inf)[1]) > 1000
    candidates = scan(points[:1], radius, blocks, caution=2.1)[1]
    assert 0 in candidates and len(candidates) < 100


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [0.5, 9.0]),
        (2, [-3.0]),
        (3, [-1.0, -1.0]),
    ]
    embeddings_df = table(
        spark, [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0]), *valid_rows]
    )
    assert collect_sorted_tuples(build_index(embeddings_df).search(embeddings_df)) == [
        (1, 1, 2, -3.0),
        (1, 2, 3, -3.0),
        (2, 1, 3, 3.0),
        (2, 2, 1, -3.0),
        (3, 1, 2, 3.0),
        (3, 2, 1, -3.0),
    ]


def test_empty_index_returns_no_results(spark):
    assert (
        build_index(table(spark, [])).search(table(spark, [(1, [1.0, 2.0])])).count()
        == 0
    )
