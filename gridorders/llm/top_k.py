"""Track the top-k hits per query within each task and merge the results across tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    flatten,
    floor,
    posexplode,
    sort_array,
    spark_partition_id,
)

from gridorders.llm.arrays import list_array, lengths_to_offsets

# Size of the block of queries that a task processes at a time.
BLOCK_BYTES = 16 << 20
HITS_SCHEMA = "query_id bigint, hits array<struct<loss: double, id: bigint>>"

_LISTS_PER_MERGE = 1024


class TopKHits:
    """Running top-k `scores` and `ids` for each query in a block, sorted by descending score."""

    def __init__(self, query_ids: np.ndarray, k: int) -> None:
        self.query_ids = np.array(query_ids, np.int64)
        self.scores = np.full((len(query_ids), k), -np.inf)
        self.ids = np.zeros((len(query_ids), k), np.int64)

    def offer(self, query_index: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates into one query's top k, breaking ties by smallest id."""
        scores = np.append(self.scores[query_index], scores)
        ids = np.append(self.ids[query_index], ids)
        top_indices = np.lexsort((ids, -scores))[: self.ids.shape[1]]
        self.scores[query_index], self.ids[query_index] = (
            scores[top_indices],
            ids[top_indices],
        )

    def as_batch(self) -> pa.RecordBatch:
        """Return a `HITS_SCHEMA` batch, negating scores so that the best hits sort first."""
        is_hit = self.scores > -np.inf
        hits = pa.StructArray.from_arrays(
            [-self.scores[is_hit], self.ids[is_hit]], ["loss", "id"]
        )
        columns = {
            "query_id": self.query_ids,
            "hits": list_array(hits, lengths_to_offsets(is_hit.sum(axis=1))),
        }
        return pa.record_batch(columns).filter(is_hit.any(axis=1))


def merge_hits(partial_hits: DataFrame, k: int) -> DataFrame:
    """Merge partial results into one `HITS_SCHEMA` row per query with its top `k` hits.

    Aggregates in two stages so that no single group collects a list from every task.
    """
    if k < 1:
        raise ValueError("k must be positive")
    top_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    salted = partial_hits.withColumn(
        "lane", floor(spark_partition_id() / _LISTS_PER_MERGE)
    )
    return (
        salted.groupBy("query_id", "lane")
        .agg(top_hits)
        .groupBy("query_id")
        .agg(top_hits)
    )


def rank_hits(partial_hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` hits per `query_id` as rows with a 1-based `rank`, `id` and `score`."""
    ranked = merge_hits(partial_hits, k).select(
        "query_id", posexplode("hits").alias("place", "hit")
    )
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "hit.id", "0 - hit.loss AS score"
    )
