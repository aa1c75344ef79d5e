"""Bin-pack documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from gridorders.llm.arrays import (
    Batches,
    binary_array,
    lengths_to_offsets,
    parent_indices,
    rebatch,
)
from gridorders.llm.bin_plan import Pattern, plan_bins
from gridorders.llm.documents import (
    BATCH_BYTES,
    doc_id,
    map_batches,
    broadcast_vocabulary,
    sanitized_text,
)
from gridorders.llm.tokenizing import text_encoder
from gridorders.operators.ordered import SumBefore, scan_in_order
from gridorders.operators.rows import row_hash
from gridorders.storage import save_pass

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_COLUMNS = (
    "size",
    "first_rank",
    "end_rank",
    "each",
    "first_bin",
    "first_offset",
    "fixed",
)


def _encode_and_split(
    batches: Batches, vocabulary: Broadcast, capacity: int, end_id: int
) -> Batches:
    encoder = text_encoder(vocabulary.value)
    for batch in rebatch(batches, "text", BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"], end_id)
        piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
        row_idx = parent_indices(piece_offsets)
        piece_idx = np.arange(len(row_idx))
        ends = (
            offsets[row_idx + 1]
            - (piece_offsets[row_idx + 1] - 1 - piece_idx) * capacity
        )
        split_points = np.concatenate([[0], ends])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": (piece_idx - piece_offsets[row_idx]).astype(np.int32),
                "start": split_points[:-1] - offsets[row_idx],
                "length": np.diff(split_points),
                "ids": binary_array(ids, split_points),
            }
        )


def split_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32 values). Only a document's first piece can be shorter than
    `capacity`. Null or empty text produces just `end_id`. Each row is a separate document, even if
    its ID is null or duplicated. Other columns are ignored, and empty input returns no pieces.
    """
    vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer_path)
    options = {"vocabulary": vocabulary, "capacity": capacity, "end_id": end_id}
    return map_batches(
        documents.select(doc_id(), sanitized_text()),
        _encode_and_split,
        _PIECE_SCHEMA,
        **options,
    )


def _slots(
    spark: SparkSession, dominant: list[Pattern], best_fit: list[Pattern]
) -> DataFrame:
    """Build one row per run in each pattern, with the rank range of the pieces assigned to it."""
    slots, next_rank, first_bin = [], Counter(), 0
    for pattern_idx, (runs, n_bins) in enumerate(dominant + best_fit):
        offset = 0
        for size, per_bin in runs:
            rank_range = next_rank[size], next_rank[size] + n_bins * per_bin
            slots.append(
                (
                    size,
                    *rank_range,
                    per_bin,
                    first_bin,
                    offset,
                    pattern_idx < len(dominant),
                )
            )
            next_rank[size] += n_bins * per_bin
            offset += size * per_bin
        first_bin += n_bins
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), names=_SLOT_COLUMNS))


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Bin-pack rows by `length`, assigning each a `sequence_id` and a contiguous `offset` in it.

    Sets of pieces that provably belong to an optimal packing are assigned first and flagged as
    `dominant`; the rest are packed by best fit. The whole corpus is one bin-packing instance. The
    plan is computed from a length histogram, so its size is bounded by `capacity` alone, and Spark
    assigns the pieces of each length to the plan's slots by rank.

    Input columns are preserved, except any that share a name with the three output columns. Ties in
    length are broken by row hash, so the packing is independent of partitioning. A null length, or
    one outside 1 to `capacity`, raises ValueError. Duplicate rows are packed separately, and empty
    input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset", "dominant")
    saved = save_pass(
        pieces.select(
            struct("*").alias("piece"),
            col("length").alias("length"),
            row_hash(pieces).alias("tie"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    histogram = dict(saved.groupBy("length").count().take(capacity + 1))
    slots = _slots(pieces.sparkSession, *plan_bins(histogram, capacity))

    rank_input = saved.drop("piece").withColumn("one", lit(1))
    ranked = scan_in_order(rank_input, ["length"], ["tie"], rank=SumBefore("one"))
    join_condition = expr("length = size AND rank >= first_rank AND rank < end_rank")
    assignments = ranked.join(broadcast(slots), join_condition).selectExpr(
        "serial",
        "first_bin + (rank - first_rank) div `each` AS sequence_id",
        "first_offset + (rank - first_rank) % `each` * size AS offset",
        "fixed = 1 AS dominant",
    )
    return saved.join(assignments, "serial").select(
        "piece.*", "sequence_id", "offset", "dominant"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with concatenated `ids` and piece `doc_ids` and `offsets`."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
