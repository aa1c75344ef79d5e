"""Compute corpus-wide hash frequencies and return them to each chunk of the corpus.

Documents are partitioned into chunks of a few megabytes. Each chunk pre-aggregates its hash counts,
sends them to the reducers that own those hashes, and receives the global frequencies of the
repeated ones. This avoids skew: even a hash in a third of all documents costs one entry per chunk.

There are as many reducers as chunks, and each hash belongs to one reducer. An all-to-all exchange
would make the message count quadratic in corpus size, so counts are routed through a butterfly
network instead. Each hop resolves one digit of the reducer id, each node aggregates its input
before forwarding it, and responses follow the reverse path. A node has at most `fan_out` peers
per hop.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod

from gridorders.llm.arrays import (
    binary_array,
    counted,
    find,
    flatten_binary,
    run_offsets,
)
from gridorders.llm.documents import run_frugally, ship_library

# Maps hashes to a mask of those repeated in the corpus, and the grades of the repeated hashes.
type Grader = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

# A grade is a log-scale frequency bucket: round(GRADES_PER_DOUBLING * log2(count)).
GRADES_PER_DOUBLING = 3

_CHUNK_BYTES = 4 << 20
_ROW_BYTES = 64
_MAX_FAN_OUT = 512
_COUNT_SCHEMA = "receiver bigint, sender bigint, slots binary, counts binary"
_RESPONSE_SCHEMA = "sender bigint, slots binary, grades binary"


def _flatten_binary_column(
    table: pa.Table, column: str, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    return flatten_binary(table[column].combine_chunks(), dtype)


def _lookup_grades(
    responses: pa.Table, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    response_slots = _flatten_binary_column(responses, "slots", np.uint64)[0]
    sort_order = np.argsort(response_slots)
    is_repeated, indices = find(response_slots[sort_order], slots)
    return (
        is_repeated,
        _flatten_binary_column(responses, "grades", np.uint8)[0][sort_order[indices]],
    )


def _build_responses(
    requests: pa.Table,
    slots: np.ndarray,
    offsets: np.ndarray,
    is_repeated: np.ndarray,
    grades: np.ndarray,
) -> pa.Table:
    offsets = np.searchsorted(np.flatnonzero(is_repeated), offsets)
    payload = [binary_array(values, offsets) for values in (slots[is_repeated], grades)]
    responses = pa.table([requests["sender"], *payload], ["sender", "slots", "grades"])
    return responses.filter(np.diff(offsets) > 0)


class ButterflyNetwork(NamedTuple):
    """Butterfly network with `hops` levels that aggregates counts by slot.

    A slot packs a reducer id above the low 32 bits of a hash. Frequencies are overestimated for
    hashes that collide in a slot.
    """

    fan_out: int
    hops: int

    @classmethod
    def serving(cls, n_chunks: int, max_fan_out: int) -> ButterflyNetwork:
        """Return a network for at least `n_chunks` chunks, minimizing hops and then fan-out."""
        hops = next(hops for hops in count(1) if max_fan_out**hops >= n_chunks)
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**hops >= n_chunks), hops
        )

    @property
    def size(self) -> int:
        """Number of chunks, which is also the number of nodes per level."""
        return self.fan_out**self.hops

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * np.uint64(self.size) >> 32 << 32 | hashes.astype(
            np.uint32
        )

    def _send(
        self, hop: int, sender: int, slots: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        digits = (slots >> 32).astype(np.int64) // self.fan_out ** (self.hops - hop)
        offsets = run_offsets(digits)
        receivers = (
            sender * self.fan_out + digits[offsets[:-1]] % self.fan_out
        ) % self.size
        # Omit the reducer id on the last hop, where it equals the receiver id.
        outgoing_slots = slots.astype(np.uint32) if hop == self.hops else slots
        return pa.table(
            {
                "receiver": receivers,
                "sender": np.full(len(receivers), sender),
                "slots": binary_array(outgoing_slots, offsets),
                "counts": binary_array(
                    np.minimum(counts, 2**32 - 1).astype(np.uint32), offsets
                ),
            }
        )

    def _relay(self, hop: int, requests: pa.Table) -> pa.Table:
        slots, codes = np.unique(
            _flatten_binary_column(requests, "slots", np.uint64)[0], return_inverse=True
        )
        totals = np.bincount(
            codes, _flatten_binary_column(requests, "counts", np.uint32)[0]
        )
        return self._send(hop + 1, requests["receiver"][0].as_py(), slots, totals)

    @staticmethod
    def _tally(requests: pa.Table) -> pa.Table:
        low_bits, offsets = _flatten_binary_column(requests, "slots", np.uint32)
        codes = pa.array(low_bits).dictionary_encode().indices.to_numpy()
        totals = np.bincount(
            codes, _flatten_binary_column(requests, "counts", np.uint32)[0]
        ).take(codes)
        grades = np.rint(GRADES_PER_DOUBLING * np.log2(totals[totals > 1]))
        slots = np.uint64(requests["receiver"][0].as_py() << 32) | low_bits
        return _build_responses(
            requests,
            slots,
            offsets,
            totals > 1,
            np.minimum(grades, 127).astype(np.uint8),
        )

    @staticmethod
    def _relay_back(requests: pa.Table, responses: pa.Table) -> pa.Table:
        slots, offsets = _flatten_binary_column(requests, "slots", np.uint64)
        return _build_responses(
            requests, slots, offsets, *_lookup_grades(responses, slots)
        )

    def counts(self, chunk_id: int, hashes: np.ndarray) -> pa.Table:
        """Count a chunk's `hashes` and return its first-hop requests, at most `fan_out` rows."""
        return self._send(1, chunk_id, *counted(self._slots(hashes)))

    def answers(self, counts: DataFrame, hop: int = 1) -> DataFrame:
        """Route `counts` through the network and return the responses for each `sender`."""
        nodes = counts.groupBy("receiver")
        if hop == self.hops:
            return nodes.applyInArrow(
                lambda requests: run_frugally(self._tally, requests), _RESPONSE_SCHEMA
            )
        forwarded = nodes.applyInArrow(
            lambda requests: run_frugally(self._relay, hop, requests), _COUNT_SCHEMA
        )
        return nodes.cogroup(
            self.answers(forwarded, hop + 1).groupBy("sender")
        ).applyInArrow(
            lambda requests, responses: run_frugally(
                self._relay_back, requests, responses
            ),
            _RESPONSE_SCHEMA,
        )

    def grades(
        self, responses: pa.Table, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the repeated `hashes` and their grades from a chunk's `responses`."""
        return _lookup_grades(responses, self._slots(hashes))


def map_with_grades(
    texts: DataFrame,
    extract_hashes: Callable[[pa.Table], np.ndarray],
    transform: Callable[[pa.Table, Grader], pa.Table],
    schema: str,
) -> DataFrame:
    """Count hashes across all chunks of `texts`, then `transform` each chunk with its `Grader`.

    `texts` must have a `doc_key` and a binary `text` column. Rows are deduplicated by `doc_key`.
    """
    spark = texts.sparkSession
    ship_library(spark)
    aggregates = F.max(length("text") + _ROW_BYTES).alias("bytes"), F.count("*").alias(
        "rows"
    )
    stats = texts.groupBy("doc_key").agg(*aggregates).agg(F.sum("bytes"), F.max("rows"))
    total_bytes, max_rows_per_key = stats.fillna(0).first()
    if max_rows_per_key > 1:
        texts = texts.dropDuplicates(["doc_key"])
    min_chunks = max(
        ceil(total_bytes / _CHUNK_BYTES), spark.sparkContext.defaultParallelism
    )
    network = ButterflyNetwork.serving(min_chunks, _MAX_FAN_OUT)

    def count_chunk(chunk: pa.Table) -> pa.Table:
        return network.counts(
            chunk["chunk"][0].as_py(), run_frugally(extract_hashes, chunk)
        )

    def transform_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        return run_frugally(transform, chunk, partial(network.grades, responses))

    chunks = texts.withColumn("chunk", pmod("doc_key", lit(network.size))).groupBy(
        "chunk"
    )
    responses = network.answers(chunks.applyInArrow(count_chunk, _COUNT_SCHEMA))
    return chunks.cogroup(responses.groupBy("sender")).applyInArrow(
        transform_chunk, schema
    )
