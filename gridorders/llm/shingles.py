"""Build each document's word n-gram (shingle) set, globally ordered by ascending frequency."""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from gridorders.llm.arrays import (
    GOLDEN_GAMMA,
    counted,
    hash_values,
    list_array,
    mix64,
    lengths_to_offsets,
)
from gridorders.llm.documents import doc_id, doc_key, text_bytes
from gridorders.llm.tallies import Grader, map_with_grades
from gridorders.llm.visits import parity_bitmap
from gridorders.llm.words import split_on_whitespace_lowercase

# Number of independent MinHash values per set, used to group similar sets.
NUM_SKETCHES = 2

_SHINGLE_SET_SCHEMA = (
    "doc_id bigint, doc_key bigint, set_key bigint, n_shingles bigint,"
    " tokens array<bigint>, sketch array<bigint>, bitmap binary"
)


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `length`-word shingles.

    A text with at least one but fewer than `length` words yields a single shingle.
    """
    words = split_on_whitespace_lowercase(texts)
    hashes = hash_values(words.distinct).take(words.codes)
    sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        shingles = word_hashes = hashes[start:stop]
        for shift in range(1, min(length, len(word_hashes))):
            shingles = shingles[:-1] * GOLDEN_GAMMA + word_hashes[shift:]
        sets.append(counted(mix64(shingles))[0])
    return sets


def _chunk_shingle_hashes(chunk: pa.Table, length: int) -> np.ndarray:
    return np.concatenate(shingle_sets(chunk["text"].combine_chunks(), length))


def _build_chunk_sets(
    chunk: pa.Table, grader: Grader, length: int, threshold: Fraction
) -> pa.Table:
    sets = shingle_sets(chunk["text"].combine_chunks(), length)
    shingles = np.concatenate(sets)
    offsets = lengths_to_offsets([len(s) for s in sets])

    is_repeated, grades = grader(shingles)
    flat_tokens = (grades.astype(np.uint64) << 56 | shingles[is_repeated] >> 8).view(
        np.int64
    )
    shared_by_doc = np.split(
        flat_tokens, np.searchsorted(np.flatnonzero(is_repeated), offsets[1:-1])
    )
    tokens = []
    sketches = np.zeros((len(sets), NUM_SKETCHES), np.uint64)
    for row, shared in enumerate(shared_by_doc):
        is_candidate = len(shared) >= max(1, threshold * len(sets[row]))
        tokens.append(np.sort(shared) if is_candidate else shared[:0])
        if is_candidate:
            sketches[row] = [
                mix64(shared.view(np.uint64) + seed).min()
                for seed in range(NUM_SKETCHES)
            ]
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "doc_key": chunk["doc_key"],
            "set_key": np.fromiter(map(xxh3_64_intdigest, sets), np.uint64).view(
                np.int64
            ),
            "n_shingles": np.diff(offsets),
            "tokens": list_array(
                np.concatenate(tokens), lengths_to_offsets([len(t) for t in tokens])
            ),
            "sketch": pa.array(list(sketches.view(np.int64))),
            "bitmap": [parity_bitmap(t) if len(t) else b"" for t in tokens],
        }
    )


def build_ordered_sets(
    documents: DataFrame, length: int, threshold: Fraction
) -> DataFrame:
    """Return one frequency-ordered shingle set per `doc_key`, with its `doc_id` and `n_shingles`.

    Identical sets have the same `set_key`. Each value in `tokens` packs a frequency grade into the
    high byte and a shingle hash into the rest, so ascending order puts the rarest first. Shingles
    unique to one document are dropped because they cannot contribute to an overlap. `tokens` is
    empty if too few shingles remain to reach `threshold`. `sketch` holds the tokens' MinHash
    values and `bitmap` their `parity_bitmap`.
    """
    return map_with_grades(
        documents.select(doc_id(), doc_key(), text_bytes()),
        partial(_chunk_shingle_hashes, length=length),
        partial(_build_chunk_sets, length=length, threshold=threshold),
        _SHINGLE_SET_SCHEMA,
    )
