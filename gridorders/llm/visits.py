"""Select the prefix trees that each set must probe, before shuffling any of its tokens to them.

The first common token of two similar sets lies in a short prefix of both. Each token therefore has
a posting list of the sets whose prefix contains it, with their size, suffix length and a short
bitmap. Two overlap bounds prune most pairs, and a set probes only the remaining candidates' trees:

- Positional filter: the overlap is at most the shorter suffix, starting at the first common token.
- Bitmap filter: each bit holds the parity of the tokens mapped to it, so the Hamming distance is a
  lower bound on the number of differing tokens. See Sandes, Teodoro and Melo, "Bitmap filter"
  (Inf. Syst. 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from gridorders.llm.arrays import (
    Batches,
    flatten_binary,
    flatten_list,
    concat_ranges,
    rebatch,
)
from gridorders.llm.documents import map_batches
from gridorders.operators.joins import lookup
from gridorders.storage import Saver

_MAX_BITMAP_BITS = 4096
_TILE_SIDE = 2048
_ROWS_PER_BATCH = 128
_ENTRIES_PER_BATCH = 1 << 15


class _PostingEntries(NamedTuple):
    """Posting list entries in columnar form, each describing one set for one token."""

    set_key: np.ndarray
    group: np.ndarray
    tree: np.ndarray
    n_shingles: np.ndarray
    n_tokens: np.ndarray
    remaining: np.ndarray
    in_majority: np.ndarray
    visiting: np.ndarray


def parity_bitmap(tokens: np.ndarray) -> bytes:
    """Build a parity bitmap with at least one bit per token, up to `_MAX_BITMAP_BITS`.

    The width is a power of two and at least 64 bits.
    """
    num_bits = min(_MAX_BITMAP_BITS, max(64, 1 << len(tokens).bit_length()))
    return np.packbits(np.bincount(tokens % num_bits, minlength=num_bits) % 2).tobytes()


def _prefix_length(threshold: Fraction) -> Column:
    """Return the length of the prefix that must share a token with any similar set."""
    numer, denom = threshold.as_integer_ratio()
    return expr(
        f"int(size(tokens) - (n_shingles * {numer} + {denom - 1}) div {denom} + 1)"
    )


def _find_candidate_tokens(postings: DataFrame) -> DataFrame:
    """Find tokens that can be the first common token of sets from different groups.

    Each is returned with its posting list statistics. Among tokens whose lists contain exactly the
    same sets, only the earliest qualifies.
    """
    by_group = postings.groupBy("token", "group").agg(
        count("*").alias("sets"),
        F.min("n_shingles").alias("smallest"),
        bit_xor("set_key").alias("members"),
    )
    by_token = by_group.groupBy("token").agg(
        F.sum("sets").alias("sets"),
        (F.sum("sets") - F.max("sets")).alias("outsiders"),
        F.max(struct("sets", "group"))["group"].alias("majority"),
        F.min("smallest").alias("smallest"),
        bit_xor("members").alias("members"),
    )
    earliest = F.min(
        struct("token", "sets", "outsiders", "majority", "smallest")
    ).alias("list")
    return (
        by_token.filter("outsiders > 0")
        .groupBy("members")
        .agg(earliest)
        .select("list.*")
    )


def _split_into_tiles(entries: DataFrame) -> DataFrame:
    """Split each list into bounded tiles that pair sets outside its largest group with all sets.

    Sets in the largest group are never compared with each other, so a huge cluster of
    near-duplicates takes linear time.
    """

    def num_buckets(size_col: str) -> Column:
        return ceil(col(size_col) / _TILE_SIDE)

    def hash_bucket(size_col: str) -> Column:
        return pmod(xxhash64("set_key", "token"), num_buckets(size_col))

    def explode_buckets(size_col: str) -> Column:
        return explode(sequence(lit(0), num_buckets(size_col) - 1))

    probes = entries.filter("NOT in_majority").select(
        "*",
        hash_bucket("outsiders").alias("row"),
        explode_buckets("sets").alias("column"),
        expr("true visiting"),
    )
    targets = entries.select(
        "*", explode_buckets("outsiders"), hash_bucket("sets"), lit(False)
    )
    tiles = probes.union(targets).groupBy("token", "row", "column")
    return tiles.agg(
        collect_list(struct("bitmap", *_PostingEntries._fields)).alias("entries")
    )


def _iter_candidate_pairs(
    sets: _PostingEntries, bitmaps: pa.Array, tile: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (probe, target) rows of `tile` that pass the bitmap and positional filters."""
    # overlap / (a + b - overlap) >= t is equivalent to overlap >= (a + b) * t / (1 + t).
    numer = threshold.numerator
    denom = threshold.numerator + threshold.denominator
    data, offsets = flatten_binary(bitmaps[tile[0] : tile[-1] + 1], np.uint64)
    widths = np.diff(offsets)
    is_probe = sets.visiting[tile]

    def fold_bitmaps(rows: np.ndarray, width: int) -> np.ndarray:
        words = data[concat_ranges(offsets[rows], widths[rows])].reshape(
            len(rows), -1, width
        )
        return np.bitwise_xor.reduce(words, axis=1).T

    by_width = [
        [
            np.flatnonzero(side & (widths == width))
            for width in set(widths[side].tolist())
        ]
        for side in (is_probe, ~is_probe)
    ]
    # Each set's contribution, rounded up, to the maximum Hamming distance allowed for a pair.
    budget = (sets.n_tokens[tile] - 2 * numer * sets.n_shingles[tile] // denom).astype(
        np.int32
    )
    for all_probes, targets in product(*by_width):
        width = min(widths[all_probes[0]], widths[targets[0]])
        target_words = fold_bitmaps(targets, width)
        for start in range(0, len(all_probes), _ROWS_PER_BATCH):
            probes = all_probes[start : start + _ROWS_PER_BATCH]
            slack = budget[probes, None] + budget[targets]
            for probe_word, target_word in zip(
                fold_bitmaps(probes, width), target_words
            ):
                slack -= np.bitwise_count(probe_word[:, None] ^ target_word)
            rows, columns = np.nonzero(slack >= 0)
            probe = tile[probes[rows]]
            target = tile[targets[columns]]
            max_overlap = np.minimum(sets.remaining[probe], sets.remaining[target])
            can_match = (
                max_overlap * denom
                >= (sets.n_shingles[probe] + sets.n_shingles[target]) * numer
            )
            # Pairs with both sets outside the largest group appear twice; keep one direction.
            keep = can_match & (
                sets.in_majority[target] | (sets.group[probe] < sets.group[target])
            )
            yield probe[keep], target[keep]


def _emit_candidate_pairs(batches: Batches, threshold: Fraction) -> Batches:
    for batch in rebatch(batches, "entries", _ENTRIES_PER_BATCH):
        entries, offsets = flatten_list(batch["entries"])
        bitmaps, *columns = entries.flatten()
        sets = _PostingEntries(
            *(column.to_numpy(zero_copy_only=False) for column in columns)
        )
        trees, tree_codes = np.unique(sets.tree, return_inverse=True)
        packed_pairs = [
            np.unique(probes << 32 | tree_codes[targets])
            for start, stop in pairwise(offsets.tolist())
            for probes, targets in _iter_candidate_pairs(
                sets, bitmaps, np.arange(start, stop), threshold
            )
        ]
        if packed_pairs:
            probes, target_codes = np.divmod(np.concatenate(packed_pairs), 1 << 32)
            yield pa.record_batch(
                {"set_key": sets.set_key[probes], "tree": trees[target_codes]}
            )


def needed_visits(
    sets: DataFrame, assignments: DataFrame, threshold: Fraction, save: Saver
) -> DataFrame:
    """Return the (`set_key`, `tree`) probes needed to find all similar sets across groups.

    `sets` comes from `build_ordered_sets`; `assignments` maps each set to its `group` and `tree`.
    """
    prefix = F.slice("tokens", 1, _prefix_length(threshold)).alias("prefix")
    prefixes = sets.select(
        "set_key", "n_shingles", size("tokens").alias("n_tokens"), prefix
    )
    prefixes = save(
        prefixes.join(assignments.select("set_key", "group", "tree"), "set_key")
    )
    postings = prefixes.selectExpr("*", "posexplode(prefix) AS (place, token)").drop(
        "prefix"
    )
    entries = lookup(
        postings, save(_find_candidate_tokens(postings)), ["token"], "inner"
    ).withColumns(
        {
            "remaining": expr("n_tokens - place"),
            "in_majority": expr("`group` = majority"),
        }
    )
    numer, denom = (threshold / (1 + threshold)).as_integer_ratio()
    candidates = entries.filter(
        f"remaining * {denom}L >= (n_shingles + smallest) * {numer}"
    )
    tiles = _split_into_tiles(
        save(candidates.join(sets.select("set_key", "bitmap"), "set_key"))
    )
    pairs = map_batches(
        tiles, _emit_candidate_pairs, "set_key bigint, tree bigint", threshold=threshold
    )
    return pairs.distinct()
