"""Jaccard similarity self-join: bucketed candidate generation, then exact verification.

Small sets are bucketed by pairs of their rarest tokens, with no false negatives. This extends the
prefix filter of Chaudhuri, Ganti and Kaushik (ICDE 2006). Large sets and those without rare tokens
use MinHash LSH, following Broder, "On the resemblance and containment of documents" (1997).
Oversized LSH buckets are split by the prefix filter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from gridorders.operators.joins import lookup
from gridorders.operators.rows import with_column_evaluated_once
from gridorders.storage import Saver, save_pass, scratch_tables

_MAX_BUCKET_SETS = 64
# Up to this size, a set has fewer rare-token pairs than it would have LSH bands.
_SMALL_SET_SIZE = 40
_MAX_BUCKET_REPRESENTATIVES = 256
_MAX_RANKED_TOKENS = 2**20


def band_layout(num_sets: int, threshold: float, miss_rate: float) -> tuple[int, int]:
    """Return the number of LSH bands and hashes per band.

    A pair at `threshold` is missed with probability at most `miss_rate`. Larger inputs get more
    hashes per band, so random collisions grow only slightly faster than the number of sets.
    """
    if threshold == 1:
        return 1, 64
    band_collision_prob = max(0.04, min(0.5, 4 * max(num_sets, 1) ** -0.36))
    band_size = math.ceil(math.log(band_collision_prob) / math.log(threshold))
    return (
        math.ceil(math.log(miss_rate) / math.log1p(-(threshold**band_size))),
        band_size,
    )


def _assign_lsh_buckets(sets: DataFrame, num_bands: int, band_size: int) -> DataFrame:
    """Return an (`id`, `bucket`) row per set and band, hashing that band's MinHash values."""
    multipliers = (
        np.random.default_rng(1).integers(
            2**64, size=(num_bands, band_size), dtype="u8"
        )
        | 1
    )

    def compute_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch["hashes"].flatten().to_numpy().view(np.uint64)
            sizes = batch["hashes"].value_lengths().to_numpy()
            offsets = np.cumsum(sizes) - sizes
            for band in multipliers:
                bucket = sum(
                    np.minimum.reduceat(tokens * multiplier, offsets)
                    for multiplier in band
                )
                yield pa.record_batch(
                    {"id": batch["id"], "bucket": bucket.view(np.int64)}
                )

    hashed_df = sets.select(
        "id", transform("tokens", lambda t: xxhash64(t)).alias("hashes")
    )
    return hashed_df.mapInArrow(compute_buckets, "id bigint, bucket bigint")


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Drop buckets with a single entry and add the bucket size as `count`."""
    bucket_sizes = entries.groupBy("bucket").count().filter("count > 1")
    return lookup(entries, bucket_sizes, ["bucket"], "inner")


def _split_by_rarest_tokens(
    entries: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Assign each entry to one sub-bucket per prefix token, ranking by rarity within its bucket.

    Two similar sets share a prefix token. The smaller set has it in an even shorter indexing
    prefix, and only those entries, flagged `lead`, initiate comparisons.
    """
    postings = lookup(entries, sets, ["id"], "inner").selectExpr(
        "id", "bucket", "size(tokens) AS size", "explode(tokens) AS token"
    )
    counted_df = lookup(
        postings, postings.groupBy("bucket", "token").count(), ["bucket", "token"]
    )
    frequency_window = Window.partitionBy("bucket", "id").orderBy(
        desc("count"), "token"
    )
    remaining_fraction = row_number().over(frequency_window) / col("size") + 1e-9
    prefixes = counted_df.withColumn("left", remaining_fraction).filter(
        f"left >= {threshold}D AND count > 1"
    )
    in_index_prefix = col("left") >= 2 * threshold / (1 + threshold)
    return prefixes.select(
        "id", xxhash64("bucket", "token").alias("bucket"), in_index_prefix.alias("lead")
    )


def bucket_pairs(
    sets: DataFrame, threshold: float, miss_rate: float, save: Saver
) -> DataFrame:
    """Return one candidate pair (`id_a` < `id_b`) per bucket collision between two `sets`."""
    lsh_entries = save(
        _assign_lsh_buckets(sets, *band_layout(sets.count(), threshold, miss_rate))
    )
    entries = save(_drop_singleton_buckets(lsh_entries))
    is_oversized = col("count") > _MAX_BUCKET_SETS
    final_entries = entries.filter(~is_oversized).withColumn("lead", lit(True))
    if not entries.filter(is_oversized).isEmpty():
        split_entries = save(
            _split_by_rarest_tokens(entries.filter(is_oversized), sets, threshold)
        )
        final_entries = save(
            final_entries.unionByName(_drop_singleton_buckets(split_entries))
        )

    # Salt buckets that are still oversized to spread them across several tasks.
    num_salts = ceil(col("count") / _MAX_BUCKET_SETS)
    salted_df = final_entries.filter("lead").withColumn("part", pmod("id", num_salts))
    replicated_df = final_entries.withColumn(
        "part", explode(sequence(lit(0), num_salts - 1))
    )
    collisions = salted_df.alias("a").join(replicated_df.alias("b"), ["bucket", "part"])
    return collisions.filter("a.id < b.id OR NOT b.lead").selectExpr(
        "least(a.id, b.id) AS id_a", "greatest(a.id, b.id) AS id_b"
    )


def _frequent_tokens(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent tokens (under `_MAX_RANKED_TOKENS`) and counts, sorted by token."""
    total_tokens = sets.agg(F.sum(F.size("tokens"))).first()[0] or 0
    counts = sets.select(explode("tokens").alias("token")).groupBy("token").count()
    frequent_tokens = counts.filter(
        col("count") > max(1, total_tokens // _MAX_RANKED_TOKENS)
    ).toArrow()
    return tuple(
        column.to_numpy() for column in frequent_tokens.sort_by("token").columns
    )


def _bucket_by_rare_token_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's `id` and `size` with one `bucket` per pair of its rarest (prefix) tokens.

    The two rarest tokens that similar sets share are in both prefixes. The smaller set has them in
    an even shorter indexing prefix, and only those entries are flagged `lead`. Each token sets one
    bit of the 64-bit signature `bits`, so the Hamming distance between two signatures is a lower
    bound on the number of differing tokens.
    """
    hashed_df = sets.select(
        "id", transform("tokens", lambda t: xxhash64(t)).alias("tokens")
    )
    broadcast_counts = sets.sparkSession.sparkContext.broadcast(
        _frequent_tokens(hashed_df)
    )
    overlap_ratios = threshold, 2 * threshold / (1 + threshold)

    def sort_by_frequency(tokens: np.ndarray) -> np.ndarray:
        frequent_tokens, counts = broadcast_counts.value
        if not len(frequent_tokens):
            return np.sort(tokens)
        indices = np.searchsorted(frequent_tokens, tokens).clip(
            max=len(frequent_tokens) - 1
        )
        frequencies = np.where(frequent_tokens[indices] == tokens, counts[indices], 0)
        return np.take_along_axis(tokens, np.lexsort((tokens, frequencies)), axis=1)

    def compute_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            flat_tokens = batch["tokens"].flatten().to_numpy()
            sizes = batch["tokens"].value_lengths().to_numpy()
            offsets = np.cumsum(sizes) - sizes
            for size in np.unique(sizes).tolist():
                tokens = sort_by_frequency(
                    flat_tokens[offsets[sizes == size, None] + np.arange(size)]
                )
                prefix_len, index_prefix_len = (
                    size - math.ceil(ratio * size - 1e-9) + 2
                    for ratio in overlap_ratios
                )
                first, second = np.triu_indices(min(prefix_len, size), 1)
                yield pa.record_batch(
                    {
                        "id": ids[sizes == size].repeat(len(first)),
                        "size": np.full(len(tokens) * len(first), size),
                        "bits": np.bitwise_or.reduce(1 << (tokens & 63), axis=1).repeat(
                            len(first)
                        ),
                        "lead": np.tile(second < index_prefix_len, len(tokens)),
                        "bucket": (tokens[:, first] + tokens[:, second]).ravel(),
                    }
                )

    return hashed_df.mapInArrow(
        compute_buckets, "id long, size long, bits long, lead boolean, bucket long"
    )


def _candidate_pairs(
    sets: DataFrame, threshold: float, miss_rate: float, save: Saver
) -> DataFrame:
    """Generate candidate pairs (`id_a` < `id_b`), possibly with duplicates.

    Each entry is compared with at most `_MAX_BUCKET_REPRESENTATIVES` `lead` entries. All sets in a
    bucket over that limit fall back to LSH, as do large sets and those large enough to match one.
    """
    size = F.size("tokens")
    entries = _bucket_by_rare_token_pairs(
        sets.filter(size.between(2, _SMALL_SET_SIZE)), threshold
    )
    representatives = entries.filter("lead")
    counts = representatives.groupBy("bucket").count()
    oversized_buckets = save(
        counts.filter(col("count") > _MAX_BUCKET_REPRESENTATIVES).select("bucket")
    )

    index_entries = lookup(representatives, oversized_buckets, ["bucket"], "left_anti")
    collisions = (
        index_entries.alias("a")
        .join(entries.alias("b"), "bucket")
        .filter(f"""(a.size < b.size OR a.size = b.size AND a.id < b.id)
        AND greatest(b.size - a.size, bit_count(a.bits ^ b.bits))
            <= (a.size + b.size) * {(1 - threshold) / (1 + threshold)}D + 1e-9""")
    )
    pairs = collisions.selectExpr(
        "least(a.id, b.id) AS id_a", "greatest(a.id, b.id) AS id_b"
    )

    overflow_ids = (
        lookup(entries, oversized_buckets, ["bucket"], "left_semi")
        .select("id")
        .distinct()
    )
    is_large = size > threshold * _SMALL_SET_SIZE
    lsh_sets = save(
        sets.filter(is_large).union(
            lookup(sets.filter(~is_large), overflow_ids, ["id"], "inner")
        )
    )
    return (
        pairs
        if lsh_sets.isEmpty()
        else pairs.union(bucket_pairs(lsh_sets, threshold, miss_rate, save))
    )


def similar_items(
    items: DataFrame, threshold: float, miss_rate: float = 0.002
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` with a Jaccard `similarity` of at least `threshold`.

    `items` has one row per `item`, with its `tokens` as an array of 64-bit integers. The false
    negative rate is at most `miss_rate` at the threshold, far lower for more similar pairs, and
    zero for identical sets. Reported similarities are exact. Items without tokens match nothing.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0.5 and at most 1, not {threshold}"
        )
    normalised_df = items.select(
        "item", sort_array(array_distinct("tokens")).alias("tokens")
    )
    item_sets = save_pass(normalised_df.withColumn("id", xxhash64("tokens"))).filter(
        "size(tokens) > 0"
    )
    with scratch_tables(items.sparkSession) as save:
        sets = save(item_sets.select("id", "tokens").distinct())
        candidates = save_pass(
            _candidate_pairs(sets, threshold, miss_rate, save).distinct()
        )

    duplicate_sets = item_sets.groupBy("id").count().filter("count > 1")
    pairs = candidates.unionByName(
        duplicate_sets.selectExpr("id AS id_a", "id AS id_b")
    )
    for side in "ab":
        side_df = item_sets.toDF(*(f"{name}_{side}" for name in item_sets.columns))
        pairs = lookup(pairs, side_df, [f"id_{side}"], "inner")

    overlap = F.size(array_intersect("tokens_a", "tokens_b"))
    scored_df = with_column_evaluated_once(
        pairs.filter("id_a != id_b OR item_a < item_b"), "overlap", overlap
    )
    return scored_df.selectExpr(
        "least(item_a, item_b) AS item_a",
        "greatest(item_a, item_b) AS item_b",
        "overlap / (size(tokens_a) + size(tokens_b) - overlap) AS similarity",
    ).filter(col("similarity") >= threshold)
