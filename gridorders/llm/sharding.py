"""Stratified sharding that preserves the corpus's source distribution in every shard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, struct, xxhash64

from gridorders.operators.ordered import (
    SumAfter,
    SumBefore,
    with_global_row_number,
    scan_in_order,
)
from gridorders.operators.rows import row_hash


def interleave_into_shards(
    df: DataFrame, n_shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add zero-based `shard` and consecutive `slot` numbers by proportional stratified interleaving.

    Rows are ranked within each stratum by a seeded hash. Rank r of n maps to the fraction
    (r + phase) / n, where phase is a seeded per-stratum offset below 1. Sorting by fraction
    distributes every stratum evenly, and the result is split into `n_shards` contiguous ranges
    whose row counts differ by at most one. Any contiguous range of slots also follows the corpus's
    distribution. Both rankings are distributed across all tasks, even if the strata are skewed.

    Null is treated as its own stratum, and duplicate rows each get a slot. The result depends only
    on the rows and the seed. Existing `shard` and `slot` columns are replaced; all others are
    preserved regardless of length, and empty input produces no rows. Rows are ranked individually,
    so identical texts can land in different shards. Deduplicate first if shards must not share a
    text.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    df = df.drop("shard", "slot")
    keyed = df.select(
        struct("*").alias("row"),
        col(stratum_col).alias("stratum"),
        row_hash(df, seed).alias("draw"),
        lit(1).alias("one"),
    )
    running_counts = {"rank": SumBefore("one"), "later": SumAfter("one")}
    ranked = scan_in_order(keyed, ["stratum"], ["draw"], **running_counts)
    phase = (pmod(xxhash64(lit(seed), "stratum"), lit(1 << 20)) + 0.5) / (1 << 20)
    fraction = (col("rank") + phase) / (col("rank") + 1 + col("later"))
    fractions = ranked.select("row", "stratum", fraction.alias("fraction"))
    numbered = with_global_row_number(fractions, ["fraction", "stratum"], "number")

    n_rows = max(1, numbered.count())
    sharded = numbered.withColumn(
        "shard", expr(f"(number - 1) * {n_shards} div {n_rows}")
    )
    slot = expr(f"number - 1 - (shard * {n_rows} + {n_shards - 1}) div {n_shards}")
    return sharded.select(
        "row.*", col("shard").cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the output of `interleave_into_shards` to a new `folder`, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
