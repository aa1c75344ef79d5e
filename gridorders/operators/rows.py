"""Row-level helpers for ranking, deduplication, hashing, unions and placeholder rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    xxhash64,
)

from gridorders.operators.joins import lookup, bloom_semi_join
from gridorders.storage import Saver

_MAX_HOT_KEYS = 100


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key by `order_by`, numbered from 1 in `rank_col`.

    For a `limit` up to 1,000, Spark applies it in every task before the shuffle, so a hot key
    shuffles at most `limit` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row by `order_by`."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting the `order_by` columns descending with nulls last."""
    return first_per_key(df, keys, [desc(name) for name in order_by])


def find_duplicate_rows(
    df: DataFrame, columns: Sequence[str], save: Saver = lambda counts: counts
) -> DataFrame:
    """Return all rows that have a duplicate on `columns`, ignoring rows with a null in any of them.

    Keys are counted and joined back rather than windowed. The hottest keys are broadcast, so their
    rows are never shuffled. Every other key accounts for under 1% of the rows and uses a regular
    join. A Bloom filter on the key hashes removes most unique keys first.

    Pass `save` when `df` is cached. Spark does not reuse shuffles of cached data across the
    branches of a plan, so each join would otherwise recompute the counts.
    """
    candidates = df.dropna(subset=list(columns)).withColumn("_hash", xxhash64(*columns))
    duplicate_hashes = save(candidates.groupBy("_hash").count().filter("count > 1"))
    candidates = bloom_semi_join(candidates, duplicate_hashes, ["_hash"]).drop("_hash")
    duplicate_keys = save(
        candidates.groupBy(*columns).agg(count("*").alias("_rows")).filter("_rows > 1")
    )
    hot_keys = broadcast(
        duplicate_keys.orderBy(desc("_rows"), *columns).limit(_MAX_HOT_KEYS)
    )
    # Null-safe joins push no inferred filters into the aggregation, so all three reuse its shuffle.
    join = partial(lookup, keys=columns, match_nulls=True)
    remaining_df = join(candidates, hot_keys, how="left_anti")
    return join(candidates, hot_keys, how="left_semi").union(
        join(remaining_df, duplicate_keys, how="left_semi")
    )


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Hash all columns with `seed`, casting maps and variants (unhashable in Spark) to strings."""
    hash_inputs = [lit(seed)]
    for name, dtype in df.dtypes:
        column = col(f"`{name.replace('`', '``')}`")
        hash_inputs.append(
            column.cast("string") if "map<" in dtype or "variant" in dtype else column
        )
    return xxhash64(*hash_inputs)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that a downstream filter does not re-evaluate it.

    Catalyst would inline a regular column's expression into the filter and evaluate it twice.
    It cannot push the filter through a generator, which here yields exactly one row.
    """
    return df.withColumn(name, explode_outer(array(expr)))


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_placeholders(
    df: DataFrame, column: str, values: Sequence[object]
) -> DataFrame:
    """Append one otherwise null row per value, so grouping by `column` includes every value."""
    single_row_df = df.sparkSession.range(0, 1, numPartitions=1)
    return union_by_name(
        [df, single_row_df.select(explode(lit(list(values))).alias(column))]
    )
