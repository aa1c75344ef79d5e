"""Skew-tolerant lookup joins and join pre-filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

_MAX_IN_LIST_VALUES = 1000
_FILTER_WORDS = 2**20


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join `rows` to `table` on the shared `keys`, tolerating key skew in `rows`.

    Spark broadcasts `table` if it is small enough. Otherwise adaptive query execution splits the
    skewed partitions of `rows`, but only when both sides come directly from a shuffle. A table
    that was just aggregated by `keys` would keep its partitioning and prevent that optimisation.
    Joining on `greatest(key, key)`, which equals the key, forces a separate shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    lookup_df = table.selectExpr(
        *(
            f"greatest(`{key}`, `{key}`) AS `{alias}`"
            for key, alias in key_aliases.items()
        ),
        *(f"`{name}`" for name in table.columns if name not in key_aliases),
    )
    eq_op = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"`{key}` {eq_op} `{alias}`" for key, alias in key_aliases.items()
    )
    return rows.join(lookup_df, expr(condition), how).drop(*key_aliases.values())


def lookup_optional(
    rows: DataFrame, table: DataFrame, key: str, salt: str
) -> DataFrame:
    """Run a left `lookup` on a join key that is often null.

    All null keys would hash to one partition, so they are replaced with a hash of the `salt`
    column. A second join column prevents these salted keys from matching real ones.
    """
    salt_key = xxhash64(salt).try_cast(rows.schema[key].dataType)
    has_key = col(key).isNotNull()
    salted_df = rows.withColumns(
        {"_salted": coalesce(key, salt_key), "_has_key": has_key}
    )
    lookup_df = table.withColumn("_has_key", has_key).withColumnRenamed(key, "_salted")
    return lookup(salted_df, lookup_df, ["_salted", "_has_key"]).drop(
        "_salted", "_has_key"
    )


def lookup_with_default(
    rows: DataFrame, table: DataFrame, key: str, value: str, default: float, salt: str
) -> DataFrame:
    """Look up `value` in `table`, using `default` for unmatched keys and null for null keys."""
    joined_df = lookup_optional(rows, table.select(key, value), key, salt)
    return joined_df.withColumn(
        value, coalesce(value, when(col(key).isNotNull(), default))
    )


def flag_membership(
    rows: DataFrame, members: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean column `flag` indicating whether the row's key exists in `members`.

    Null keys never match, and duplicate keys in `members` do not duplicate rows.
    """
    member_keys_df = members.select(*keys).distinct().withColumn(flag, lit(True))
    return lookup(rows, member_keys_df, keys).withColumn(flag, col(flag).isNotNull())


def _bloom_join(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join `rows` to a broadcast, size-bounded Bloom filter of `keys_df` (three bits per key)."""
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 18), lit(_FILTER_WORDS))
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))
        for bit_index in (
            shiftright(key_hash, shift).bitwiseAND(63) for shift in (0, 6, 12)
        )
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_df = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return rows.join(bloom_df, might_contain, how)


def bloom_semi_join(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all `rows` whose `keys` occur in `keys_df`, plus some false positives.

    Key types must match on both sides. `rows` is not shuffled, so this cheaply removes most
    unmatched rows before an exact join. Memory is bounded: more keys only raise the false positive
    rate.
    """
    return _bloom_join(rows, keys_df, keys, "left_semi")


def bloom_anti_join(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the `rows` that `bloom_semi_join` filters out."""
    return _bloom_join(rows, keys_df, keys, "left_anti")


def build_pushdown_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a pushdown predicate on the integer column `key` covering all its values in `keys_df`.

    Uses an IN list for small inputs and a min/max range otherwise, so Parquet scans can skip data.
    """
    row_count, min_key, max_key = keys_df.agg(
        count("*"), F.min(key), F.max(key)
    ).first()
    if row_count > _MAX_IN_LIST_VALUES:
        return col(key).between(min_key, max_key) | col(key).isNull()
    values = {value for (value,) in keys_df.select(key).collect()}
    in_list = ", ".join(f"{value}L" for value in values if value is not None)
    predicate = expr(f"`{key}` IN ({in_list})") if in_list else lit(False)
    return predicate | col(key).isNull() if None in values else predicate
