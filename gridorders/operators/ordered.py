"""Ranks, running sums and previous values over groups of any size.

A standard window processes each group in a single task. Here rows are range-partitioned into
slices of roughly equal size, so a large group spans many slices. Each slice is scanned
independently, then combined with the carry-over from the group's other slices.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from gridorders.functions.numbers import number_array
from gridorders.functions.times import interval_literal, time_bucket
from gridorders.operators.joins import lookup
from gridorders.operators.rows import union_by_name
from gridorders.storage import checkpoint_to_storage

_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_place"


def _preceding_rows_window(keys: Sequence[str], order_by: Column) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class Measure(ABC):
    """A cumulative aggregate over a column that can be computed per slice and then merged."""

    column: str

    @abstractmethod
    def of_slice(self) -> Column:
        """Return the partial aggregate for one slice of a group."""

    @abstractmethod
    def scan(self, value_col: str, keys: Sequence[str], order_col: str) -> Column:
        """Return the window expression, applied both to a slice's rows and to a group's slices."""

    @abstractmethod
    def combine(self, local_col: str, carry_col: str) -> Column:
        """Merge the slice-local result with the carry-over from other slices."""


class _Sum(Measure):
    def of_slice(self) -> Column:
        return F.sum(self.column)

    def combine(self, local_col: str, carry_col: str) -> Column:
        return coalesce(local_col, lit(0)) + coalesce(carry_col, lit(0))


class SumBefore(_Sum):
    """The sum of a column over the preceding rows of the group, or 0 if there are none."""

    def scan(self, value_col: str, keys: Sequence[str], order_col: str) -> Column:
        return F.sum(value_col).over(_preceding_rows_window(keys, asc(order_col)))


class SumAfter(_Sum):
    """The sum of a column over the following rows of the group, or 0 if there are none."""

    def scan(self, value_col: str, keys: Sequence[str], order_col: str) -> Column:
        return F.sum(value_col).over(_preceding_rows_window(keys, desc(order_col)))


class LastBefore(Measure):
    """The last non-null value of a column in the preceding rows of the group."""

    def of_slice(self) -> Column:
        return max_by(
            self.column, when(col(self.column).isNotNull(), col(_POSITION_COLUMN))
        )

    def scan(self, value_col: str, keys: Sequence[str], order_col: str) -> Column:
        return last(value_col, ignorenulls=True).over(
            _preceding_rows_window(keys, asc(order_col))
        )

    def combine(self, local_col: str, carry_col: str) -> Column:
        return coalesce(local_col, carry_col)


def _sort_into_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort the rows and add each row's slice id and position.

    Ties are broken by source partition id, so even heavily duplicated rows are spread across
    slices. The checkpoint fixes the slice boundaries, which Spark determines by sampling.
    """
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    position_exprs = {
        _SLICE_COLUMN: spark_partition_id(),
        _POSITION_COLUMN: monotonically_increasing_id(),
    }
    return checkpoint_to_storage(sorted_df.withColumns(position_exprs).drop("_origin"))


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: Measure,
) -> DataFrame:
    """Add one column per named measure, partitioned by `keys` and ordered by `order_by`."""
    sliced_df = _sort_into_slices(df, [*keys, *order_by])
    slice_keys = [_SLICE_COLUMN, *keys]
    partial_aggs = []
    carry_exprs = {}
    local_exprs = {}
    result_exprs = {}
    for name, measure in measures.items():
        partial_aggs.append(measure.of_slice().alias(name))
        carry_exprs[f"_carried_{name}"] = measure.scan(name, keys, _SLICE_COLUMN)
        local_exprs[name] = measure.scan(measure.column, slice_keys, _POSITION_COLUMN)
        result_exprs[name] = measure.combine(name, f"_carried_{name}")

    partials_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(*partial_aggs)
        .withColumns(carry_exprs)
        .drop(*measures)
    )
    # Safe to broadcast: only a slice's first and last groups span slices, so at most two rows each.
    carry_df = broadcast(
        partials_df.filter(" OR ".join(f"{name} IS NOT NULL" for name in carry_exprs))
    )
    joined_df = lookup(
        sliced_df.withColumns(local_exprs), carry_df, slice_keys, match_nulls=True
    )
    return joined_df.withColumns(result_exprs).drop(
        _SLICE_COLUMN, _POSITION_COLUMN, *carry_exprs
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort the DataFrame globally and prepend a 1-based row number column.

    The output partitions stay in sorted order, so it can be written without another shuffle.
    """
    sliced_df = _sort_into_slices(df, order_by)
    slice_stats = (
        sliced_df.groupBy(_SLICE_COLUMN)
        .agg(F.min(_POSITION_COLUMN), count("*"))
        .collect()
    )
    offset_by_slice, next_row_number = {}, 1
    for slice_id, first_position, row_count in sorted(slice_stats):
        offset_by_slice[slice_id] = next_row_number - first_position
        next_row_number += row_count
    offsets = [
        offset_by_slice.get(slice_id, 0)
        for slice_id in range(max(offset_by_slice, default=0) + 1)
    ]
    offset = number_array(offsets, "bigint")[col(_SLICE_COLUMN)]
    return sliced_df.select(
        (col(_POSITION_COLUMN) + offset).alias(output_col), *df.columns
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **quantiles: float
) -> DataFrame:
    """Compute the `count`, `mean`, `max` and named quantiles of each group's non-null values.

    A quantile q is the value at zero-based position q * (n - 1), interpolated linearly. Unlike
    Spark's `percentile`, this never holds all values of a group in one task's memory.
    """
    value_counts = (
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_n"))
    )
    ranked_df = scan_in_order(
        value_counts, keys, [value_col], _below=SumBefore("_n"), _above=SumAfter("_n")
    )
    count_below = col("_below")
    frequency = col("_n")
    last_position = count_below + frequency + col("_above") - 1

    def value_at(position: Column) -> Column:
        return F.max(when(count_below <= position, col(value_col)))

    def interpolate_quantile(q: float) -> Column:
        position = last_position * q
        low = value_at(floor(position))
        high = value_at(ceil(position))
        return low + (high - low) * F.max(position - floor(position))

    return ranked_df.groupBy(*keys).agg(
        F.sum(frequency).alias("count"),
        (F.sum(col(value_col) * frequency) / F.sum(frequency)).alias("mean"),
        F.max(value_col).alias("max"),
        *(interpolate_quantile(q).alias(name) for name, q in quantiles.items()),
    )


def trailing_sums(
    queries: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    length: timedelta,
    value_cols: Sequence[str],
) -> DataFrame:
    """For each distinct query row, sum `value_cols` over its key's events in a trailing window.

    The window is [t - `length`, t), where t is the query's timestamp. With time bucketed by
    `length`, it is a suffix of one bucket plus a prefix of the next. Two running sums cover these,
    which avoids both a range join and the cancellation error of subtracting cumulative sums.
    """
    boundaries = queries.withColumn("_is_end", explode(lit([False, True])))
    boundary_time = when(col("_is_end"), col(time_col)).otherwise(
        col(time_col) - interval_literal(length)
    )
    timeline = union_by_name(
        [
            boundaries.withColumn("_at", boundary_time),
            events.withColumnRenamed(time_col, "_at"),
        ]
    )
    running_sums = scan_in_order(
        timeline.withColumn("_period", time_bucket(col("_at"), length)),
        [*keys, "_period"],
        ["_at", asc_nulls_last("_is_end")],
        **{f"_before_{name}": SumBefore(name) for name in value_cols},
        **{f"_after_{name}": SumAfter(name) for name in value_cols},
    )
    sum_exprs = (
        expr(f"sum(if(_is_end, _before_{name}, _after_{name})) AS {name}")
        for name in value_cols
    )
    return (
        running_sums.filter("_is_end IS NOT NULL")
        .groupBy(*queries.columns)
        .agg(*sum_exprs)
    )
