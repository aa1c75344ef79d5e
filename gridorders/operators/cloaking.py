"""Spatial cloaking: generalise positions to grid squares shared by several subjects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    pmod,
    size,
    struct,
    when,
)

from gridorders.operators.joins import lookup_optional
from gridorders.operators.rows import top_per_key


def _snap_to_grid(axis: str, side: int) -> Column:
    return col(axis) - pmod(axis, lit(side))


def cloak_positions(
    df: DataFrame,
    subject_col: str,
    min_subjects: int,
    grid_sizes: Sequence[int],
    salt: str,
    x: str = "easting",
    y: str = "northing",
) -> DataFrame:
    """Snap each position to the centre of a grid square and add its side length as `square_metres`.

    `grid_sizes` are tried in order. Squares are aligned to multiples of their side length, with
    inclusive lower bounds. A square's unassigned rows are all assigned to it if they have at least
    `min_subjects` distinct non-null values of `subject_col`. All three columns are null for rows
    that remain unassigned or have no position. `df` is read twice; `salt` spreads rows without a
    position across partitions.

    Rows that share a square in every grid get the same result, and `min_subjects` of their subjects
    are enough to determine it. The work per square thus depends on the grids, not on its row count.
    """
    if min_subjects < 1 or not grid_sizes or min(grid_sizes) < 1:
        raise ValueError(
            "There must be a side, and the sides and min_subjects must be positive"
        )
    corners = {
        f"_{axis}_{side}": _snap_to_grid(axis, side)
        for side in grid_sizes
        for axis in (x, y)
    }
    cell_key = when((col(x) + col(y)).isNotNull(), concat_ws(" ", *corners))
    keyed = df.withColumns(corners).withColumn("_spot", cell_key)
    subjects = (
        keyed.filter("_spot IS NOT NULL")
        .select("_spot", *corners, subject_col)
        .distinct()
    )
    cells = top_per_key(
        subjects, ["_spot"], [asc_nulls_last(subject_col)], min_subjects, "_nth"
    )

    cells = cells.withColumn("_square", lit(None))
    for side in grid_sizes:
        min_x, min_y = (col(f"_{axis}_{side}") for axis in (x, y))
        unassigned = collect_set(when(col("_square").isNull(), col(subject_col)))
        is_k_anonymous = (
            size(unassigned.over(Window.partitionBy(min_x, min_y))) >= min_subjects
        )
        centre = (min_x + side / 2).alias(x), (min_y + side / 2).alias(y)
        square = when(is_k_anonymous, struct(lit(side).alias("square_metres"), *centre))
        cells = cells.withColumn("_square", coalesce("_square", square))

    squares = cells.filter("_nth = 1").select("_spot", "_square.*")
    return lookup_optional(keyed.drop(x, y, *corners), squares, "_spot", salt).drop(
        "_spot"
    )
