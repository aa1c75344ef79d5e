"""Exact fixed-radius neighbour searches over 2D points.

Points and query points are rows of (`id`, `x`, `y`); points also have a `weight` and must have
distinct coordinates. Each query is joined only to the grid cells that its search radius overlaps,
and pairwise distances are computed only for cells of bounded size. An oversized cell is tested by
its bounding box and subdivided if that is inconclusive, so dense regions never produce all pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    sqrt,
    when,
)

from gridorders.operators.joins import lookup
from gridorders.operators.rows import first_per_key, union_by_name
from gridorders.storage import save_pass

MAX_CELL_POINTS = 256
CELL_COLUMNS = ("_cell_a", "_cell_b")

_PROBE_COLUMNS = ("id", "x", "y")
_MATCH_COLUMNS = ("id", "neighbour", "weight")

# Splits (query, box) pairs into those accepted as a whole and those that need refinement.
_Triage = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def merge_coincident(points: DataFrame) -> DataFrame:
    """Deduplicate points by coordinates, keeping the minimum `id` and the count as `weight`."""
    return points.groupBy("x", "y").agg(
        F.min("id").alias("id"), count("*").alias("weight")
    )


def with_cell(points: DataFrame, cell_size: float) -> DataFrame:
    """Add `CELL_COLUMNS`, identifying each point's cell in a square grid of `cell_size`."""
    return points.withColumns(
        {name: floor(col(axis) / cell_size) for name, axis in zip(CELL_COLUMNS, "xy")}
    )


def _with_overlapping_cells(
    queries: DataFrame, radius: float, cell_size: float
) -> DataFrame:
    padded_radius = radius * (1 + 1e-9)
    for name, axis in zip(CELL_COLUMNS, "xy"):
        first, last = (
            floor((col(axis) + offset) / cell_size)
            for offset in (-padded_radius, padded_radius)
        )
        queries = queries.withColumn(name, explode(sequence(first, last)))
    return queries


def _compute_bounding_boxes(cell_points: DataFrame, max_cell_points: int) -> DataFrame:
    """Compute each cell's bounding box, weight, minimum id, leftmost point and splits per axis."""
    point_count = count("*")
    splits_per_axis = least(ceil(sqrt(point_count * 4 / max_cell_points)), lit(4))
    boxes = cell_points.groupBy(*CELL_COLUMNS).agg(
        (point_count > max_cell_points).alias("_crowded"),
        splits_per_axis.alias("_cuts"),
        F.min("neighbour").alias("neighbour"),
        F.sum("weight").alias("weight"),
        F.min("_x").alias("_left"),
        F.max("_x").alias("_right"),
        F.min("_y").alias("_bottom"),
        F.max("_y").alias("_top"),
        min_by("_y", "_x").alias("_leftmost_y"),
    )
    return boxes.withColumn("_box", monotonically_increasing_id())


def _split_oversized_cells(
    cell_points: DataFrame, oversized_boxes: DataFrame
) -> DataFrame:
    """Reassign the points of each oversized cell to subcells of its bounding box."""

    def bin_index_sql(value: str, low: str, high: str) -> str:
        fraction = f"coalesce(try_divide({value} - {low}, {high} - {low}), 0)"
        return f"least(floor({fraction} * _cuts), _cuts - 1)"

    subcell = expr(
        f"{bin_index_sql('_x', '_left', '_right')} * _cuts + {bin_index_sql('_y', '_bottom', '_top')}"
    )
    joined_df = lookup(
        cell_points, oversized_boxes.drop("neighbour", "weight"), CELL_COLUMNS, "inner"
    )
    return joined_df.withColumns(
        dict(zip(CELL_COLUMNS, (col("_box"), subcell)))
    ).select(*cell_points.columns)


def _euclidean_norm(dx: str, dy: str) -> Column:
    return expr(f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))")


def _join_points_in_radius(
    frontier: DataFrame, cell_points: DataFrame, radius: float
) -> DataFrame:
    distance = _euclidean_norm("x - _x", "y - _y")
    pairs = lookup(
        frontier.select(*_PROBE_COLUMNS, *CELL_COLUMNS),
        cell_points,
        CELL_COLUMNS,
        "inner",
    )
    return pairs.filter(distance <= radius).select(
        *_MATCH_COLUMNS, distance.alias("distance")
    )


def _join_boxes_in_radius(
    frontier: DataFrame, boxes: DataFrame, radius: float
) -> DataFrame:
    """Join queries to the bounding boxes within `radius`.

    Adds the minimum distance to the box, whether the box is fully inside the radius, and the
    distance to its leftmost point.
    """
    min_distance = _euclidean_norm(
        "greatest(_left - x, x - _right, 0)", "greatest(_bottom - y, y - _top, 0)"
    )
    max_distance = _euclidean_norm(
        "greatest(x - _left, _right - x)", "greatest(y - _bottom, _top - y)"
    )
    box_metrics = {
        "_near": min_distance,
        "_wholly_inside": max_distance <= radius,
        "_to_leftmost": _euclidean_norm("x - _left", "y - _leftmost_y"),
    }
    pairs = (
        lookup(frontier, boxes, CELL_COLUMNS, "inner")
        .filter(min_distance <= radius)
        .withColumns(box_metrics)
    )
    return pairs.select(
        *_MATCH_COLUMNS,
        "x",
        "y",
        *CELL_COLUMNS,
        "_box",
        "_crowded",
        "_cuts",
        *box_metrics,
    )


def _search(
    queries: DataFrame,
    points: DataFrame,
    radius: float,
    cell_size: float,
    classify_boxes: _Triage,
    reduce_matches: Callable[[DataFrame], DataFrame],
    max_cell_points: int,
) -> DataFrame:
    """Match queries to the points and accepted boxes within `radius`, then reduce the matches."""
    frontier = _with_overlapping_cells(
        queries.select(*_PROBE_COLUMNS), radius, cell_size
    )
    cell_points = with_cell(points, cell_size).selectExpr(
        *CELL_COLUMNS, "id AS neighbour", "weight", "x AS _x", "y AS _y"
    )
    boxes = _compute_bounding_boxes(cell_points, max_cell_points).filter("_crowded")
    if boxes.isEmpty():
        return reduce_matches(_join_points_in_radius(frontier, cell_points, radius))

    boxes = save_pass(boxes)
    match_dfs = [
        _join_points_in_radius(
            frontier, lookup(cell_points, boxes, CELL_COLUMNS, "left_anti"), radius
        )
    ]
    while True:
        accepted_df, unresolved_df = classify_boxes(
            _join_boxes_in_radius(frontier, boxes, radius)
        )
        unresolved_df = save_pass(
            unresolved_df.select(
                *_PROBE_COLUMNS, *CELL_COLUMNS, "_box", "_crowded", "_cuts"
            )
        )
        match_dfs.append(
            accepted_df.selectExpr(*_MATCH_COLUMNS, "double(NULL) AS distance")
        )
        match_dfs.append(
            _join_points_in_radius(
                unresolved_df.filter("NOT _crowded"), cell_points, radius
            )
        )
        oversized_df = unresolved_df.filter("_crowded")
        if oversized_df.isEmpty():
            return reduce_matches(
                union_by_name([reduce_matches(pairs) for pairs in match_dfs])
            )
        subcell_exprs = (
            f"_box AS {CELL_COLUMNS[0]}",
            f"explode(sequence(0, _cuts * _cuts - 1)) AS {CELL_COLUMNS[1]}",
        )
        frontier = oversized_df.selectExpr(*_PROBE_COLUMNS, *subcell_exprs)
        cell_points = save_pass(
            _split_oversized_cells(cell_points, boxes.filter("_crowded"))
        )
        boxes = save_pass(_compute_bounding_boxes(cell_points, max_cell_points))


def weight_within(
    queries: DataFrame,
    points: DataFrame,
    radius: float,
    max_cell_points: int = MAX_CELL_POINTS,
) -> DataFrame:
    """Sum the `weight` within `radius` of each query `id`, omitting queries with no match."""

    def classify_boxes(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        return candidates.filter("_wholly_inside"), candidates.filter(
            "NOT _wholly_inside"
        )

    def sum_weights(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("id").agg(F.sum("weight").alias("weight"))

    return _search(
        queries,
        points,
        radius,
        2 * radius,
        classify_boxes,
        sum_weights,
        max_cell_points,
    )


def nearest_within(
    queries: DataFrame,
    points: DataFrame,
    radius: float,
    max_cell_points: int = MAX_CELL_POINTS,
) -> DataFrame:
    """Find the nearest `neighbour` and its `distance` for each query `id` with one within `radius`.

    Ties are broken by the lowest id. A query that also appears in `points` never matches itself.
    """

    def classify_boxes(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        upper_bound = when(col("_to_leftmost") > 0, col("_to_leftmost")).otherwise(
            radius
        )
        bounded_df = candidates.withColumn(
            "_bound", F.min(upper_bound).over(Window.partitionBy("id"))
        )
        return candidates.filter(lit(False)), bounded_df.filter("_near <= _bound")

    def select_nearest(pairs: DataFrame) -> DataFrame:
        non_self_pairs = pairs.filter("neighbour != id").select(
            "id", "neighbour", "distance"
        )
        return first_per_key(non_self_pairs, ["id"], ["distance", "neighbour"])

    return _search(
        queries,
        points,
        radius,
        2 * radius,
        classify_boxes,
        select_nearest,
        max_cell_points,
    )


def groups_within(
    queries: DataFrame,
    points: DataFrame,
    radius: float,
    cell_size: float,
    max_cell_points: int = MAX_CELL_POINTS,
) -> DataFrame:
    """Return the distinct (`id`, `neighbour`) pairs with a query and a point within `radius`.

    Here ids identify groups, and all points in a grid cell of `cell_size` must have the same id.
    One match is enough to link two groups, so the search between them stops at the first.
    """

    def deduplicate_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.select("id", "neighbour").distinct()

    def classify_boxes(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        matched_df = candidates.filter(col("_to_leftmost") <= radius)
        return matched_df, lookup(
            candidates, deduplicate_pairs(matched_df), ["id", "neighbour"], "left_anti"
        )

    return _search(
        queries,
        points,
        radius,
        cell_size,
        classify_boxes,
        deduplicate_pairs,
        max_cell_points,
    )
