"""Diff two published versions of the main report to explain sudden changes in dashboard metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    inline,
    lit,
    rpad,
    struct,
    substring,
    when,
)

from gridorders.functions.text import fingerprint
from gridorders.operators.joins import lookup, bloom_semi_join
from gridorders.operators.rows import union_by_name
from gridorders.plans.reports import MAIN_REPORT_SCHEMA
from gridorders.sources.parquet import ParquetFiles
from gridorders.sources.schemas import ID, NUMBER, TEXT, TIME, ColumnNames
from gridorders.storage import save_pass

_SIDES = ("old", "new")
_COMPARED_COLUMNS = {
    name: dtype for name, dtype in MAIN_REPORT_SCHEMA.items() if name != "order_no"
}


def _build_cell_struct(name: str, dtype: str) -> Column:
    """Build a struct of a column's name and value, using a typed field to preserve sort order."""
    value = col(name)
    if dtype == TIME:
        whole_seconds, fraction = (
            substring(value.cast(TEXT), *span) for span in [(1, 19), (21, 6)]
        )
        dtype, value = TEXT, concat(whole_seconds, lit("."), rpad(fraction, 6, "0"))
    fields = {"text": TEXT, "whole": ID, "number": NUMBER}.items()
    values = (
        (value if field_type == dtype else lit(None)).cast(field_type).alias(field)
        for field, field_type in fields
    )
    return struct(lit(name).alias("column_name"), *values)


def _side_presence_flags() -> list[Column]:
    return [bool_or(side).alias(side) for side in _SIDES]


def compare_publications(
    spark: SparkSession,
    old_path: str,
    new_path: str,
    column_mapping: ColumnNames = None,
) -> DataFrame:
    """Return the differences between the main reports stored at `old_path` and `new_path`.

    An order in only one report produces one row with `change_kind` 'added' or 'removed'. An order
    in both produces a 'changed' row for each `column_name` whose set of values differs, treating
    null as a value. Each side reports the minimum value unique to it: doubles in `old_number` or
    `new_number`, other types as strings in `old_value` or `new_value`. Pass the `column_mapping`
    used to publish the reports, if any. A missing column raises an error.
    """
    reports = (
        ParquetFiles(path, columns=column_mapping) for path in (old_path, new_path)
    )
    combined_df = union_by_name(
        [
            report.read(spark, MAIN_REPORT_SCHEMA).withColumns(
                {s: lit(s == side) for s in _SIDES}
            )
            for side, report in zip(_SIDES, reports)
        ]
    )
    # Most orders are unchanged, so filter them out by row fingerprint before comparing columns.
    fingerprints_df = combined_df.groupBy(
        "order_no", fingerprint(*_COMPARED_COLUMNS)
    ).agg(*_side_presence_flags())
    has_diff = bool_or(col("old") != col("new")).alias("differs")
    order_flags_df = fingerprints_df.groupBy("order_no").agg(
        *_side_presence_flags(), has_diff
    )
    diff_orders_df = save_pass(order_flags_df.filter("differs"))

    changed_keys_df = diff_orders_df.filter("old AND new").select("order_no")
    changed_rows_df = lookup(
        bloom_semi_join(combined_df, changed_keys_df, ["order_no"]),
        changed_keys_df,
        ["order_no"],
        "inner",
    )
    cells = inline(
        array(
            *(
                _build_cell_struct(name, dtype)
                for name, dtype in _COMPARED_COLUMNS.items()
            )
        )
    )
    unpivoted_df = changed_rows_df.select("order_no", *_SIDES, cells)
    value_flags_df = unpivoted_df.groupBy(unpivoted_df.drop(*_SIDES).columns).agg(
        *_side_presence_flags()
    )

    def min_value(side: str, field: str) -> Column:
        return F.min(when(col(side), col(field)))

    def min_value_as_text(side: str) -> Column:
        return coalesce(min_value(side, "text"), min_value(side, "whole").cast(TEXT))

    column_changes_df = (
        value_flags_df.filter("old != new")
        .groupBy("order_no", "column_name")
        .agg(
            lit("changed").alias("change_kind"),
            *(min_value_as_text(side).alias(f"{side}_value") for side in _SIDES),
            *(min_value(side, "number").alias(f"{side}_number") for side in _SIDES),
        )
    )
    change_kind_expr = "if(new, 'added', 'removed') AS change_kind"
    return union_by_name(
        [
            column_changes_df,
            diff_orders_df.filter("old != new").selectExpr(
                "order_no", change_kind_expr
            ),
        ]
    )
