"""Audits of duplicate and unmatched keys and their effect on the extract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.numbers import sum_or_zero, to_nullable_long
from gridorders.functions.text import first_matching_label
from gridorders.operators.joins import lookup
from gridorders.operators.rows import union_by_name, with_placeholders
from gridorders.plans.extract import EXTRACT_INPUTS
from gridorders.plans.network import active_poles, current_memberships
from gridorders.plans.staff import (
    EMPLOYEE_DETAILS,
    extract_employee_number,
    build_employee_directory,
)
from gridorders.sources.schemas import CODE_LIST_KEYS, CREW_KEY, TEXT, VERSION_KEY
from gridorders.sources.tables import Sources, Tables

_KEY_SLOTS = ("number_1", "number_2", "number_3", "text")


def _keys_not_null_sql(keys: Sequence[str]) -> str:
    return " AND ".join(f"{key} IS NOT NULL" for key in keys)


def _sum_where(condition: Column, column: str) -> Column:
    return sum_or_zero(when(condition, col(column)))


def _count_rows_per_key(
    source_name: str, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count total and distinct rows per key."""
    row_counts = df.groupBy(*df.columns).count()
    per_key = row_counts.groupBy(*keys).agg(
        F.sum("count").alias("row_count"), count("*").alias("variants")
    )
    return per_key.selectExpr(
        f"'{source_name}' AS source_name",
        f"{_keys_not_null_sql(keys)} AS has_key",
        "row_count",
        "variants",
    )


def source_key_audit(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Count null, duplicate and conflicting keys per source, which risk fan-out or ambiguous joins.

    A key is repeated if it has several rows, and conflicting if those differ in a non-key column.
    Only the rows that the reports use are counted: active poles and current memberships.
    """
    keys = {
        "service_orders": ["order_no"],
        "order_notes": VERSION_KEY,
        "dispatches": VERSION_KEY,
        "poles": ["pole_id"],
        "unit_areas": ["unit_id"],
        "employees": ["employee_id"],
        "area_status": ["area_id"],
    }
    tables = Tables(spark, sources).check(*keys)
    dfs = {name: tables[name] for name in keys}
    dfs["poles"] = dfs["poles"].filter(col("pole_status") == config.active_pole_status)
    dfs["unit_areas"] = current_memberships(tables)
    for manual_source in ("employees", "area_status"):
        (key,) = keys[manual_source]
        dfs[manual_source] = dfs[manual_source].withColumn(
            key, to_nullable_long(col(key))
        )

    per_key = union_by_name(
        [_count_rows_per_key(name, dfs[name], keys[name]) for name in keys]
    )
    has_key = col("has_key")
    row_count = col("row_count")
    return (
        with_placeholders(per_key, "source_name", list(keys))
        .groupBy("source_name")
        .agg(
            sum_or_zero("row_count").alias("row_count"),
            _sum_where(~has_key, "row_count").alias("null_key_rows"),
            count_if(has_key).alias("key_count"),
            count_if(has_key & (row_count > 1)).alias("repeated_keys"),
            count_if(has_key & (col("variants") > 1)).alias("conflicting_keys"),
            F.max(when(has_key, row_count).otherwise(0)).alias("max_rows_per_key"),
        )
    )


def _normalize_join_keys(
    join_name: str, df: DataFrame, keys: Sequence[str], is_target: bool
) -> DataFrame:
    """Project join keys onto a common schema so that all joins can be audited in one shuffle."""
    dtypes = dict(df.dtypes)
    numeric_keys = [key for key in keys if dtypes[key] != TEXT] + ["0L"] * 3
    string_keys = [key for key in keys if dtypes[key] == TEXT] + ["''"]
    return df.selectExpr(
        f"'{join_name}' AS link_name",
        *(
            f"{expr} AS {alias}"
            for expr, alias in zip([*numeric_keys[:3], string_keys[0]], _KEY_SLOTS)
        ),
        f"{_keys_not_null_sql(keys)} AS has_key",
        f"{is_target} AS is_target",
    )


def unmatched_reference_audit(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Count the unmatched rows that leave columns null in each of the extract's lookup joins.

    Both sides of each join are unioned and grouped by key instead of joined. Partial aggregation
    reduces each task to one row per key, so hot keys and many-to-many matches add no extra cost.
    """
    tables = Tables(spark, sources).check(*EXTRACT_INPUTS)
    orders = tables["service_orders"]
    joins = {
        "status": (orders, tables.code_list("status"), CODE_LIST_KEYS["status"]),
        "subtype": (orders, tables.code_list("subtype"), CODE_LIST_KEYS["subtype"]),
        "conclusion": (
            orders,
            tables.code_list("conclusion"),
            CODE_LIST_KEYS["conclusion"],
        ),
        "note": (orders, tables["order_notes"], VERSION_KEY),
        "dispatch": (orders, tables["dispatches"], VERSION_KEY),
        "locality": (orders, tables["localities"], ["locality_id"]),
        "unit": (orders, tables["consumer_units"], ["unit_id"]),
        "membership": (orders, current_memberships(tables), ["unit_id"]),
        "crew": (tables["dispatches"], tables["crews"], CREW_KEY),
        "pole": (tables["consumer_units"], active_poles(tables, config), ["pole_id"]),
        "area": (
            tables["unit_areas"],
            tables.code_list("area"),
            CODE_LIST_KEYS["area"],
        ),
    }
    keys_df = union_by_name(
        [
            _normalize_join_keys(join_name, df, keys, is_target)
            for join_name, (source_df, target_df, keys) in joins.items()
            for df, is_target in ((source_df, False), (target_df, True))
        ]
    )
    per_key = keys_df.groupBy("link_name", "has_key", *_KEY_SLOTS).agg(
        count_if(~col("is_target")).alias("row_count"),
        bool_or("is_target").alias("found"),
    )
    has_key = col("has_key")
    has_match = col("found")
    return (
        with_placeholders(per_key, "link_name", list(joins))
        .groupBy("link_name")
        .agg(
            sum_or_zero("row_count").alias("row_count"),
            _sum_where(~has_key, "row_count").alias("null_key_rows"),
            _sum_where(has_key & has_match, "row_count").alias("matched_rows"),
            _sum_where(has_key & ~has_match, "row_count").alias("unmatched_rows"),
        )
    )


def login_directory_match(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Classify each login in use by whether it matches zero, one or multiple directory entries.

    Unlike in the reports, a login without an employee number matches nothing here.
    """
    tables = Tables(spark, sources)
    order_logins = tables["service_orders"].unpivot(
        [], ["created_by", "status_by"], "role", "login"
    )
    login_counts = (
        order_logins.filter("login IS NOT NULL")
        .groupBy("login")
        .agg(
            count_if(col("role") == "created_by").alias("created_rows"),
            count_if(col("role") == "status_by").alias("updated_rows"),
        )
    )
    entries = build_employee_directory(tables["employees"]).select(
        "employee_no", *EMPLOYEE_DETAILS
    )
    per_employee = (
        entries.distinct()
        .groupBy("employee_no")
        .agg(count("*").alias("entries"), F.max("employee_name").alias("employee_name"))
    )
    parsed_logins = login_counts.withColumn(
        "employee_no", extract_employee_number("login", config)
    )
    match_count = coalesce("entries", lit(0))
    outcome_rules = [
        (col("employee_no").isNull(), "no_number"),
        (match_count == 0, "unknown"),
        (match_count == 1, "matched"),
    ]
    return lookup(parsed_logins, per_employee, ["employee_no"]).select(
        "login",
        "employee_no",
        "created_rows",
        "updated_rows",
        match_count.alias("directory_entries"),
        first_matching_label(outcome_rules, "ambiguous").alias("outcome"),
        when(match_count == 1, col("employee_name")).alias("employee_name"),
    )
