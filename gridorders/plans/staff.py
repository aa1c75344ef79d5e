"""Enrich order creator and updater logins with details from the employee directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, lit, when

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.logins import extract_employee_id, label_suffix
from gridorders.functions.numbers import to_nullable_long
from gridorders.operators.joins import lookup
from gridorders.sources.schemas import VERSION_KEY
from gridorders.sources.tables import Sources, Tables

EMPLOYEE_DETAILS = ("employee_name", "org_unit", "employment_status")

# Directory columns appended to each role's login in the reports.
CREATOR_DETAILS = EMPLOYEE_DETAILS
UPDATER_DETAILS = ("employee_name", "org_unit")


def build_employee_directory(employees: DataFrame) -> DataFrame:
    """Select employee details and parse the raw string ID into `employee_no` (null if invalid)."""
    employee_no = to_nullable_long(col("employee_id")).alias("employee_no")
    return employees.select("employee_id", employee_no, *EMPLOYEE_DETAILS)


def extract_employee_number(login_col: str, config: ReportConfig) -> Column:
    """Extract the employee number from `login_col`, or null for non-staff logins."""
    return extract_employee_id(col(login_col), config.staff_prefixes)


def enrich_login(
    rows: DataFrame,
    directory_df: DataFrame,
    config: ReportConfig,
    login_col: str,
    detail_cols: Sequence[str],
    *extra_cols: Column,
    distinct: bool = False,
) -> DataFrame:
    """Append the `detail_cols` values to `login_col`, with one row per matching directory entry.

    `extra_cols` are expressions over the directory, added as output columns. With `distinct`,
    entries that would produce the same row are deduplicated before the join, which avoids
    deduplicating the wide rows afterwards. A null login stays null regardless of the suffix, so
    each entry also has a variant without a suffix for null logins to match.
    """
    if not config.match_missing_numbers:
        directory_df = directory_df.filter("employee_no IS NOT NULL")
    variants_df = directory_df.withColumn("_has_login", explode(lit([True, False])))
    suffix = when(col("_has_login"), label_suffix(col("employee_name"), detail_cols))
    match_flag = lit(True).alias("_found")
    lookup_df = variants_df.select(
        "employee_no", "_has_login", match_flag, suffix.alias("_suffix"), *extra_cols
    )

    join_keys = {
        "employee_no": extract_employee_number(login_col, config),
        "_has_login": col(login_col).isNotNull(),
    }
    joined_df = lookup(
        rows.withColumns(join_keys),
        lookup_df.distinct() if distinct else lookup_df,
        list(join_keys),
        match_nulls=True,
    )
    enriched_login = when(col("_found"), concat(login_col, "_suffix")).otherwise(
        col(login_col)
    )
    return joined_df.withColumn(login_col, enriched_login).drop(
        *join_keys, "_found", "_suffix"
    )


def enrich_user_names(
    rows: DataFrame, employees: DataFrame, config: ReportConfig, distinct: bool = False
) -> DataFrame:
    """Enrich `created_by` and `status_by`, and add the updater's `status_by_employment`.

    The creator becomes 'login - name - unit - status' and the updater 'login - name - unit'.
    """
    directory_df = build_employee_directory(employees)
    employment_status = col("employment_status").alias("status_by_employment")
    with_creator_df = enrich_login(
        rows, directory_df, config, "created_by", CREATOR_DETAILS, distinct=distinct
    )
    return enrich_login(
        with_creator_df,
        directory_df,
        config,
        "status_by",
        UPDATER_DETAILS,
        employment_status,
        distinct=distinct,
    )


def employee_directory_load(spark: SparkSession, sources: Sources) -> DataFrame:
    """Load the employee directory and parse its string IDs into employee numbers."""
    return build_employee_directory(Tables(spark, sources)["employees"])


def order_user_names(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Return each order row's creator and updater logins, enriched with employee details."""
    tables = Tables(spark, sources)
    logins_df = tables["service_orders"].select(*VERSION_KEY, "created_by", "status_by")
    return enrich_user_names(logins_df, tables["employees"], config)
