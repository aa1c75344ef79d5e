"""Row-level validation of orders, interruptions and odometer readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit, nullif, when

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.logins import DIGITS, has_prefix
from gridorders.functions.numbers import sum_or_zero
from gridorders.functions.text import first_matching_label
from gridorders.functions.times import timestamp_literal
from gridorders.operators.joins import flag_membership
from gridorders.operators.ordered import LastBefore, scan_in_order
from gridorders.operators.rows import union_by_name, with_placeholders
from gridorders.plans.impact import (
    interruption_impact,
    interruption_time,
    selection_rules,
)
from gridorders.plans.visits import has_odometer_readings
from gridorders.sinks.reports import write_parquet
from gridorders.sources.schemas import CODE_LIST_KEYS, CREW_KEY, VERSION_KEY
from gridorders.sources.tables import Sources, Tables
from gridorders.storage import checkpoint_to_storage


def _is_invalid_login(column: str, config: ReportConfig) -> Column:
    login = col(column)
    return login.isNull() | (
        has_prefix(login, config.staff_prefixes) & ~login.rlike(DIGITS)
    )


def with_validation_errors(tables: Tables, config: ReportConfig) -> DataFrame:
    """Return orders with a `problems` column listing the failed checks, or null for valid rows."""
    orders = tables["service_orders"]
    references = {
        "unit": (tables["consumer_units"], ["unit_id"]),
        "subtype": (tables.code_list("subtype"), CODE_LIST_KEYS["subtype"]),
        "status": (tables.code_list("status"), CODE_LIST_KEYS["status"]),
        "locality": (tables["localities"], ["locality_id"]),
    }
    flagged_df = orders
    for name, (reference_df, keys) in references.items():
        flagged_df = flag_membership(flagged_df, reference_df, keys, f"known_{name}")

    failures = {
        "no_created_at": col("created_at").isNull(),
        "concluded_early": col("concluded_at") < col("created_at"),
        "bad_login": _is_invalid_login("created_by", config)
        | _is_invalid_login("status_by", config),
        "unknown_subtype": ~col("known_subtype"),
        "unknown_status": ~col("known_status"),
        "unknown_locality": ~col("known_locality"),
        "unknown_unit": col("unit_id").isNotNull() & ~col("known_unit"),
    }
    problems = concat_ws(
        ",", *(when(failed, name) for name, failed in failures.items())
    )
    return flagged_df.select(
        *orders.columns, nullif(problems, lit("")).alias("problems")
    )


def order_validation(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    output: str | None = None,
) -> DataFrame:
    """Write valid order rows to `accepted` and invalid rows, with their problems, to `quarantine`.

    Returns the validation result for every row, read back from both outputs.
    """
    tables = Tables(spark, sources)
    tables.check("service_orders", "code_lists", "localities", "consumer_units")
    output = tables.output_folder(output, "validated-orders")
    checked_df = checkpoint_to_storage(with_validation_errors(tables, config))
    valid_df = checked_df.filter("problems IS NULL").drop("problems")
    accepted_df = write_parquet(valid_df, f"{output}/accepted")
    quarantine_df = write_parquet(
        checked_df.filter("problems IS NOT NULL"), f"{output}/quarantine"
    )
    combined_df = union_by_name([accepted_df, quarantine_df])
    return combined_df.selectExpr(
        *VERSION_KEY, "problems IS NULL AS accepted", "problems"
    )


def interruption_filter_funnel(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Report the row count and impact that each selection rule filters out of the raw export.

    Each row is attributed to the first rule that it fails, so the outcomes sum to the full export
    and 'counted' reconciles with the equipment totals.
    """
    raw_df = Tables(spark, sources)["interruptions"]
    rules = {
        "unreadable_date": col("reference_at").isNotNull(),
        "too_old": col("reference_at") >= timestamp_literal(config.impact_start),
        **selection_rules(config),
    }
    failures = [
        (~predicate.eqNullSafe(True), name) for name, predicate in rules.items()
    ]
    classified_df = raw_df.withColumn("reference_at", interruption_time(raw_df)).select(
        first_matching_label(failures, "counted").alias("outcome"),
        interruption_impact().alias("impact"),
    )
    return (
        with_placeholders(classified_df, "outcome", [*rules, "counted"])
        .groupBy("outcome")
        .agg(
            count("impact").alias("row_count"),
            sum_or_zero("impact").alias("net_impact"),
        )
    )


def odometer_audit(spark: SparkSession, sources: Sources) -> DataFrame:
    """Report visits whose odometer reading decreases during the visit or since the crew's last one.

    A visit is 'reversed' if `km_end` is below `km_start`, and otherwise a 'rollback' if `km_start`
    is below the crew's previous `km_end`. Visits missing a crew, a start time or either reading are
    ignored.
    """
    dispatches = Tables(spark, sources)["dispatches"]
    non_null_df = dispatches.dropna(subset=[*CREW_KEY, "service_started_at"])
    visits = scan_in_order(
        non_null_df.filter(has_odometer_readings()).distinct(),
        CREW_KEY,
        ["service_started_at", "km_start", "km_end", *VERSION_KEY],
        previous_km_end=LastBefore("km_end"),
    )
    odometer_cols = ("km_start", "km_end", "previous_km_end")
    start, end, previous_end = map(col, odometer_cols)
    problem = when(end < start, "reversed").when(start < previous_end, "rollback")
    return visits.select(
        *CREW_KEY,
        "service_started_at",
        *VERSION_KEY,
        *odometer_cols,
        problem.alias("problem"),
    ).filter("problem IS NOT NULL")
