"""Pseudonymised orders for external analysts: no names, free text, raw IDs or exact locations."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.times import month_start
from gridorders.functions.tokens import KeyedHash
from gridorders.operators.cloaking import cloak_positions
from gridorders.plans.areas import mark_critical_areas
from gridorders.plans.extract import build_extract
from gridorders.plans.impact import equipment_interruption_impact
from gridorders.plans.network import POSITION_COLUMNS, has_position, with_lat_lon
from gridorders.plans.notes import with_category
from gridorders.sinks.reports import write_parquet
from gridorders.sources.tables import Sources, Tables
from gridorders.storage import scratch_tables

SECRET_ENV_VAR = "GRIDORDERS_TOKEN_SECRET"
# This secret is public, so tokens generated with it provide no protection.
TRIAL_SECRET = "trial-secret"

_DISCLOSED_COLUMNS = (
    "subtype",
    "status_code",
    "category",
    "critical_area",
    "net_impact",
)


def _order_facts(tables: Tables, config: ReportConfig) -> DataFrame:
    """Return each order's disclosable columns, plus the IDs and position still to be masked."""
    return (
        build_extract(tables, config)
        .transform(equipment_interruption_impact, tables["interruptions"], config)
        .transform(mark_critical_areas, tables["area_status"], config)
        .transform(with_category, config)
        .select(
            "order_no",
            "unit_id",
            month_start("created_at").alias("created_month"),
            month_start("concluded_at").alias("concluded_month"),
            *_DISCLOSED_COLUMNS,
            *(when(has_position(), col(axis)).alias(axis) for axis in POSITION_COLUMNS),
        )
    )


def pseudonymised_report(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    output: str | None = None,
    secret: str | None = None,
    min_units: int = 5,
    cell_sizes: Sequence[int] = (1_000, 4_000, 16_000, 64_000),
) -> DataFrame:
    """Export orders for external analysts, with IDs tokenised and positions generalised to a grid.

    Tokens are keyed hashes of strings such as 'order:123' and 'unit:456'. They are stable across
    exports that use the same `secret`, which defaults to the GRIDORDERS_TOKEN_SECRET environment
    variable. Dates are truncated to the month. Each position is snapped to the centre of a grid
    cell, using the first of `cell_sizes` (in metres) at which the cell's still unassigned orders
    cover at least `min_units` consumer units; if none qualifies, the position is suppressed. Each
    file is sorted by token so that row order does not leak order numbers. The output overwrites
    the previous export and is then read back and returned.
    """
    secret = os.environ.get(SECRET_ENV_VAR) if secret is None else secret
    if not secret:
        raise ValueError(f"Give a secret, or set {SECRET_ENV_VAR}")
    keyed_hash = KeyedHash(spark, secret)
    tables = Tables(spark, sources)
    output = tables.output_folder(output, "pseudonymised-report")

    def tokenise(entity: str, id_column: str) -> Column:
        return keyed_hash.of(concat(lit(f"{entity}:"), id_column)).alias(
            f"{entity}_token"
        )

    with scratch_tables(spark) as save:
        facts = save(_order_facts(tables, config))
        cloaked = cloak_positions(
            facts, "unit_id", min_units, cell_sizes, salt="order_no"
        )
        tokenised = cloaked.select(
            tokenise("order", "order_no"), tokenise("unit", "unit_id"), "*"
        )
        repartitioned = tokenised.drop("order_no", "unit_id").repartition("order_token")
        report = with_lat_lon(repartitioned.sortWithinPartitions("order_token"), config)
        return write_parquet(report, output)


def pseudonymised_trial_report(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    output: str | None = None,
) -> DataFrame:
    """Write the pseudonymised report using a public secret, for internal testing only."""
    return pseudonymised_report(spark, sources, config, output, TRIAL_SECRET)
