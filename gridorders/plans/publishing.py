"""Scheduled job: read all sources, publish both reports and signal the dashboard to refresh."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.numbers import sum_or_zero
from gridorders.operators.rows import union_by_name
from gridorders.plans.reports import (
    kept_enriched_orders,
    main_report,
    repeats_report,
    report_inputs,
)
from gridorders.sinks.reports import (
    RefreshMarker,
    logged_stage,
    publish_with_marker,
    require_disjoint_paths,
)
from gridorders.sources.tables import Sources, Tables
from gridorders.storage import scratch_tables, work_folder


@dataclass(frozen=True)
class Destinations:
    """Output paths for the two reports and the refresh marker."""

    main: str
    repeats: str
    marker: str

    @classmethod
    def below(cls, base_dir: str) -> Destinations:
        return cls(
            f"{base_dir}/service_orders",
            f"{base_dir}/repeated_descriptions",
            f"{base_dir}/refresh",
        )


def validate_publication(tables: Tables, destinations: Destinations) -> None:
    """Fail fast on invalid sources or overlapping destinations, without reading any rows."""
    require_disjoint_paths(tables.spark, destinations.main, destinations.repeats)
    tables.require_outside(destinations.main, destinations.repeats, destinations.marker)
    tables.check(*report_inputs(tables))


def publish(
    tables: Tables,
    config: ReportConfig,
    destinations: Destinations,
    column_mapping: Mapping[str, str] | None = None,
    after_write: Callable[[str], None] | None = None,
    candidates: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Publish the 'main' and 'repeats' reports, then the marker; return the reports as read back.

    The enriched rows are materialised once, before any output is modified. Both reports therefore
    reflect the same state of a live database, and a source failure leaves the previous output
    intact. `column_mapping` renames the columns in the written files. To publish the same sources
    several times, pass `candidates` from `kept_candidates` to avoid rereading the large tables.
    """
    column_mapping = dict(column_mapping or {})
    with logged_stage("publish the reports"), ExitStack() as stack:
        with logged_stage("check the sources"):
            validate_publication(tables, destinations)
        with logged_stage("extract and enrich the orders"):
            enriched = stack.enter_context(
                kept_enriched_orders(tables, config, candidates)
            )
        with logged_stage("count the descriptions"):
            repeats = repeats_report(
                enriched, stack.enter_context(scratch_tables(tables.spark))
            )
        outputs = {
            destinations.main: main_report(enriched, config).withColumnsRenamed(
                column_mapping
            ),
            destinations.repeats: repeats.withColumnsRenamed(column_mapping),
        }
        written = publish_with_marker(
            tables.spark, outputs, destinations.marker, after_write
        )
    inverse_mapping = {alias: name for name, alias in column_mapping.items()}
    return {
        "main": written[destinations.main].withColumnsRenamed(inverse_mapping),
        "repeats": written[destinations.repeats].withColumnsRenamed(inverse_mapping),
    }


def control_totals(
    report_name: str, report: DataFrame, config: ReportConfig
) -> DataFrame:
    """Return one row of control totals for reconciling a published report."""
    return report.agg(
        lit(report_name).alias("report"),
        count("*").alias("row_count"),
        count_distinct("order_no").alias("order_count"),
        count_distinct("description").alias("description_count"),
        count_if(col("critical_area") == config.critical_flag).alias("critical_rows"),
        sum_or_zero("net_impact").alias("impact_sum"),
        lit(len(report.columns)).alias("column_count"),
    )


def publish_reports(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    output: Destinations | str | None = None,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish both reports and the refresh marker; return control totals of the written files."""
    if not isinstance(output, Destinations):
        output = Destinations.below(output or work_folder(spark, "reports"))
    reports = publish(Tables(spark, sources), config, output, column_mapping)
    totals = union_by_name(
        [control_totals(name, report, config) for name, report in reports.items()]
    )
    marker = RefreshMarker(spark, output.marker)
    return totals.withColumn("marker_present", lit(marker.is_present()))
