"""Recovery drill for validating new storage: inject a failure between the two report writes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.numbers import sum_or_zero
from gridorders.plans.publishing import Destinations, validate_publication, publish
from gridorders.plans.reports import kept_candidates
from gridorders.sinks.reports import RefreshMarker
from gridorders.sources.tables import Sources, Tables
from gridorders.storage import work_folder

_ATTEMPT_SCHEMA = """attempt int, succeeded boolean, marker_present boolean,
    main_rows bigint, repeat_rows bigint, main_impact double, repeat_impact double"""


class _SimulatedFailure(Exception):
    """Raised to simulate a failure during publishing."""


def _inject_failure(folder: str) -> None:
    raise _SimulatedFailure(f"Stopped on purpose after writing {folder}")


def _run_publish_attempt(
    tables: Tables,
    config: ReportConfig,
    destinations: Destinations,
    candidates: DataFrame,
    after_write: Callable[[str], None] | None = None,
) -> tuple:
    """Publish once; return the outcome, marker presence and, on success, both reports' metrics."""
    marker = RefreshMarker(tables.spark, destinations.marker)
    try:
        reports = publish(
            tables, config, destinations, after_write=after_write, candidates=candidates
        )
    except _SimulatedFailure:
        return False, marker.is_present(), None, None, None, None
    metrics = [
        report.agg(count("*"), sum_or_zero("net_impact")).first()
        for report in reports.values()
    ]
    row_counts, impact_totals = zip(*metrics)
    return True, marker.is_present(), *row_counts, *impact_totals


def publish_reports_after_stop(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    output: str | None = None,
) -> DataFrame:
    """Show that a failure between the writes leaves no refresh marker and that a rerun recovers.

    Publishes three times to the test folder `output`: as of 30 days earlier, then with a failure
    injected after the main report, then normally. Returns one result row per attempt.

    The large tables are read, joined and staged in shared storage up front. Each attempt enriches
    and writes those rows from scratch, so the rerun reuses no state from the failed attempt.
    """
    tables = Tables(spark, sources)
    destinations = Destinations.below(output or work_folder(spark, "reports"))
    earlier_config = replace(config, as_of=config.as_of - timedelta(days=30))
    validate_publication(tables, destinations)
    with kept_candidates(tables, config, earlier_config.as_of) as candidates:
        results = [
            (
                1,
                *_run_publish_attempt(
                    tables,
                    earlier_config,
                    destinations,
                    candidates[earlier_config.as_of],
                ),
            ),
            (
                2,
                *_run_publish_attempt(
                    tables,
                    config,
                    destinations,
                    candidates[config.as_of],
                    after_write=_inject_failure,
                ),
            ),
            (
                3,
                *_run_publish_attempt(
                    tables, config, destinations, candidates[config.as_of]
                ),
            ),
        ]
    return spark.createDataFrame(results, _ATTEMPT_SCHEMA)
