"""Build the main report and the repeated-descriptions report."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.operators.joins import bloom_semi_join
from gridorders.operators.rows import find_duplicate_rows, union_by_name
from gridorders.plans.areas import mark_critical_areas
from gridorders.plans.extract import (
    NOTE_COLUMNS,
    build_extract,
    extract_inputs,
    labelled,
    deduplicate_orders,
    unlabelled_versions,
    version_notes,
)
from gridorders.plans.impact import (
    equipment_interruption_impact,
    filter_recent_export,
    recent_impact_by_code,
    with_net_impact,
)
from gridorders.plans.network import POSITION_COLUMNS, with_lat_lon
from gridorders.plans.notes import with_category, with_equipment_code
from gridorders.plans.orders import filter_monitored_orders
from gridorders.plans.staff import enrich_user_names
from gridorders.sinks.reports import write_parquet
from gridorders.sources.schemas import (
    EXTRACT_SCHEMA,
    JOINED_ORDERS,
    NUMBER,
    TEXT,
    VERSION_KEY,
)
from gridorders.sources.tables import Sources, Tables
from gridorders.storage import Saver, scratch_tables

# Skew threshold: if an order has more versions, pre-aggregate before they shuffle to a single task.
_VERSIONS_IN_TASK = 10_000
# Includes `service_orders` so that an order inserted mid-run is reported in full or not at all.
_TABLES_BY_JOIN_KEY = {
    "order_no": ("service_orders", "order_notes", "dispatches"),
    "unit_id": ("service_orders", "consumer_units", "unit_areas"),
}
_LOOKUP_TABLES = ("localities", "code_lists", "employees", "area_status")

ENRICHED_COLUMNS = (
    *(name for name in EXTRACT_SCHEMA if name != "area_name"),
    "equipment_code",
    "status_by_employment",
    "critical_area",
    "area_label",
    "category",
    "net_impact",
)

MAIN_REPORT_SCHEMA = {
    **{
        name: EXTRACT_SCHEMA.get(name, TEXT)
        for name in ENRICHED_COLUMNS
        if name not in POSITION_COLUMNS
    },
    **dict.fromkeys(["net_impact", "latitude", "longitude"], NUMBER),
}


def report_inputs(tables: Tables) -> tuple[str, ...]:
    """Return the names of the input tables required by the reports."""
    return *extract_inputs(tables), "interruptions", "employees", "area_status"


def _with_order_attributes(
    orders: DataFrame, tables: Tables, config: ReportConfig
) -> DataFrame:
    """Add staff names, the critical-area flag and the programme category."""
    return (
        orders.transform(enrich_user_names, tables["employees"], config, distinct=True)
        .transform(mark_critical_areas, tables["area_status"], config)
        .transform(with_category, config)
        .selectExpr(*ENRICHED_COLUMNS)
    )


def enriched_orders(tables: Tables, config: ReportConfig) -> DataFrame:
    """Enrich the extract with equipment, impact, staff names, critical-area flag and category.

    Rows are distinct. An order has multiple rows only if it matches conflicting employee records.
    """
    tables.check(*report_inputs(tables))
    return (
        build_extract(tables, config)
        .transform(equipment_interruption_impact, tables["interruptions"], config)
        .transform(_with_order_attributes, tables, config)
    )


def _with_impact(df: DataFrame, tables: Tables, config: ReportConfig) -> DataFrame:
    """Look up `net_impact` by `equipment_code`. Rows with a null code bypass the join."""
    totals = recent_impact_by_code(tables["interruptions"], config)
    rows_with_impact = with_net_impact(df.filter("equipment_code IS NOT NULL"), totals)
    return union_by_name([rows_with_impact, df.filter("equipment_code IS NULL")])


def _build_prejoined_candidates(tables: Tables, config: ReportConfig) -> DataFrame:
    """Deduplicate the pre-joined input to one row per order and add its impact."""
    return _with_impact(
        with_equipment_code(build_extract(tables, config), config), tables, config
    )


def _build_candidates(tables: Tables, config: ReportConfig, save: Saver) -> DataFrame:
    """Join the large tables to build the candidate rows for order deduplication.

    Bloom filters drop most notes, visits and units unrelated to a monitored order before any
    shuffle. The impact lookup uses only the version key and equipment code.
    """
    tables.check(*report_inputs(tables))
    if JOINED_ORDERS in tables:
        return _build_prejoined_candidates(tables, config)

    monitored_keys = save(
        filter_monitored_orders(tables["service_orders"], config).select(
            *_TABLES_BY_JOIN_KEY
        )
    )
    for join_key, table_names in _TABLES_BY_JOIN_KEY.items():
        filtered_tables = {
            name: bloom_semi_join(tables[name], monitored_keys, [join_key])
            for name in table_names
        }
        tables = tables.replacing(**filtered_tables)
    notes = equipment_interruption_impact(
        version_notes(tables), tables["interruptions"], config
    )
    impacts = notes.filter("equipment_code IS NOT NULL").drop(*NOTE_COLUMNS)
    versions = unlabelled_versions(tables, config).join(
        impacts, list(VERSION_KEY), "left"
    )
    if (
        not monitored_keys.groupBy("order_no")
        .count()
        .filter(col("count") > _VERSIONS_IN_TASK)
        .isEmpty()
    ):
        versions = deduplicate_orders(labelled(versions, tables)).select(
            versions.columns
        )
    return versions.drop("cpu", "gen")


@contextmanager
def kept_candidates(
    tables: Tables, config: ReportConfig, earlier: datetime
) -> Iterator[dict[datetime, DataFrame]]:
    """Yield the candidate rows for `config.as_of` and `earlier`, keyed by as-of time.

    The as-of time only affects the start of the impact window, so one pass over the sources covers
    both. The rows are staged in shared storage until the context exits.
    """
    if earlier >= config.as_of:
        raise ValueError(f"{earlier} is not before the as-of time {config.as_of}")
    tables.check(*report_inputs(tables))
    earlier_config = replace(config, as_of=earlier)
    with scratch_tables(tables.spark) as save:
        recent = save(filter_recent_export(tables["interruptions"], earlier_config))
        tables = tables.replacing(interruptions=recent)
        candidates = save(_build_candidates(tables, config, save))
        yield {
            earlier: _with_impact(
                candidates.drop("net_impact"), tables, earlier_config
            ),
            config.as_of: candidates,
        }


def _enrich_and_range_partition(
    candidates: DataFrame, tables: Tables, config: ReportConfig
) -> DataFrame:
    """Return the rows of `enriched_orders`, range-partitioned by descending order number.

    `candidates` is shuffled before the name lookups widen the rows. This single shuffle is reused
    for both deduplication and the main report's sort.
    """
    orders = candidates.repartitionByRange(desc("order_no"))
    if JOINED_ORDERS not in tables:
        orders = deduplicate_orders(labelled(orders, tables))
    return _with_order_attributes(orders, tables, config)


@contextmanager
def kept_enriched_orders(
    tables: Tables, config: ReportConfig, candidates: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Yield the rows of `enriched_orders`, cached until the context exits.

    All sources are read on entry, and caching preserves the range partitioning. Partitions lost by
    an executor are recomputed from the sources if they are all Parquet files, and otherwise from
    snapshots in shared storage, since a database may have changed in the meantime. To skip reading
    the large tables, pass `candidates` from `kept_candidates` for the same `config`.
    """
    with scratch_tables(tables.spark) as save:
        input_names = report_inputs(tables)
        has_mutable_sources = not tables.are_parquet_files(*input_names)
        if candidates is None:
            candidates = _build_candidates(tables, config, save)
            if has_mutable_sources:
                candidates = save(candidates)
        if has_mutable_sources:
            lookup_snapshots = {
                name: save(tables[name])
                for name in input_names
                if name in _LOOKUP_TABLES
            }
            tables = tables.replacing(**lookup_snapshots)
        enriched = _enrich_and_range_partition(candidates, tables, config)
        try:
            enriched.persist(StorageLevel.MEMORY_AND_DISK).count()
            yield enriched
        finally:
            enriched.unpersist()


def main_report(enriched: DataFrame, config: ReportConfig) -> DataFrame:
    """Return all enriched orders with latitude and longitude, sorted by descending order number."""
    return with_lat_lon(enriched.orderBy(desc("order_no")), config)


def repeats_report(enriched: DataFrame, save: Saver) -> DataFrame:
    """Return enriched rows with exact duplicate descriptions, sorted by descending order number."""
    return find_duplicate_rows(enriched, ["description"], save).orderBy(
        desc("order_no")
    )


def service_order_report(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    output: str | None = None,
) -> DataFrame:
    """Write the main report: orders with names, equipment, area, category, impact and position."""
    tables = Tables(spark, sources)
    output = tables.output_folder(output, "main-report")
    with scratch_tables(spark) as save:
        enriched = _enrich_and_range_partition(
            _build_candidates(tables, config, save), tables, config
        )
        return write_parquet(main_report(enriched, config), output)


def repeated_description_report(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    output: str | None = None,
) -> DataFrame:
    """Write the repeated-descriptions report: enriched orders with a duplicate description."""
    tables = Tables(spark, sources)
    output = tables.output_folder(output, "repeats-report")
    with kept_enriched_orders(tables, config) as enriched, scratch_tables(
        spark
    ) as save:
        return write_parquet(repeats_report(enriched, save), output)
