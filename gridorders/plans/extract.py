"""Order extract: denormalise the operational tables to one row per monitored order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.numbers import nan_to_null
from gridorders.operators.joins import lookup, lookup_optional
from gridorders.operators.rows import latest_per_key
from gridorders.plans.network import POSITION_COLUMNS, active_poles, current_memberships
from gridorders.plans.orders import filter_monitored_orders
from gridorders.plans.visits import with_crew_and_distance
from gridorders.sources.schemas import (
    CODE_LIST_KEYS,
    EXTRACT_SCHEMA,
    JOINED_ORDERS,
    VERSION_KEY,
)
from gridorders.sources.tables import Sources, Tables

EXTRACT_INPUTS = (
    "service_orders",
    "order_notes",
    "dispatches",
    "crews",
    "localities",
    "consumer_units",
    "poles",
    "unit_areas",
    "code_lists",
)

NOTE_COLUMNS = ("description", "execution_note")
VISIT_COLUMNS = ("service_started_at", "km_travelled", "crew_name")

# Deduplication keeps each order's latest row by these dates. All other columns are tie-breakers,
# so the result is deterministic regardless of input order or partitioning.
_DATE_COLUMNS = ("concluded_at", "created_at", "service_started_at")
_DEDUP_ORDER_COLUMNS = (
    *_DATE_COLUMNS,
    *(name for name in list(EXTRACT_SCHEMA)[1:] if name not in _DATE_COLUMNS),
)


def with_labels(rows: DataFrame, tables: Tables, *lists: str) -> DataFrame:
    """Add a `<list>_name` column from each given code list; null for unmatched codes."""
    for list_name in lists:
        rows = rows.join(
            tables.code_list(list_name), list(CODE_LIST_KEYS[list_name]), "left"
        )
    return rows


def visit_rows(tables: Tables) -> DataFrame:
    """Return every dispatch row with its version key and the visit columns used in the extract."""
    visits = with_crew_and_distance(tables["dispatches"], tables["crews"])
    return visits.select(*VERSION_KEY, *VISIT_COLUMNS)


def _unit_details(tables: Tables, config: ReportConfig) -> DataFrame:
    """Return one row per unit that has a book, position or area, keeping the maximum of each."""
    poles = latest_per_key(active_poles(tables, config), ["pole_id"], POSITION_COLUMNS)
    units = lookup(tables["consumer_units"], poles, ["pole_id"]).drop("pole_id")
    areas = (
        current_memberships(tables)
        .groupBy("unit_id")
        .agg(F.max("area_id").alias("area_id"))
    )
    return units.join(areas, "unit_id", "full")


def extract_inputs(tables: Tables) -> tuple[str, ...]:
    """Return the extract's input table names, preferring the pre-joined table if provided."""
    return (JOINED_ORDERS,) if JOINED_ORDERS in tables else EXTRACT_INPUTS


def deduplicate_orders(joined: DataFrame) -> DataFrame:
    """Deduplicate `EXTRACT_SCHEMA` rows by order number, after converting NaN to null."""
    cleaned_columns = {
        name: nan_to_null(name) for name in ("km_travelled", *POSITION_COLUMNS)
    }
    return latest_per_key(
        joined.withColumns(cleaned_columns), ["order_no"], _DEDUP_ORDER_COLUMNS
    )


def version_notes(tables: Tables) -> DataFrame:
    """Deduplicate the notes to one per order version for the extract."""
    return latest_per_key(tables["order_notes"], VERSION_KEY, NOTE_COLUMNS)


def unlabelled_versions(tables: Tables, config: ReportConfig) -> DataFrame:
    """Return one row per monitored version, before the label and locality lookups.

    A version can have several notes, visits, active poles and current areas. Joining them yields a
    Cartesian product, whose maximum row combines the maximum from each table. Deduplicating each
    table first therefore gives the same result as deduplicating after the joins, without fan-out.
    Versions, notes and visits all end up partitioned by the version key, so joining them needs no
    additional shuffle.
    """
    tables.check(*EXTRACT_INPUTS)
    join_keys = list(VERSION_KEY)
    notes = version_notes(tables)
    visits = latest_per_key(visit_rows(tables), join_keys, VISIT_COLUMNS)

    orders = filter_monitored_orders(tables["service_orders"], config)
    orders_with_units = lookup_optional(
        orders, _unit_details(tables, config), "unit_id", salt="order_no"
    )
    deduplicated = latest_per_key(orders_with_units, join_keys, ["status_at"])
    return deduplicated.join(notes, join_keys, "left").join(visits, join_keys, "left")


def labelled(versions: DataFrame, tables: Tables) -> DataFrame:
    """Join the locality and all code labels. Apply this late to avoid shuffling wide rows."""
    with_locality = versions.join(tables["localities"], "locality_id", "left")
    return with_labels(with_locality, tables, *CODE_LIST_KEYS)


def build_extract(tables: Tables, config: ReportConfig) -> DataFrame:
    """Return one row per monitored order number, with the columns of `EXTRACT_SCHEMA`.

    If the database provides `joined_orders`, already filtered and joined, those rows are only
    deduplicated and the operational tables are not read.
    """
    if JOINED_ORDERS in tables:
        return deduplicate_orders(tables[JOINED_ORDERS])
    versions = labelled(unlabelled_versions(tables, config), tables)
    return deduplicate_orders(versions.selectExpr(*EXTRACT_SCHEMA))


def service_order_extract(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Denormalise the operational tables to one row per monitored order."""
    return build_extract(Tables(spark, sources), config)
