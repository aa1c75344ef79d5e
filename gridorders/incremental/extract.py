"""A materialized order extract, refreshed incrementally for orders with new data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from gridorders.config import ReportConfig
from gridorders.operators.joins import lookup, build_pushdown_filter
from gridorders.operators.rows import union_by_name
from gridorders.plans.extract import build_extract, extract_inputs
from gridorders.sinks.stored_table import VersionedTable
from gridorders.sources.schemas import EXTRACT_SCHEMA, ID, JOINED_ORDERS, TEXT
from gridorders.sources.tables import Tables
from gridorders.storage import Saver, scratch_tables


def _filter_to_orders(tables: Tables, order_numbers: DataFrame, save: Saver) -> Tables:
    """Filter the input tables to the given orders and their related crews, units and poles.

    The join keys are materialized so that Spark knows their size and can broadcast small key sets.
    They are also pushed down to the scans as filters.
    """

    def filter_by_keys(keys: DataFrame, *names: str) -> dict[str, DataFrame]:
        pushdown_filter = build_pushdown_filter(keys, *keys.columns)
        candidates = {name: tables[name].filter(pushdown_filter) for name in names}
        return {
            name: lookup(candidates[name], keys, keys.columns, "left_semi")
            for name in names
        }

    def save_keys(df: DataFrame, key: str) -> DataFrame:
        return save(df.select(key).dropna().distinct())

    if JOINED_ORDERS in tables:
        return tables.replacing(**filter_by_keys(order_numbers, JOINED_ORDERS))
    orders = filter_by_keys(
        order_numbers, "service_orders", "order_notes", "dispatches"
    )
    units = filter_by_keys(
        save_keys(orders["service_orders"], "unit_id"), "consumer_units", "unit_areas"
    )
    poles = filter_by_keys(save_keys(units["consumer_units"], "pole_id"), "poles")
    crews = filter_by_keys(save_keys(orders["dispatches"], "crew_id"), "crews")
    return tables.replacing(**orders, **units, **poles, **crews)


class StoredExtract:
    """The order extract, stored as a versioned table at `path`."""

    def __init__(self, spark: SparkSession, path: str, config: ReportConfig) -> None:
        schema = {**EXTRACT_SCHEMA, "change_kind": TEXT, "changed_in": ID}
        self.table = VersionedTable(spark, path, schema, ["order_no"])
        self._config = config

    def create(self, tables: Tables) -> None:
        """Run the initial full load of the extract from `tables`."""
        if self.table.version() >= 0:
            raise ValueError(
                "The extract is already stored; merge arrivals into it instead"
            )
        extract_df = build_extract(tables, self._config).orderBy("order_no")
        self._commit(extract_df.withColumn("change_kind", lit("inserted")))

    def merge(self, tables: Tables, *batches: DataFrame) -> None:
        """Rebuild the orders referenced in `batches` and upsert those that are new or changed.

        `batches` contain new order versions, visits or notes, and `tables` must already include
        them. Changes to other tables, such as a moved pole, apply when an order is next rebuilt.
        """
        tables.check(*extract_inputs(tables))
        with scratch_tables(tables.spark) as save:
            affected_keys = save(
                union_by_name([df.select("order_no") for df in batches]).distinct()
            )
            rebuilt_df = build_extract(
                _filter_to_orders(tables, affected_keys, save), self._config
            )

            row_struct = struct(*EXTRACT_SCHEMA)
            stored_df = self.table.rows_matching(affected_keys).select(
                "order_no", row_struct.alias("stored")
            )
            joined_df = rebuilt_df.join(stored_df, "order_no", "left")
            changed_df = joined_df.filter(~row_struct.eqNullSafe(col("stored")))
            change_kind = when(col("stored").isNull(), "inserted").otherwise("updated")
            self._commit(changed_df.withColumn("change_kind", change_kind))

    def read(self) -> DataFrame:
        """Read the extract, with `change_kind` showing how the last merge affected each order."""
        in_last_merge = col("changed_in") == self.table.version()
        change_kind = when(in_last_merge, col("change_kind")).otherwise("unchanged")
        return (
            self.table.read().withColumn("change_kind", change_kind).drop("changed_in")
        )

    def _commit(self, df: DataFrame) -> None:
        version = self.table.version() + 1
        self.table.upsert(version, df.withColumn("changed_in", lit(version)))
