"""A materialized table with the current version of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from gridorders.plans.orders import VERSION_ORDER_COLUMNS, current_orders
from gridorders.sinks.stored_table import VersionedTable
from gridorders.sources.schemas import SCHEMAS, conform_to_schema


def filter_newer_versions(batch_df: DataFrame, table: VersionedTable) -> DataFrame:
    """Return each order's latest row in `batch_df` if it is new or supersedes the stored version."""
    version_key = struct(*VERSION_ORDER_COLUMNS)
    stored_df = table.rows_matching(batch_df.select("order_no")).select(
        "order_no", version_key.alias("_stored")
    )
    joined_df = current_orders(batch_df).join(stored_df, "order_no", "left")
    return joined_df.filter(
        col("_stored").isNull() | (version_key > col("_stored"))
    ).drop("_stored")


class CurrentOrders:
    """The latest row per order number, even when batches are replayed or arrive out of order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = {**SCHEMAS["service_orders"], "batch_no": "int"}
        self.table = VersionedTable(spark, path, schema, ["order_no"])

    def merge(self, batch_df: DataFrame, batch_no: int) -> None:
        """Upsert a batch of orders, tagging the inserted and updated rows with `batch_no`."""
        orders_df = conform_to_schema(
            batch_df, SCHEMAS["service_orders"], f"batch {batch_no}"
        )
        changes_df = filter_newer_versions(orders_df, self.table).withColumn(
            "batch_no", lit(batch_no)
        )
        self.table.upsert(self.table.version() + 1, changes_df)

    def read(self) -> DataFrame:
        return self.table.read()
