"""Streaming jobs over service orders and crew visits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from gridorders.functions.times import interval_literal, elapsed
from gridorders.incremental.orders import filter_newer_versions
from gridorders.operators.joins import lookup
from gridorders.operators.rows import union_by_name
from gridorders.plans.orders import filter_monitored_orders
from gridorders.sources.schemas import ID, TEXT, TIME, VERSION_KEY
from gridorders.streaming.job import StreamingJob


class LatestOrders(StreamingJob):
    """Upsert the latest version of each monitored order, regardless of arrival order."""

    inputs = ("service_orders",)
    schema = {
        **dict.fromkeys(VERSION_KEY, ID),
        "unit_id": ID,
        "subtype": TEXT,
        "status_code": TEXT,
        "created_at": TIME,
        "status_at": TIME,
        "concluded_at": TIME,
    }
    keys = ("order_no",)

    def prepare(self, service_orders: DataFrame) -> DataFrame:
        return filter_monitored_orders(service_orders, self.config).select(*self.schema)

    def merge(self, batch_df: DataFrame, version: int) -> None:
        self.table.upsert(version, filter_newer_versions(batch_df, self.table))


class FirstResponses(StreamingJob):
    """Compute each order version's time to first crew visit, regardless of arrival order.

    A visit that arrives before its order is buffered in `waiting_visit_at` until the order arrives.
    """

    inputs = ("service_orders", "dispatches")
    schema = {
        **dict.fromkeys(VERSION_KEY, ID),
        "waiting_visit_at": TIME,
        "created_at": TIME,
        "first_visit_at": TIME,
    }
    keys = (*VERSION_KEY, "waiting_visit_at")
    longest_wait = timedelta(days=30)

    def prepare(self, service_orders: DataFrame, dispatches: DataFrame) -> DataFrame:
        orders = service_orders.select(*VERSION_KEY, "created_at")
        visits = dispatches.selectExpr(
            *VERSION_KEY, "service_started_at AS waiting_visit_at"
        )
        return union_by_name([orders.dropna(), visits.dropna()])

    def merge(self, batch_df: DataFrame, version: int) -> None:
        existing = self.table.rows_matching(batch_df.select(*VERSION_KEY))
        combined = union_by_name([existing, batch_df])
        orders = combined.select(*VERSION_KEY, "created_at").dropna().distinct()

        created_at = col("created_at")
        visit_at = coalesce("waiting_visit_at", "first_visit_at")
        waiting_visit_at = when(created_at.isNull(), visit_at).alias("waiting_visit_at")
        in_window = visit_at.between(
            created_at, created_at + interval_literal(self.longest_wait)
        )
        matched = (
            lookup(combined.drop("created_at"), orders, VERSION_KEY)
            .groupBy(*VERSION_KEY, waiting_visit_at, "created_at")
            .agg(F.min(when(in_window, visit_at)).alias("first_visit_at"))
        )
        self.table.replace(version, existing, matched)

    def read(self) -> DataFrame:
        wait_minutes = elapsed(
            col("created_at"), col("first_visit_at"), timedelta(minutes=1)
        )
        orders = (
            self.table.read().filter("created_at IS NOT NULL").drop("waiting_visit_at")
        )
        return orders.withColumn("wait_minutes", wait_minutes)
