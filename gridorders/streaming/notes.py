"""Streaming jobs over order notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when, xxhash64

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.operators.joins import lookup
from gridorders.operators.rows import union_by_name
from gridorders.plans.impact import recent_impact_by_code, with_net_impact
from gridorders.plans.notes import with_category, with_equipment_code
from gridorders.sources.schemas import ID, NUMBER, TEXT, VERSION_KEY
from gridorders.storage import checkpoint_to_storage, scratch_tables
from gridorders.streaming.job import StreamingJob


class EnrichedNotes(StreamingJob):
    """Deduplicate notes and enrich them with equipment, programme and recent impact for triage.

    Impact totals are computed once per query start, from a snapshot of `interruptions`.
    """

    inputs = ("order_notes",)
    static_inputs = ("interruptions",)
    schema = {
        **dict.fromkeys(VERSION_KEY, ID),
        "description": TEXT,
        "equipment_code": TEXT,
        "category": TEXT,
        "net_impact": NUMBER,
    }
    keys = (*VERSION_KEY, "description")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        interruptions: DataFrame,
        config: ReportConfig = YEAR_END_2025,
    ) -> None:
        super().__init__(spark, path, config)
        self._interruptions = interruptions

    def prepare(self, notes: DataFrame) -> DataFrame:
        self._impact = checkpoint_to_storage(
            recent_impact_by_code(self._interruptions, self.config)
        )
        return notes.select(*self.keys)

    def merge(self, batch_df: DataFrame, version: int) -> None:
        existing = self.table.rows_matching(batch_df.select("order_no"))
        new_notes = lookup(
            batch_df.distinct(), existing, self.keys, "left_anti", match_nulls=True
        )
        enriched = with_category(
            with_equipment_code(new_notes, self.config), self.config
        )
        self.table.upsert(version, with_net_impact(enriched, self._impact))


class RepeatedDescriptions(StreamingJob):
    """Flag orders that share a description, in the batch where the duplicate arrives.

    A batch looks up only the first order per description, since many orders can share boilerplate
    text. First orders are clustered and sorted by `digest`, a hash of the description, so a small
    batch reads only the pages that may contain its hashes. Equality is checked on the full text.
    """

    inputs = ("order_notes",)
    schema = {
        "is_first": "boolean",
        "digest": ID,
        "description": TEXT,
        "order_no": ID,
        "flagged": "boolean",
    }
    keys = ("is_first", "digest", "description", "order_no")

    def prepare(self, notes: DataFrame) -> DataFrame:
        non_null_notes = notes.select("order_no", "description").dropna()
        return non_null_notes.withColumn("digest", xxhash64("description"))

    def merge(self, batch_df: DataFrame, version: int) -> None:
        first_orders = self.table.rows_matching(
            batch_df.select("digest"), col("is_first")
        )
        with scratch_tables(batch_df.sparkSession) as save:
            self.table.upsert(version, self._holders(save(first_orders), batch_df))

    @staticmethod
    def _holders(first_orders: DataFrame, batch_df: DataFrame) -> DataFrame:
        combined = union_by_name([first_orders, batch_df])
        min_order = F.min("order_no")
        max_order = F.max("order_no")
        per_description = combined.groupBy("description").agg(
            coalesce(F.min(when(col("is_first"), col("order_no"))), min_order).alias(
                "first"
            ),
            ((min_order != max_order) | (count_if("flagged") > 0)).alias("flagged"),
        )
        orders = lookup(
            combined.select(*batch_df.columns).distinct(),
            per_description,
            ["description"],
        )
        is_first = col("order_no") == col("first")
        return orders.withColumn("is_first", is_first)

    def read(self) -> DataFrame:
        return self.table.read().filter("flagged").select("order_no", "description")
