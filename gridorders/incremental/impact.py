"""Interruption impact totals, maintained incrementally over a sliding window."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, xxhash64

from gridorders.config import ReportConfig
from gridorders.functions.text import first_matching_label
from gridorders.functions.times import timestamp_literal
from gridorders.operators.joins import lookup
from gridorders.operators.rows import union_by_name
from gridorders.plans.impact import EQUIPMENT_KEY, qualifying_interruptions
from gridorders.sinks.stored_table import VersionedTable
from gridorders.sources.schemas import ID, NUMBER, SCHEMAS, TEXT, TIME

_SCHEMA = {
    "equipment_code": TEXT,
    "equipment_class": TEXT,
    "interruption_count": ID,
    "net_impact": NUMBER,
    "oldest_at": TIME,
}


class ImpactWindow:
    """Sliding-window totals per equipment code and class, stored at `path`.

    Each commit records its as-of time and the IDs of the batches applied at that time.
    """

    def __init__(self, spark: SparkSession, path: str, config: ReportConfig) -> None:
        self.table = VersionedTable(spark, path, _SCHEMA, EQUIPMENT_KEY)
        self._config = config

    def _progress(self) -> tuple[datetime | None, list[str]]:
        if metadata := self.table.note():
            as_of, *batch_ids = json.loads(metadata)
            return datetime.fromisoformat(as_of), batch_ids
        return None, []

    def as_of(self) -> datetime | None:
        """Return the as-of time of the stored totals, or None before the first `advance`."""
        return self._progress()[0]

    def read(self) -> DataFrame:
        return self.table.read().drop("oldest_at")

    def advance(
        self,
        as_of: datetime,
        batch_df: DataFrame,
        history_df: DataFrame,
        batch_id: str | None = None,
    ) -> DataFrame:
        """Advance the window to `as_of` and return the previous and new value of each total.

        `batch_df` holds the interruptions received since the last call, and `history_df` holds
        those received earlier. New interruptions are added to the stored totals. A total whose
        oldest interruption expires is recomputed from `history_df`, because subtracting would
        accumulate floating-point error over time.

        Multiple batches can share an as-of time, and replaying any of them is idempotent. Batches
        are identified by checksum by default. Pass `batch_id` if two may contain identical rows.
        """
        stored_df, (stored_as_of, applied_ids) = self.table.read(), self._progress()
        if stored_as_of and as_of < stored_as_of:
            raise ValueError(
                f"The totals already describe {stored_as_of}, which is after {as_of}"
            )
        batch_id = batch_id or _batch_checksum(batch_df)
        applied_ids = applied_ids if as_of == stored_as_of else []
        if batch_id in applied_ids:
            return _diff_totals(stored_df, stored_df)

        window_start = replace(self._config, as_of=as_of).impact_start
        needs_recompute = col("oldest_at") < timestamp_literal(window_start)

        def to_partial_totals(interruptions: DataFrame) -> DataFrame:
            return qualifying_interruptions(
                interruptions, self._config, window_start
            ).selectExpr(
                *EQUIPMENT_KEY,
                "1L AS interruption_count",
                "impact AS net_impact",
                "reference_at AS oldest_at",
            )

        recomputed_df = lookup(
            to_partial_totals(history_df),
            stored_df.filter(needs_recompute),
            EQUIPMENT_KEY,
            "left_semi",
        )
        partials_df = union_by_name(
            [
                stored_df.filter(~needs_recompute),
                recomputed_df,
                to_partial_totals(batch_df),
            ]
        )
        totals_df = partials_df.groupBy(*EQUIPMENT_KEY).agg(
            F.sum("interruption_count").alias("interruption_count"),
            F.sum("net_impact").alias("net_impact"),
            F.min("oldest_at").alias("oldest_at"),
        )
        metadata = json.dumps([as_of.isoformat(), *applied_ids, batch_id])
        self.table.replace(self.table.version() + 1, stored_df, totals_df, metadata)
        return _diff_totals(stored_df, self.table.read())


def _batch_checksum(batch_df: DataFrame) -> str:
    """Compute an order-independent checksum from the row count and the sum of row hashes."""
    row_hash = xxhash64(to_json(struct(*SCHEMAS["interruptions"]))).cast(
        "decimal(28, 0)"
    )
    count, checksum = batch_df.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{count} rows with checksum {checksum}"


def _diff_totals(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    previous_df = before_df.selectExpr(*EQUIPMENT_KEY, "net_impact AS previous_impact")
    joined_df = previous_df.join(
        after_df.select(*EQUIPMENT_KEY, "net_impact"), list(EQUIPMENT_KEY), "full"
    )
    change_cases = [
        (col("previous_impact").isNull(), "added"),
        (col("net_impact").isNull(), "expired"),
    ]
    return joined_df.withColumn(
        "change_kind", first_matching_label(change_cases, "kept")
    )
