"""Streaming jobs over interruption records."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, floor, lit, log2, to_date
from pyspark.sql.streaming import StreamingQuery

from gridorders.functions.times import interval_literal, timestamp_literal
from gridorders.operators.runs import condense_events, merge_spans
from gridorders.plans.impact import EQUIPMENT_KEY, qualifying_interruptions
from gridorders.sources.schemas import ID, NUMBER, TEXT, TIME
from gridorders.storage import scratch_tables
from gridorders.streaming.job import StreamingJob


class DailyImpact(StreamingJob):
    """Aggregate accidental network interruptions by day and equipment class.

    Running totals are kept in Spark's state store, since the state grows by only two rows a day.
    """

    inputs = ("interruptions",)
    schema = {
        "calendar_day": "date",
        "equipment_class": TEXT,
        "interruption_count": ID,
        "net_impact": NUMBER,
        "max_impact": NUMBER,
    }
    keys = ("calendar_day", "equipment_class")
    state_partitions = 4

    def prepare(self, interruptions: DataFrame) -> DataFrame:
        events = qualifying_interruptions(interruptions, self.config)
        dated_events = events.withColumn("calendar_day", to_date("reference_at"))
        return dated_events.groupBy(*self.keys).agg(
            count("*").alias("interruption_count"),
            F.sum("impact").alias("net_impact"),
            F.max("impact").alias("max_impact"),
        )

    def merge(self, batch_df: DataFrame, version: int) -> None:
        self.table.upsert(version, batch_df)

    def start(
        self, interruptions: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query with a few state partitions, as a cluster may default to thousands."""
        conf = interruptions.sparkSession.conf
        conf_key = "spark.sql.shuffle.partitions"
        original_partitions = conf.get(conf_key)
        conf.set(conf_key, self.state_partitions)
        try:
            return super().start(interruptions, every=every)
        finally:
            conf.set(conf_key, original_partitions)


class InterruptionBursts(StreamingJob):
    """Detect bursts of interruptions on the same equipment, each within `gap` of the previous one.

    Every session is stored, however short, since a late record can extend it or merge it with the
    next. Sessions are more than `gap` apart, so the time range bounds their count per equipment
    code. They are stored in time order, and a batch reads only those near its own records.
    """

    inputs = ("interruptions",)
    schema = {
        "equipment_code": TEXT,
        "equipment_class": TEXT,
        "started_at": TIME,
        "ended_at": TIME,
        "interruption_count": ID,
        "net_impact": NUMBER,
    }
    keys = ("started_at", *EQUIPMENT_KEY)
    gap = timedelta(hours=36)
    min_interruptions = 3

    def prepare(self, interruptions: DataFrame) -> DataFrame:
        return qualifying_interruptions(interruptions, self.config)

    def merge(self, batch_df: DataFrame, version: int) -> None:
        event_aggs = count("*").alias("interruption_count"), F.sum("impact").alias(
            "net_impact"
        )
        span_aggs = (
            F.sum(name).alias(name) for name in ("interruption_count", "net_impact")
        )
        with scratch_tables(batch_df.sparkSession) as save:
            new_spans = save(
                condense_events(
                    batch_df, EQUIPMENT_KEY, "reference_at", self.gap, *event_aggs
                )
            )
            equipment_keys = new_spans.select(*EQUIPMENT_KEY)
            affected = save(
                self.table.rows_matching(equipment_keys, self._in_reach(new_spans))
            )
            sessions = merge_spans(
                affected.unionByName(new_spans), EQUIPMENT_KEY, self.gap, *span_aggs
            )
            self.table.replace(version, affected, sessions)

    def _in_reach(self, new_spans: DataFrame) -> Column:
        """Build a predicate for stored sessions within `gap` of the new spans' time ranges.

        Spans are bucketed by age, with each bucket twice as wide as the last. This keeps the
        number of ranges small and stops one late record from forcing a scan of everything since.
        """
        latest_start = new_spans.agg(F.max("started_at")).scalar()
        age_bucket = floor(log2(datediff(latest_start, "started_at") + 1))
        by_age = new_spans.withColumn("age", age_bucket).groupBy("age")
        time_ranges = by_age.agg(F.min("started_at"), F.max("ended_at"))
        predicates = (
            (col("ended_at") >= timestamp_literal(start) - interval_literal(self.gap))
            & (col("started_at") <= timestamp_literal(end) + interval_literal(self.gap))
            for _, start, end in time_ranges.collect()
        )
        return reduce(or_, predicates, lit(False))

    def read(self) -> DataFrame:
        return self.table.read().filter(
            col("interruption_count") >= self.min_interruptions
        )
