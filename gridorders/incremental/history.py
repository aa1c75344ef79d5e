"""Snapshot history of the main report, stored as per-row validity periods (SCD Type 2)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    inline,
    lit,
    size,
    struct,
    substring,
    transform,
    when,
)

from gridorders.functions.text import fingerprint
from gridorders.functions.times import timestamp_literal
from gridorders.operators.joins import lookup, bloom_semi_join, bloom_anti_join
from gridorders.operators.rows import (
    first_per_key,
    union_by_name,
    with_column_evaluated_once,
)
from gridorders.plans.reports import MAIN_REPORT_SCHEMA
from gridorders.sinks.stored_table import VersionedTable
from gridorders.sources.schemas import NUMBER, TIME, conform_to_schema
from gridorders.storage import Saver, scratch_tables

_HISTORY_SCHEMA = {
    **MAIN_REPORT_SCHEMA,
    "valid_from": TIME,
    "valid_to": TIME,
    "row_key": "binary",
}
# Floating-point sums vary slightly between runs, so round them to avoid recording false changes.
_IMPACT_DECIMALS = 6


def _with_row_key(snapshot_df: DataFrame) -> DataFrame:
    df = conform_to_schema(snapshot_df, MAIN_REPORT_SCHEMA, "the publication")
    rounded_df = df.withColumn("net_impact", F.round("net_impact", _IMPACT_DECIMALS))
    # Adding zero normalizes -0.0 to 0.0, so that both hash to the same key.
    normalized_cols = {
        name: col(name) + 0.0
        for name, dtype in _HISTORY_SCHEMA.items()
        if dtype == NUMBER
    }
    row_key = fingerprint(*MAIN_REPORT_SCHEMA)
    return with_column_evaluated_once(
        rounded_df.withColumns(normalized_cols), "row_key", row_key
    )


def _with_id(df: DataFrame) -> DataFrame:
    """Add `id`, the first 128 bits of `row_key`, as a compact shuffle key."""
    return df.withColumn("id", substring("row_key", 1, 16))


def _compute_revisions(
    stored_df: DataFrame, snapshot_df: DataFrame, as_of_ts: Column, next_ts: Column
) -> DataFrame:
    """Compute the validity period `changes` per row `id` for a snapshot at `as_of_ts`.

    `next_ts` is the time of the next snapshot. For a row in the snapshot, adjacent periods are
    merged. For any other row, the overlapping period is split. At most three periods per row
    overlap or adjoin this time range. A row is `shared` if it is in the snapshot and either has
    a stored entry or is duplicated in the snapshot.
    """

    def period_if(condition: str, start: Column, end: Column) -> Column:
        return when(
            expr(condition), struct(start.alias("valid_from"), end.alias("valid_to"))
        )

    def with_deleted_flag(periods: Column, deleted: bool) -> Column:
        return transform(
            periods, lambda period: period.withField("_deleted", lit(deleted))
        )

    start = col("valid_from")
    end = col("valid_to")
    keys_df = union_by_name([stored_df, snapshot_df]).select(
        "id", start, end, "_version", "_deleted"
    )
    latest_version = F.max("_version").over(Window.partitionBy("id", start))
    overlaps_or_adjoins = (start <= coalesce(next_ts, as_of_ts)) & (
        coalesce(end, as_of_ts) >= as_of_ts
    )
    is_candidate = start.isNull() | (
        expr("_version = newest AND NOT _deleted") & overlaps_or_adjoins
    )
    extends_past_next = (
        start.isNotNull() & next_ts.isNotNull() & (end.isNull() | (end > next_ts))
    )
    counted_df = keys_df.withColumn("count", count("*").over(Window.partitionBy("id")))
    summary_df = (
        counted_df.withColumn("newest", latest_version)
        .filter(is_candidate)
        .groupBy("id")
        .agg(
            F.min(when(start < as_of_ts, start)).alias("since"),
            bool_or(start.isNull()).alias("published"),
            bool_or(extends_past_next).alias("goes_on"),
            F.max(when(extends_past_next, end)).alias("until"),
            collect_list(period_if("valid_from IS NOT NULL", start, end)).alias(
                "before"
            ),
            F.max("count").alias("count"),
        )
    )
    new_end = when(col("goes_on"), col("until")).otherwise(next_ts)
    periods = array(
        period_if("published", coalesce("since", as_of_ts), new_end),
        period_if("NOT published AND since IS NOT NULL", col("since"), as_of_ts),
        period_if("NOT published AND goes_on", next_ts, new_end),
    )
    deletes = F.filter(
        "before", lambda period: ~array_contains("after.valid_from", period.valid_from)
    )
    changes = concat(
        with_deleted_flag(array_except("after", "before"), False),
        with_deleted_flag(deletes, True),
    )
    return summary_df.withColumn("after", array_compact(periods)).select(
        "id",
        "published",
        expr("published AND count > 1 AS shared"),
        changes.alias("changes"),
    )


def _with_values(revisions_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Join each change to the values of one `source_df` row with the same `id`, if one exists.

    Values for `published` rows come only from the snapshot; all others come from stored entries.
    """
    join_keys = ["id", "published"]
    changes_df = revisions_df.select(*join_keys, inline("changes"))
    values_df = bloom_semi_join(
        source_df.select(*join_keys, "row_key", *MAIN_REPORT_SCHEMA),
        changes_df,
        join_keys,
    )
    joined_df = lookup(values_df, changes_df, join_keys, "inner")
    return first_per_key(joined_df, [*join_keys, "valid_from"], ["order_no"])


def _compute_changed_entries(
    stored_df: DataFrame,
    snapshot_df: DataFrame,
    as_of_ts: Column,
    next_ts: Column,
    save: Saver,
) -> DataFrame:
    """Return the entries to commit for a snapshot at `as_of_ts`, reading full rows only as needed."""
    observation = Observation()
    has_changes = size("changes") > 0
    revisions_df = save(
        _compute_revisions(stored_df, snapshot_df, as_of_ts, next_ts).observe(
            observation,
            count_if(has_changes).alias("changed"),
            count_if(has_changes & ~col("published")).alias("withdrawn"),
            count_if("shared").alias("shared"),
        )
    )
    counts = observation.get
    if not counts.get("changed"):
        return stored_df.limit(0)

    inserts_df = snapshot_df.withColumns(
        {"valid_from": as_of_ts, "valid_to": next_ts, "_deleted": lit(False)}
    )
    sources = (
        [stored_df.withColumn("published", lit(False))] if counts["withdrawn"] else []
    )
    if counts["shared"]:
        # Rows that are not `shared` only start a new period, so they need no value lookup.
        shared_df = revisions_df.filter("shared")
        inserts_df = bloom_anti_join(inserts_df, shared_df, ["id"])
        sources += [
            bloom_semi_join(snapshot_df, shared_df, ["id"]).withColumn(
                "published", lit(True)
            )
        ]
    return (
        union_by_name([inserts_df, _with_values(revisions_df, union_by_name(sources))])
        if sources
        else inserts_df
    )


class ReportHistory:
    """Report history stored at `path`, with point-in-time restore of any added snapshot.

    The table has one record per distinct report row and run of consecutive snapshots containing it.
    Each record is valid from `valid_from` (inclusive) to `valid_to` (exclusive, null if still open).
    Adding a snapshot writes only the changed periods in one atomic commit, so an interrupted run
    leaves the history unchanged.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.table = VersionedTable(
            spark, path, _HISTORY_SCHEMA, ["order_no", "row_key", "valid_from"]
        )

    def times(self) -> list[datetime]:
        """Return all snapshot times in ascending order, including empty and unchanged snapshots."""
        return list(map(datetime.fromisoformat, (self.table.note() or "").split()))

    def read(self) -> DataFrame:
        """Read the full history: the report columns plus `valid_from` and `valid_to`."""
        return self.table.read_wide().drop("row_key")

    def restore(self, as_of: datetime) -> DataFrame:
        """Return the distinct rows of the latest snapshot at or before `as_of`; empty if none."""
        as_of_ts = timestamp_literal(as_of)
        is_expired = coalesce(col("valid_to") <= as_of_ts, lit(False))
        return (
            self.read()
            .filter((col("valid_from") <= as_of_ts) & ~is_expired)
            .select(*MAIN_REPORT_SCHEMA)
        )

    def add(self, report_df: DataFrame, as_of: datetime, copy: bool = True) -> None:
        """Record `report_df` as the snapshot for the local time `as_of`.

        Snapshots can arrive out of order, and adding one for an existing time replaces it. Row
        comparison is null-safe across all columns, with `net_impact` rounded to six decimals.
        Only periods that overlap or adjoin this snapshot or the next are considered. They are
        compared by row fingerprint, and full rows are fetched only for periods that change.

        The input is read several times, so it is materialized first. Set `copy` to False only if
        it cannot change between reads, such as a report read back from its files.
        """
        if as_of.tzinfo is not None:
            raise ValueError("as_of must be a local time without zone")
        snapshot_times = sorted({*self.times(), as_of})
        next_time = min((time for time in snapshot_times if time > as_of), default=None)
        as_of_ts = timestamp_literal(as_of)
        next_ts = timestamp_literal(next_time) if next_time else lit(None).cast(TIME)
        stored_df = _with_id(self.table.entries())
        with scratch_tables(self._spark) as save:
            snapshot_df = _with_id(
                save(_with_row_key(report_df)) if copy else _with_row_key(report_df)
            )
            entries_df = _compute_changed_entries(
                stored_df, snapshot_df, as_of_ts, next_ts, save
            )
            metadata = "\n".join(map(datetime.isoformat, snapshot_times))
            self.table.commit(self.table.version() + 1, entries_df, metadata)
