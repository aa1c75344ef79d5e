"""Join fan-out audit: the number of candidate rows per order before the extract deduplicates.

A version's candidates are the Cartesian product of its notes, visits, poles and areas. They are
counted by multiplication rather than materialised, since a single version can have millions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, struct, xxhash64

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.numbers import sum_or_zero
from gridorders.functions.text import fingerprint
from gridorders.operators.joins import lookup, lookup_optional
from gridorders.operators.rows import union_by_name
from gridorders.plans.extract import (
    EXTRACT_INPUTS,
    NOTE_COLUMNS,
    visit_rows,
    with_labels,
)
from gridorders.plans.network import active_poles, current_memberships
from gridorders.plans.orders import filter_monitored_orders
from gridorders.sources.schemas import EXTRACT_SCHEMA, VERSION_KEY
from gridorders.sources.tables import Sources, Tables
from gridorders.storage import checkpoint_to_storage


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each row's occurrence count in `copies`."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def _count_matches_per_key(
    df: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    """Count total rows (`<prefix>_rows`) and distinct rows (`<prefix>_kinds`) per key."""
    return (
        _deduplicate_with_counts(df)
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias(f"{prefix}_rows"), count("*").alias(f"{prefix}_kinds")
        )
    )


def _fanout_product_sql(*factors: str) -> str:
    """Build SQL that multiplies match counts; an unmatched left join still yields one row."""
    return " * ".join(f"coalesce({factor}, 1)" for factor in factors)


def _compute_version_fanout(
    tables: Tables, config: ReportConfig, notes: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return one row per monitored version with its fan-out counts.

    `look` is a fingerprint of the columns that the version itself contributes to the extract. Only
    versions with the same fingerprint can produce identical rows.
    """
    join_keys = list(VERSION_KEY)
    labelled = (
        _deduplicate_with_counts(
            filter_monitored_orders(tables["service_orders"], config)
        )
        .join(tables["localities"], "locality_id", "left")
        .transform(with_labels, tables, "status", "subtype", "conclusion")
    )
    version_hash = fingerprint(
        *(name for name in EXTRACT_SCHEMA if name in labelled.columns)
    )
    dates = struct("concluded_at", "created_at").alias("dates")
    poles = _count_matches_per_key(active_poles(tables, config), ["pole_id"], "pole")
    areas = _count_matches_per_key(current_memberships(tables), ["unit_id"], "area")
    units = lookup(tables["consumer_units"], poles, ["pole_id"]).join(
        areas, "unit_id", "full"
    )
    return (
        labelled.select(
            *join_keys, "unit_id", "copies", dates, version_hash.alias("look")
        )
        .join(_count_matches_per_key(notes, join_keys, "note"), join_keys, "left")
        .join(_count_matches_per_key(visits, join_keys, "visit"), join_keys, "left")
        .transform(lookup_optional, units, "unit_id", salt="order_no")
        .selectExpr(
            *join_keys,
            "dates",
            "look",
            f"{_fanout_product_sql('copies', 'note_rows', 'visit_rows', 'pole_rows', 'area_rows')} AS joined",
            f"{_fanout_product_sql('note_kinds', 'visit_kinds')} AS pairs",
            f"{_fanout_product_sql('pole_kinds', 'area_kinds')} AS places",
        )
    )


def _find_shared_details(
    versions: DataFrame, details: DataFrame, name: str
) -> DataFrame:
    """Return each version's distinct notes or visits shared with a version of the same fingerprint.

    Details shared by exactly the same versions are collapsed into one row, counted in `<name>s`.
    """
    join_keys = list(VERSION_KEY)
    detail_hash = fingerprint(
        *(column for column in details.columns if column not in join_keys)
    )
    version_details = (
        versions.join(details, join_keys, "left")
        .select(*versions.columns, detail_hash.alias(name))
        .distinct()
    )
    version_set_hash = struct(
        *(bit_xor(xxhash64(lit(seed), *join_keys)) for seed in range(2))
    )
    detail_counts = version_details.groupBy("look", name).agg(
        version_set_hash.alias("holders"), count("*").alias("count")
    )
    shared_groups = detail_counts.filter("count > 1").groupBy("look", "holders")
    representatives = shared_groups.agg(
        F.min(name).alias(name), count("*").alias(f"{name}s")
    ).drop("holders")
    return lookup(version_details, representatives, ["look", name], "inner")


def _compute_overlap_corrections(
    tied_versions: DataFrame, notes: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return negative `outcomes` to offset (note, visit) pairs overcounted within a fingerprint."""
    duplicate_hashes = tied_versions.groupBy("look").count().filter("count > 1")
    duplicates = lookup(
        tied_versions.select(*VERSION_KEY, "look", "places"),
        duplicate_hashes,
        ["look"],
        "left_semi",
    )
    shared_notes = _find_shared_details(duplicates, notes, "note")
    pairs = shared_notes.join(
        _find_shared_details(duplicates, visits, "visit"), duplicates.columns
    )
    pair_counts = pairs.groupBy(
        "order_no", "look", "places", "note", "notes", "visit", "visits"
    ).count()
    return pair_counts.selectExpr(
        "order_no", "(1 - count) * notes * visits * places AS outcomes"
    )


def extract_fanout_audit(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Report the orders that the extract deduplicates, and whether dates determine the row kept.

    `tied_rows` counts rows with the order's latest (concluded_at, created_at). Where
    `distinct_outcomes` exceeds 1, the selected crew, note or position depends on the tie-break.
    """
    tables = Tables(spark, sources).check(*EXTRACT_INPUTS)
    notes = tables["order_notes"].select(*VERSION_KEY, *NOTE_COLUMNS)
    visits = visit_rows(tables)

    versions = checkpoint_to_storage(
        _compute_version_fanout(tables, config, notes, visits)
    )
    latest_dates = versions.groupBy("order_no").agg(
        F.max("dates").alias("greatest_dates")
    )
    with_latest_dates = lookup(versions, latest_dates, ["order_no"])
    counts = with_latest_dates.selectExpr(
        "order_no",
        "joined",
        "if(dates <=> greatest_dates, joined, 0) AS tied",
        "if(dates <=> greatest_dates, pairs * places, 0) AS outcomes",
    )
    corrections = _compute_overlap_corrections(
        with_latest_dates.filter("dates <=> greatest_dates"), notes, visits
    )
    per_order = (
        union_by_name([counts, corrections])
        .groupBy("order_no")
        .agg(
            sum_or_zero("joined").alias("joined_rows"),
            sum_or_zero("tied").alias("tied_rows"),
            sum_or_zero("outcomes").alias("distinct_outcomes"),
        )
    )
    return per_order.filter("joined_rows > 1")
