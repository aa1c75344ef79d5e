"""Detect duplicate orders and the boilerplate descriptions that cause false positives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
    when,
)

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.text import (
    fingerprint,
    hashed_bigrams,
    distinct_bigrams,
    words,
)
from gridorders.operators.components import connected_components
from gridorders.operators.joins import lookup
from gridorders.operators.similarity import similar_items
from gridorders.plans.notes import is_uncategorised, with_equipment_code
from gridorders.sources.schemas import VERSION_KEY
from gridorders.sources.tables import Sources, Tables
from gridorders.storage import checkpoint_to_storage


def duplicate_description_groups(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return descriptions shared by multiple orders, to distinguish boilerplate from duplicates.

    Matching is exact on the full text. Duplicates across versions of a single order do not count.
    """
    notes = Tables(spark, sources)["order_notes"].filter("description IS NOT NULL")
    groups = notes.groupBy("description").agg(
        count_distinct("order_no").alias("order_count"),
        count("*").alias("row_count"),
        F.min("order_no").alias("first_order_no"),
        F.max("order_no").alias("last_order_no"),
    )
    return groups.filter("order_count > 1")


def frequent_description_phrases(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    min_share: float = 0.01,
) -> DataFrame:
    """Return the word bigrams that occur in at least `min_share` of uncategorised descriptions.

    These are candidates for new keyword rules. The counts are exact.
    """
    notes = Tables(spark, sources)["order_notes"].filter(is_uncategorised(config))
    texts = (
        notes.groupBy("description").count().withColumn("words", words("description"))
    )
    bigrams = texts.select(
        "count", explode(distinct_bigrams(col("words"))).alias("phrase")
    )
    counts = bigrams.groupBy("phrase").agg(F.sum("count").alias("estimated_rows"))
    return counts.filter(
        col("estimated_rows") / notes.agg(count("*")).scalar() >= min_share
    )


def near_duplicate_descriptions(
    spark: SparkSession, sources: Sources, threshold: float = 0.8
) -> DataFrame:
    """Return description pairs whose word-bigram similarity is at least `threshold`.

    Case, whitespace and punctuation are ignored, so this finds duplicates that the repeats report
    misses. The false-negative rate is at most 1 in 500 at the threshold and zero at similarity 1.
    """
    texts = (
        Tables(spark, sources)["order_notes"].select("description").dropna().distinct()
    )
    items = texts.withColumn("words", words("description")).select(
        col("description").alias("item"), hashed_bigrams(col("words")).alias("tokens")
    )
    return similar_items(items, threshold).toDF(
        "description_a", "description_b", "similarity"
    )


def _blocking_keys(tables: Tables, config: ReportConfig) -> DataFrame:
    """Return (`order_no`, `unit_id`, `trait`); orders matching on two attributes share a key."""
    code = col("equipment_code")
    unit = col("unit_id")
    text = col("text")
    coded_notes = with_equipment_code(
        tables["order_notes"].dropna(subset=["description"]), config
    )
    notes = coded_notes.select(
        *VERSION_KEY, code, fingerprint("description").alias("text")
    )
    units = tables["service_orders"].select(*VERSION_KEY, unit).distinct()

    def build_key(unit_id: Column, value: Column) -> Column:
        return struct(
            unit_id.cast("long").alias("unit_id"), value.cast("binary").alias("trait")
        )

    # The code is extracted from the text, so equal texts containing a code already match on two
    # attributes, regardless of unit.
    text_key = when(code.isNotNull(), build_key(lit(None), text))
    unit_key = when(
        unit.isNotNull(), build_key(unit, coalesce(code.cast("binary"), text))
    )
    keys = inline(array_compact(array(text_key, unit_key)))
    return lookup(notes, units, VERSION_KEY, "inner").select("order_no", keys)


def duplicate_order_clusters(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Cluster orders that report the same problem, including transitive matches.

    Orders match if they share two of unit, description and equipment code. Each order is linked
    only to the lowest order number in its block, connecting the block without generating all pairs.
    """
    tables = Tables(spark, sources)
    keys = checkpoint_to_storage(_blocking_keys(tables, config))
    key_cols = ["unit_id", "trait"]
    blocks = keys.groupBy(*key_cols).agg(
        F.min("order_no").alias("least"), F.max("order_no").alias("greatest")
    )
    edges = lookup(
        keys, blocks.filter("least != greatest"), key_cols, "inner", match_nulls=True
    )
    components = connected_components(edges.selectExpr("order_no AS a", "least AS b"))
    clusters = lookup(
        components, components.groupBy("component").count(), ["component"]
    )

    all_orders = tables["service_orders"].select("order_no").distinct()
    clustered = all_orders.join(
        clusters.withColumnRenamed("node", "order_no"), "order_no", "left"
    )
    return clustered.select(
        "order_no",
        coalesce("component", "order_no").alias("cluster_id"),
        coalesce("count", lit(1)).alias("cluster_size"),
    )
