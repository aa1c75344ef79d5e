"""Audits of description codes and hashtags that the report rules miss or misclassify."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    split,
    substring,
    translate,
    when,
)

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.text import extract_hashtags
from gridorders.operators.joins import flag_membership
from gridorders.plans.notes import is_uncategorised, extract_order_equipment
from gridorders.sources.tables import Sources, Tables

# Format of the codes issued by the equipment register.
CODE_LENGTH = 10
VALID_CODE_PATTERN = r"\A8[0-9]{4}[A-Z0-9]{5}\z"


def equipment_mentions(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Extract every equipment code in the descriptions, with `standalone` and `in_history` flags.

    A match adjacent to other letters or digits is often just part of a protocol or phone number.
    """
    tables = Tables(spark, sources)
    pattern = config.equipment_pattern
    notes_with_codes = tables["order_notes"].filter(col("description").rlike(pattern))

    # Split out the text between codes. Padding ensures only adjacent codes produce an empty gap.
    gaps = split(concat(lit(" "), "description", lit(" ")), pattern)
    descriptions = notes_with_codes.select("order_no", "description").distinct()
    mentions = descriptions.withColumn("gaps", gaps).select(
        "order_no",
        "gaps",
        posexplode(regexp_extract_all("description", lit(pattern), 0)).alias(
            "index", "code"
        ),
    )
    before = get("gaps", col("index"))
    after = get("gaps", col("index") + 1)
    adjacent_chars = concat(substring(before, -1, 1), substring(after, 1, 1))
    flagged_df = mentions.select(
        "order_no",
        (col("index") + 1).alias("mention_no"),
        col("code").alias("equipment_code"),
        adjacent_chars.rlike("[^A-Za-z0-9]{2}").alias("standalone"),
    )
    return flag_membership(
        flagged_df, tables["interruptions"], ["equipment_code"], "in_history"
    )


def _explode_wildcard_variants(code_col: str) -> Column:
    """Generate one row per character position, with that character replaced by '?'.

    Two codes share a variant if and only if their Hamming distance is at most 1. At most 36 known
    codes share a variant, so using it as a join key scales linearly with the number of codes.
    """
    variants = (
        f"overlay({code_col}, '?', {position})"
        for position in range(1, CODE_LENGTH + 1)
    )
    return explode(expr(f"array({', '.join(variants)})"))


def equipment_code_suggestions(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Suggest corrections for mistyped equipment codes, which otherwise silently get no impact.

    Known codes are those in the interruption history. Candidates are known codes within Hamming
    distance 1 of the upper-cased typed code. The closest candidate is suggested, with ties
    resolved to the lexicographically smallest code.
    """
    tables = Tables(spark, sources)
    history_codes = (
        tables["interruptions"].selectExpr("equipment_code AS known_code").distinct()
    )
    known_codes = history_codes.filter(col("known_code").rlike(VALID_CODE_PATTERN))
    unmatched_codes = (
        extract_order_equipment(tables["order_notes"], config)
        .groupBy(col("equipment_code").alias("typed_code"))
        .agg(count("*").alias("order_count"))
        .join(known_codes, col("typed_code") == col("known_code"), "left_anti")
        .withColumn("upper", translate("typed_code", ascii_lowercase, ascii_uppercase))
    )
    candidates = unmatched_codes.withColumn(
        "form", _explode_wildcard_variants("upper")
    ).join(
        known_codes.withColumn("form", _explode_wildcard_variants("known_code")),
        "form",
        "left",
    )
    min_distance = F.min((col("known_code") != col("upper")).cast("int"))
    is_case_only = min_distance == 0
    return (
        candidates.groupBy("typed_code", "order_count", "upper")
        .agg(
            when(is_case_only, col("upper"))
            .otherwise(F.min("known_code"))
            .alias("suggested_code"),
            min_distance.alias("differences"),
            when(is_case_only, 1)
            .otherwise(count("known_code"))
            .alias("candidate_count"),
        )
        .drop("upper")
    )


def hashtag_census(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Count total and uncategorised orders per hashtag.

    Frequent hashtags with uncategorised orders indicate misspellings or programmes without a
    category rule.
    """
    tags = Tables(spark, sources)["order_notes"].select(
        "order_no",
        is_uncategorised(config).alias("uncategorised"),
        explode(extract_hashtags("description")).alias("hashtag"),
    )
    per_order = tags.groupBy("hashtag", "order_no").agg(
        bool_or("uncategorised").alias("missed")
    )
    return per_order.groupBy("hashtag").agg(
        count("*").alias("order_count"),
        count_if("missed").alias("uncategorised_orders"),
    )
