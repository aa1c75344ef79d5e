"""Column profiling to detect broken sources through a rise in nulls or a drop in cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, when

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.numbers import sum_or_zero
from gridorders.operators.rows import with_placeholders
from gridorders.plans.network import with_lat_lon
from gridorders.plans.reports import enriched_orders
from gridorders.sources.schemas import NUMBER, TEXT
from gridorders.sources.tables import Sources, Tables


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count and max string length in one pass.

    Doubles are measurements rather than categories, so their distinct values are not counted.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == TEXT]
    double_cols = [name for name, dtype in df.dtypes if dtype == NUMBER]
    string_df = df.selectExpr(
        *(
            (
                f"if(`{name}` IS NULL, NULL, '') AS `{name}`"
                if name in double_cols
                else f"CAST(`{name}` AS string) AS `{name}`"
            )
            for name in df.columns
        )
    )
    unpivoted_df = string_df.unpivot([], None, "column_name", "value")
    value_counts = unpivoted_df.groupBy("column_name", "value").count()

    column_name = col("column_name")
    return (
        with_placeholders(value_counts, "column_name", df.columns)
        .groupBy(column_name)
        .agg(
            sum_or_zero("count").alias("row_count"),
            sum_or_zero(when(col("value").isNull(), col("count"))).alias("null_count"),
            when(~column_name.isin(double_cols), count("value")).alias(
                "distinct_count"
            ),
            when(column_name.isin(string_cols), F.max(length("value"))).alias(
                "max_length"
            ),
        )
    )


def report_column_profile(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Profile every column of the main report without publishing it."""
    enriched_df = enriched_orders(Tables(spark, sources), config)
    return profile_columns(with_lat_lon(enriched_df, config))
