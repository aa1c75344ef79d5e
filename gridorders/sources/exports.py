"""Interruption exports from multiple producers, each with its own layout and date formats."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridorders.functions.numbers import nan_to_null
from gridorders.functions.times import parse_with_formats, parse_year_first
from gridorders.operators.rows import union_by_name
from gridorders.sources.schemas import SCHEMAS, TEXT, Schema, conform_to_schema
from gridorders.sources.tables import Source


@dataclass(frozen=True)
class Export:
    """A single export. Date strings are parsed with `date_forms`, or as year-first by default."""

    source: Source
    date_forms: Sequence[str] = ()

    def dated_rows(self, spark: SparkSession) -> DataFrame:
        df = self.source.read(spark, SCHEMAS["interruptions"])
        timestamp = col("reference_date")
        if dict(df.dtypes)["reference_date"] == TEXT:
            formats = self.date_forms
            timestamp = (
                parse_with_formats(timestamp, formats)
                if formats
                else parse_year_first(timestamp)
            )
        parsed_df = df.withColumns(
            {"reference_date": timestamp, "net_impact": nan_to_null("net_impact")}
        )
        return parsed_df.withColumnRenamed("reference_date", "reference_at")


@dataclass(frozen=True)
class InterruptionExports:
    """A source that combines multiple exports into the `interruptions` input."""

    exports: Sequence[Export]

    def __post_init__(self) -> None:
        if not self.exports:
            raise ValueError("Give at least one export")

    def unified(self, spark: SparkSession) -> DataFrame:
        """Union all exports, with a zero-based `export_no` and the timestamp as `reference_at`.

        The timestamp is null unless the entire value is valid in one of the export's formats. A NaN
        `net_impact` becomes null. A missing column raises an error naming the export and column.
        """
        export_dfs = (export.dated_rows(spark) for export in self.exports)
        return union_by_name(
            [df.selectExpr(f"{i} AS export_no", "*") for i, df in enumerate(export_dfs)]
        )

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        return conform_to_schema(
            self.unified(spark), schema, "exports", {"reference_date": "reference_at"}
        )

    def locations(self, spark: SparkSession) -> list[str]:
        return [
            path for export in self.exports for path in export.source.locations(spark)
        ]
