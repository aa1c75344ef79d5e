"""Parquet sources, with support for nanosecond timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridorders.functions.times import from_epoch_nanoseconds
from gridorders.sources.schemas import (
    STRING_OR_TIMESTAMP_COLUMNS,
    TIME,
    ColumnNames,
    Schema,
    conform_to_schema,
    resolve_source_columns,
)

_INFER_TIMESTAMP_NTZ_SETTING = "spark.sql.parquet.inferTimestampNTZ.enabled"


def scan_parquet(
    spark: SparkSession, path: str, nanosecond_columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet file or folder, truncating `nanosecond_columns` to microseconds.

    Spark cannot infer a schema with nanosecond timestamps unless a legacy setting is enabled.
    It is enabled only in a separate session, so the caller's session config is unchanged.
    """
    if (
        nanosecond_columns is None
        and spark.conf.get(_INFER_TIMESTAMP_NTZ_SETTING) == "true"
    ):
        return spark.read.parquet(path)
    inference_session = spark.newSession()
    inference_session.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    inference_session.conf.set(_INFER_TIMESTAMP_NTZ_SETTING, "true")
    df = spark.read.schema(inference_session.read.parquet(path).schema).parquet(path)
    requested_columns = {name.lower() for name in nanosecond_columns or ()}
    epoch_columns = [
        name
        for name, dtype in df.dtypes
        if name.lower() in requested_columns and dtype == "bigint"
    ]
    return df.withColumns(
        {name: from_epoch_nanoseconds(col(name)) for name in epoch_columns}
    )


@dataclass(frozen=True)
class ParquetFiles:
    """A source backed by a Parquet file or folder. `columns` maps declared names to source names.

    Nanosecond timestamps are detected automatically, at the cost of one failed schema inference.
    """

    path: str
    nanosecond_columns: Sequence[str] | None = None
    columns: ColumnNames = None

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        try:
            df = scan_parquet(spark, self.path, self.nanosecond_columns)
        except AnalysisException as error:
            if "TIMESTAMP(NANOS,false)" not in str(error):
                raise
            source_names = resolve_source_columns(schema, self.columns)
            timestamp_columns = [
                name
                for name, dtype in schema.items()
                if dtype == TIME or name in STRING_OR_TIMESTAMP_COLUMNS
            ]
            df = scan_parquet(
                spark, self.path, [source_names[name] for name in timestamp_columns]
            )
        return conform_to_schema(df, schema, self.path, self.columns)

    def locations(self, spark: SparkSession) -> list[str]:
        return [self.path]
