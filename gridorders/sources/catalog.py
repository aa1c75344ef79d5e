"""Spark catalog sources, and inputs that combine multiple sources."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridorders.operators.rows import union_by_name
from gridorders.sources.schemas import (
    CODE_LIST_KEYS,
    ColumnNames,
    Schema,
    conform_to_schema,
)
from gridorders.sources.tables import Source
from gridorders.storage import input_folders


@dataclass(frozen=True)
class CatalogTable:
    """A source backed by a catalog table. If the table is bucketed, jobs can avoid a shuffle."""

    name: str
    columns: ColumnNames = None

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        return conform_to_schema(
            spark.table(self.name), schema, self.name, self.columns
        )

    def locations(self, spark: SparkSession) -> set[str]:
        return input_folders(spark.table(self.name))


@dataclass(frozen=True)
class SeparateCodeLists:
    """Builds `code_lists` from one source per list, each with its key columns and a `label`."""

    lists: Mapping[str, Source]

    def __post_init__(self) -> None:
        if self.lists.keys() != CODE_LIST_KEYS.keys():
            raise ValueError(
                f"Give one source for each of the lists {', '.join(CODE_LIST_KEYS)}"
            )

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        def read_code_list(name: str) -> DataFrame:
            list_schema = {
                column: schema[column] for column in (*CODE_LIST_KEYS[name], "label")
            }
            return (
                self.lists[name]
                .read(spark, list_schema)
                .withColumn("list_name", lit(name))
            )

        return union_by_name([read_code_list(name) for name in self.lists]).select(
            *schema
        )

    def locations(self, spark: SparkSession) -> list[str]:
        return [
            path for source in self.lists.values() for path in source.locations(spark)
        ]
