"""Access to a job's input tables, regardless of where they are stored."""

from __future__ import annotations

import os
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Protocol

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridorders.sources.parquet import ParquetFiles
from gridorders.sources.schemas import (
    CODE_LIST_KEYS,
    INPUT_SCHEMAS,
    SCHEMAS,
    Schema,
    conform_to_schema,
)
from gridorders.storage import SharedPath, input_folders, work_folder


class Source(Protocol):
    """Interface for reading an input with its declared schema."""

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame: ...

    def locations(self, spark: SparkSession) -> Collection[str]:
        """Return the paths of the input's files or folders."""


# A folder containing <name>.parquet for each input, or a mapping of name to source or DataFrame.
Sources = str | os.PathLike | Mapping[str, Source | DataFrame]


def parquet_folder_sources(folder: str | os.PathLike) -> dict[str, Source]:
    """Map each input name to a Parquet source at <folder>/<name>.parquet."""
    return {
        name: ParquetFiles(f"{os.fspath(folder)}/{name}.parquet") for name in SCHEMAS
    }


class Tables:
    """Input tables by name, loaded lazily and validated against their declared schemas."""

    def __init__(self, spark: SparkSession, sources: Sources) -> None:
        self.spark = spark
        self._sources = (
            sources if isinstance(sources, Mapping) else parquet_folder_sources(sources)
        )
        self._opened: dict[str, DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._sources

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name not in self._sources:
                raise KeyError(f"No source is given for {name}")
            source = self._sources[name]
            if isinstance(source, DataFrame):
                self._opened[name] = conform_to_schema(
                    source, INPUT_SCHEMAS[name], name
                )
            else:
                self._opened[name] = source.read(self.spark, INPUT_SCHEMAS[name])
        return self._opened[name]

    def check(self, *names: str) -> Tables:
        """Load and validate the named inputs in parallel, so the job fails fast on a bad one."""
        pending_names = [name for name in names if name not in self._opened]
        with ThreadPoolExecutor(max_workers=len(SCHEMAS)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(self.__getitem__), name
                )
                for name in pending_names
            ]
        for future in futures:
            future.result()
        return self

    def are_parquet_files(self, *names: str) -> bool:
        """Return whether all named inputs are Parquet files, whose reads are repeatable."""
        return all(isinstance(self._sources[name], ParquetFiles) for name in names)

    def require_outside(self, *output_paths: str) -> None:
        """Raise if an output would overwrite an input's files or be written among them."""
        for name, source in self._sources.items():
            for output_path in (SharedPath(self.spark, path) for path in output_paths):
                if isinstance(source, DataFrame):
                    input_paths, conflicts_with = (
                        input_folders(source),
                        output_path.holds,
                    )
                else:
                    input_paths, conflicts_with = (
                        source.locations(self.spark),
                        output_path.overlaps,
                    )
                if any(
                    conflicts_with(SharedPath(self.spark, path)) for path in input_paths
                ):
                    raise ValueError(
                        f"The output {output_path} overlaps the input {name}"
                    )

    def output_folder(self, folder: str | None, prefix: str) -> str:
        """Validate that `folder` overlaps no input and return it. Default to a new work folder."""
        if not folder:
            return work_folder(self.spark, prefix)
        self.require_outside(folder)
        return folder

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named inputs replaced by the given DataFrames."""
        tables = Tables(self.spark, {**self._sources, **overrides})
        tables._opened = {
            name: df for name, df in self._opened.items() if name not in overrides
        }
        return tables

    def code_list(self, name: str) -> DataFrame:
        """Return one list from `code_lists`, with its key columns and label as `<name>_name`."""
        codes_df = self["code_lists"].filter(col("list_name") == name)
        return codes_df.selectExpr(*CODE_LIST_KEYS[name], f"label AS {name}_name")
