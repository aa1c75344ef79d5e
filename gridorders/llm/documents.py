"""Helpers for reading document columns and running this package's code on executors."""

from __future__ import annotations

import io
import os
import zipfile
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from gridorders.llm.arrays import Batches
from gridorders.storage import SharedPath, work_folder

# Bytes of text that a task processes per batch.
BATCH_BYTES = 2 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = "gridorders-tasks.zip"


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def text_bytes() -> Column:
    """Return the `text` column cast to binary, with nulls replaced by empty bytes."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def doc_key() -> Column:
    """Hash id and text into a non-null 64-bit key to distinguish rows with null or duplicate ids."""
    return xxhash64(doc_id(), text_bytes()).alias("doc_key")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file to all executors. Its size does not depend on the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they need not install it."""
    sc = spark.sparkContext
    if any(path.endswith(_ARCHIVE_NAME) for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    archive_path = SharedPath(spark, f"{work_folder(spark, 'code')}/{_ARCHIVE_NAME}")
    archive_path.create_file(buffer.getvalue())
    sc.addPyFile(str(archive_path))


def run_frugally[T](task: Callable[..., T], *arguments: object, **options: object) -> T:
    """Run `task` in a worker, with an Arrow memory pool that releases freed memory to the OS.

    The default pool retains the peak memory of earlier tasks, and workers are reused across tasks.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    pa.default_memory_pool().release_unused()
    return task(*arguments, **options)


def map_batches(
    df: DataFrame, task: Callable[..., Batches], schema: str, **options
) -> DataFrame:
    """Run `task(batches, **options)`, a function from this package, on each partition of `df`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(partial(run_frugally, task, **options), schema)


def map_columns(
    spark: SparkSession,
    task: Callable[..., pa.Array],
    return_type: str,
    *columns: Column | str,
) -> Column:
    """Apply `task`, a function from this package, to batches of `columns` as an Arrow UDF."""
    ship_library(spark)

    def compute(*arrays: pa.Array) -> pa.Array:
        return run_frugally(task, *arrays)

    return arrow_udf(compute, return_type)(*columns)
