"""Shared input, checkpointing and restart logic for the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.sinks.stored_table import VersionedTable
from gridorders.sources.schemas import (
    ID,
    NUMBER,
    SCHEMAS,
    TEXT,
    TIME,
    Schema,
    conform_to_schema,
    to_ddl,
)
from gridorders.storage import SharedPath

# Per-type defaults for columns missing from a file. These values never occur in real data.
_MISSING_COLUMN_SENTINELS = {
    ID: "-9223372036854775783L",
    NUMBER: "-1.2345678987654321E-300D",
    TEXT: "'absent 6f1c0d52-3b7e-4a19-9c58-e2d47ab01f36'",
    TIME: "TIMESTAMP_NTZ '1601-02-03 04:05:06.070809'",
}


def _with_sentinel_defaults(schema: Schema) -> StructType:
    fields = StructType.fromDDL(to_ddl(schema))
    for field in fields:
        field.metadata = {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[schema[field.name]]
        }
    return fields


def _require_all_columns(schema: Schema) -> Column:
    """Select the schema's columns, failing the task with the file path if any are missing.

    Uses a generator function (`inline`) so that later filters cannot be pushed below the check.
    """
    checks = (
        f"if({name} <=> {_MISSING_COLUMN_SENTINELS[dtype]}, '{name}', NULL)"
        for name, dtype in schema.items()
    )
    missing_columns = f"concat_ws(', ', {', '.join(checks)})"
    error_expr = f"raise_error(_metadata.file_path || ' lacks the columns ' || {missing_columns})"
    row = struct(
        *(col(name).alias(name, metadata={"checked": True}) for name in schema)
    )
    return inline(
        when(expr(missing_columns) == "", array(row)).otherwise(expr(error_expr))
    )


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in `path`, using the schema of input `table_name`.

    A file with a missing column fails its batch before anything is committed, and the error names
    the file. The stream can be resumed once the file is replaced with a complete one.
    """
    schema = SCHEMAS[table_name]
    if any(entry.endswith(".parquet") for entry in SharedPath(spark, path).entries()):
        sample_df = spark.read.parquet(path)
        conform_to_schema(sample_df, schema, min(sample_df.inputFiles()))
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    # By default Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(maxFileAge="36500d", **rate_limit)
    stream_df = reader.schema(_with_sentinel_defaults(schema)).parquet(path)
    return stream_df.select(_require_all_columns(schema))


class StreamingJob(ABC):
    """Base class for jobs that maintain a table in `path`/table and checkpoint to `path`/progress.

    Each micro-batch makes one commit, versioned by its batch ID. If the job stops between that
    commit and Spark's checkpoint, the replayed batch is detected and skipped.
    """

    # Streaming inputs are passed to `start`; static inputs are passed to the constructor.
    inputs: Sequence[str]
    static_inputs: Sequence[str] = ()

    # Schema and key columns of the target table.
    schema: Schema
    keys: Sequence[str]

    def __init__(
        self, spark: SparkSession, path: str, config: ReportConfig = YEAR_END_2025
    ) -> None:
        self.config = config
        self.table = VersionedTable(spark, f"{path}/table", self.schema, self.keys)
        self._progress = f"{path}/progress"

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the stream whose micro-batches are passed to `merge`."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, version: int) -> None:
        """Merge `batch_df` into the table and commit the changes as `version`."""

    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""
        return self.table.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger at the interval `every`, e.g. '5 minutes'."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams).writeStream.outputMode("update").trigger(**trigger)
        )
        return writer.foreachBatch(self._apply).start(checkpointLocation=self._progress)

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_applied(batch_id):
            # A stateful stream saves its state only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.merge(batch_df, batch_id)
