"""Shared storage utilities: file operations, work folders and reliable checkpoints."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Order and text tables are about a third smaller with zstd than with Spark's default codec.
PARQUET_CODEC = "zstd"

type Saver = Callable[[DataFrame], DataFrame]


class SharedPath:
    """A path on a Hadoop-compatible file system, such as HDFS, object storage or a network share."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_empty_file(self) -> bool:
        return self._fs.isFile(self._path) and self.size() == 0

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def holds(self, other: SharedPath) -> bool:
        """Return whether `other` is this path or one of its descendants."""
        return f"{other}/".startswith(str(self).rstrip("/") + "/")

    def overlaps(self, other: SharedPath) -> bool:
        return self.holds(other) or other.holds(self)

    def entries(self) -> dict[str, int]:
        """Map each folder entry's name to its size. The result is empty for a missing folder."""
        if not self.exists():
            return {}
        return {
            status.getPath().getName(): status.getLen()
            for status in self._fs.listStatus(self._path)
        }

    def create_empty_file(self) -> None:
        self._fs.create(self._path, True).close()

    def create_file(self, content: bytes) -> None:
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def rename_to(self, target: SharedPath) -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Cannot rename {self} to {target}")


def input_folders(rows: DataFrame) -> set[str]:
    """Return the parent folders of the DataFrame's input files."""
    return {unquote(uri.rpartition("/")[0]) for uri in rows.inputFiles()}


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below the one that the cluster names in `spark.checkpoint.dir`.

    Only a session on a single machine may fall back to a temporary folder, which lasts as long as
    the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not current_dir or not SharedPath(spark, configured_dir).holds(
            SharedPath(spark, current_dir)
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="gridorders-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for output with no explicit destination."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_storage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark session config value for the duration of the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    """Write `rows` as Parquet and read it back. Upstream shuffle files are removed immediately."""
    spark = rows.sparkSession
    with session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(folder, compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(folder)


def save_pass(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing `rows` as Parquet in shared storage, deleted on application exit.

    Unlike a checkpoint, Parquet supports column pruning and has accurate size statistics. A
    checkpoint inherits the plan's size estimate, which every join multiplies until planning stalls.
    """
    folder = SharedPath(rows.sparkSession, work_folder(rows.sparkSession, "pass"))
    saved_df = _write_and_read_back(rows, str(folder))
    folder._fs.deleteOnExit(folder._path)
    return saved_df


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Saver]:
    """Yield a function like `save_pass` whose tables are deleted when the block exits."""
    folder = SharedPath(spark, work_folder(spark, "scratch"))
    try:
        yield lambda rows: _write_and_read_back(rows, f"{folder}/{uuid.uuid4().hex}")
    finally:
        folder._fs.delete(folder._path, True)
