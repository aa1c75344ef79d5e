"""Report writers and the marker file that triggers a dashboard refresh."""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession

from gridorders.storage import PARQUET_CODEC, SharedPath, input_folders

log = logging.getLogger(__name__)

# Matches Parquet part files, _SUCCESS, their checksums, and _temporary from an interrupted write.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"(\.)?(part-\d{5,}-[0-9a-f-]{36}[.-]c\d{3,}(\.\w+)?\.parquet|_SUCCESS)(?(1)\.crc)|_temporary"
)


@contextmanager
def logged_stage(name: str) -> Iterator[None]:
    """Log the start, outcome and elapsed time of a stage. Exceptions are re-raised."""
    start_time = time.monotonic()
    log.info("%s: started", name)
    try:
        yield
    except BaseException:
        log.error("%s: failed after %.1f s", name, time.monotonic() - start_time)
        raise
    log.info("%s: done in %.1f s", name, time.monotonic() - start_time)


def require_safe_overwrite(
    spark: SparkSession, folder: str, *partition_by: str
) -> None:
    """Raise if `folder` contains anything but Spark output, so a typo cannot delete other data."""
    path = SharedPath(spark, folder)
    for name in path.entries():
        if partition_by and name.startswith(f"{partition_by[0]}="):
            require_safe_overwrite(spark, f"{folder}/{name}", *partition_by[1:])
        elif not _SPARK_OUTPUT_PATTERN.fullmatch(name) or str(path).endswith(
            f"/{name}"
        ):
            raise ValueError(
                f"{folder} holds {name}, which is not part of an earlier output"
            )


def write_parquet(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write `df` to `folder` as Parquet, overwriting any previous output, and read it back."""
    output_path = SharedPath(df.sparkSession, folder)
    if output_path.exists():
        for input_path in input_folders(df):
            if output_path.holds(SharedPath(df.sparkSession, input_path)):
                raise ValueError(f"The output {folder} overlaps the input {input_path}")
    require_safe_overwrite(df.sparkSession, folder, *partition_by)
    df.write.parquet(
        folder,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        compression=PARQUET_CODEC,
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class RefreshMarker:
    """An empty marker file that tells the dashboard that all reports are complete.

    While reports are being written, the marker is renamed to a hidden file in the same folder. A
    single rename restores it, so a watcher never sees a partially created file, and the same file
    is reused across runs.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._shown = SharedPath(spark, path)
        folder, _, name = str(self._shown).rpartition("/")
        self._hidden = SharedPath(spark, f"{folder}/.{name}.withdrawn")

    def is_present(self) -> bool:
        return self._shown.is_empty_file()

    def withdraw(self) -> None:
        if self.is_present():
            self._shown.rename_to(self._hidden)
        elif self._shown.exists():
            raise ValueError(
                f"{self._shown} is not an empty file, so it cannot be the marker"
            )

    def show(self) -> None:
        self._hidden.create_empty_file()
        self._hidden.rename_to(self._shown)


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if any output path equals or contains another."""
    for outer, inner in permutations([SharedPath(spark, path) for path in paths], 2):
        if outer.holds(inner):
            raise ValueError(f"The outputs {outer} and {inner} overlap")


def publish_with_marker(
    spark: SparkSession,
    outputs: Mapping[str, DataFrame],
    marker_path: str,
    after_write: Callable[[str], None] | None = None,
) -> dict[str, DataFrame]:
    """Write each DataFrame to its folder, publish the marker, and return the outputs read back.

    The marker is hidden before the first write, so an interrupted run never signals a mix of old
    and new reports, and a rerun is enough to recover. `after_write` is called with each folder
    once it has been written.
    """
    require_disjoint_paths(spark, *outputs, marker_path)
    for folder in outputs:
        require_safe_overwrite(spark, folder)
    marker = RefreshMarker(spark, marker_path)
    marker.withdraw()
    written_dfs = {}
    for folder, df in outputs.items():
        with logged_stage(f"write {folder}"):
            written_dfs[folder] = write_parquet(df, folder)
        if after_write:
            after_write(folder)
    with logged_stage("signal the refresh"):
        marker.show()
    return written_dfs
