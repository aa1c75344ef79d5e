"""Sources for manually maintained .xlsx workbooks, parsed in parallel on the executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridorders.sources import sheet_cells
from gridorders.sources.schemas import TEXT, Schema, to_ddl
from gridorders.storage import SharedPath

# Exclude names starting with '~', which are lock files for open workbooks.
WORKBOOK_GLOB = "[!~]*.[xX][lL][sS][xX]"
_MACOS_METADATA = "._"

# Pickle the parser by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sheet_cells)


def _read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Load the workbooks at `path` as binary files. Raise if Spark skips an empty or hidden one."""
    files_df = spark.read.format("binaryFile").load(path, pathGlobFilter=WORKBOOK_GLOB)
    loaded_names = {unquote(uri.rpartition("/")[2]) for uri in files_df.inputFiles()}
    for name, size in SharedPath(spark, path).entries().items():
        is_workbook = fnmatchcase(name, WORKBOOK_GLOB) and not name.startswith(
            _MACOS_METADATA
        )
        if is_workbook and not (size and name in loaded_names):
            reason = (
                "Spark hides such names, so rename it" if size else "the file is empty"
            )
            raise ValueError(f"Cannot read the workbook {name} in {path}: {reason}")
    if not loaded_names:
        raise ValueError(f"There is no .xlsx workbook in {path}")
    return files_df


def scan_spreadsheet(
    spark: SparkSession, path: str, column_names: Sequence[str]
) -> DataFrame:
    """Read the first sheet of a workbook, or of every workbook in a folder, as string columns.

    Header and blank rows are skipped, and `column_names` are assigned by position. An unreadable
    workbook, or a folder with no workbooks, fails the job with an error that names it.
    """

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                try:
                    sheet_rows = sheet_cells.read_first_sheet_rows(
                        content.as_py(), len(column_names)
                    )
                    data_rows = list(islice(sheet_rows, 1, None))
                except Exception as error:
                    raise ValueError(
                        f"Cannot read the workbook {file_path}: {error}"
                    ) from error
                if data_rows:
                    columns = [
                        pa.array(column, pa.string()) for column in zip(*data_rows)
                    ]
                    yield pa.RecordBatch.from_arrays(columns, list(column_names))

    files_df = _read_workbook_files(spark, path).select("path", "content")
    return files_df.mapInArrow(
        parse_workbooks, to_ddl(dict.fromkeys(column_names, TEXT))
    )


@dataclass(frozen=True)
class Workbooks:
    """A source backed by a workbook or a folder of workbooks, with columns in schema order."""

    path: str

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        raw_df = scan_spreadsheet(spark, self.path, list(schema))
        return raw_df.select(*(col(name).cast(dtype) for name, dtype in schema.items()))

    def locations(self, spark: SparkSession) -> list[str]:
        return [self.path]
