"""A keyed, merge-on-read Parquet table that supports upserts and deletes without full rewrites."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from gridorders.operators.joins import (
    lookup,
    bloom_semi_join,
    build_pushdown_filter,
    bloom_anti_join,
)
from gridorders.operators.rows import latest_per_key
from gridorders.sources.schemas import ID, Schema, to_ddl
from gridorders.storage import PARQUET_CODEC, SharedPath

_PART_NAME = re.compile(r"versions-(?P<first>\d+)-to-(?P<last>\d+)-[0-9a-f]+")
_COMMITTED, _NOTE = "_COMMITTED", "_NOTE"


class _Part(NamedTuple):
    """A subfolder containing the changes for versions `first` through `last`."""

    first: int
    last: int
    folder: str


class VersionedTable:
    """A versioned, single-writer table with one row per key, stored in `folder`.

    Each version writes only its changed rows to a new subfolder, which becomes visible once its
    commit marker exists. A failed write therefore leaves the previous state readable, nothing is
    overwritten, and replaying the latest version is a no-op. Readers merge the deltas onto the
    base part, the oldest subfolder, which contains most of the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Schema,
        keys: Sequence[str],
        max_change_parts: int = 8,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._columns = list(schema)
        self._stored_schema = {**schema, "_version": ID, "_deleted": "boolean"}
        self._keys = list(keys)
        self._max_change_parts = max_change_parts

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((part.last for part in self._live_parts()), default=-1)

    def has_applied(self, version: int) -> bool:
        """Return whether `version` is the latest commit, as when a restart replays a batch."""
        current_version = self.version()
        if version < current_version:
            raise ValueError(
                f"{self._folder} is already at version {current_version}, beyond {version}"
            )
        return version == current_version

    def note(self) -> str | None:
        """Return the note committed with the latest version, if any."""
        parts = self._live_parts()
        note_path = (
            SharedPath(self._spark, f"{parts[-1].folder}/{_NOTE}") if parts else None
        )
        return note_path.read_text() if note_path and note_path.exists() else None

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._undeleted(self._overlay(self._live_parts()))

    def read_wide(self) -> DataFrame:
        """Return the same rows as `read`, optimised for wide tables with many changes.

        Superseded entries are identified from keys and versions alone. A full row is shuffled only
        if the Bloom filters cannot tell whether it is current or superseded.
        """
        entries_df = self.entries()
        join_keys = [*self._keys, "_version"]
        latest_version = (
            F.max("_version").over(Window.partitionBy(*self._keys)).alias("_newest")
        )
        versions_df = entries_df.select(*join_keys, latest_version)
        current_df, superseded_df = (
            versions_df.filter(f"_version {op} _newest") for op in "=<"
        )
        ambiguous_df = bloom_semi_join(
            bloom_semi_join(entries_df, superseded_df, join_keys), current_df, join_keys
        )
        false_positives_df = lookup(
            ambiguous_df, superseded_df, join_keys, "left_anti", match_nulls=True
        )
        return self._undeleted(
            bloom_anti_join(entries_df, superseded_df, join_keys).unionByName(
                false_positives_df
            )
        )

    def entries(self) -> DataFrame:
        """Return all stored entries, including superseded ones, with `_version` and `_deleted`."""
        return self._scan(self._live_parts())

    def rows_matching(
        self, keys_df: DataFrame, condition: Column | None = None
    ) -> DataFrame:
        """Return the current rows that match `keys_df`, which has a subset of the key columns.

        The files are scanned once. They are sorted by key, so predicate pushdown can skip most of
        them using the first column of `keys_df`, if it is a bigint, and `condition`. Rows must also
        satisfy `condition`, and once a row does, all its later versions must satisfy it too.
        """
        join_keys = keys_df.columns
        entries_df = self._scan(self._live_parts())
        if self._stored_schema[join_keys[0]] == ID and self.version() >= 0:
            entries_df = entries_df.filter(build_pushdown_filter(keys_df, join_keys[0]))
        if condition is not None:
            entries_df = entries_df.filter(condition)
        matched_df = lookup(
            entries_df, keys_df.distinct(), join_keys, "left_semi", match_nulls=True
        )
        return self._undeleted(latest_per_key(matched_df, self._keys, ["_version"]))

    def upsert(self, version: int, df: DataFrame) -> None:
        """Insert or update rows by key. `df` must contain one row per key."""
        self.commit(version, df.withColumn("_deleted", lit(False)))

    def replace(
        self,
        version: int,
        old_df: DataFrame,
        new_df: DataFrame,
        note: str | None = None,
    ) -> None:
        """Replace stored rows `old_df` with `new_df`, writing only inserts, updates and deletes."""
        join_sides = (
            df.select(*self._keys, struct(*self._columns).alias(name))
            for name, df in (("_old", old_df), ("_new", new_df))
        )
        diff_df = lookup(*join_sides, self._keys, "full", match_nulls=True).filter(
            "NOT (_old <=> _new)"
        )
        changes_df = diff_df.selectExpr(
            "coalesce(_new, _old) AS entry", "_new IS NULL AS _deleted"
        )
        self.commit(version, changes_df.select("entry.*", "_deleted"), note)

    def commit(
        self, version: int, changes_df: DataFrame, note: str | None = None
    ) -> None:
        """Commit one change per key: an upsert, or a delete where `_deleted` is true."""
        if not self.has_applied(version):
            sorted_df = changes_df.sortWithinPartitions(*self._keys)
            self._write(
                sorted_df.withColumn("_version", lit(version)), version, version, note
            )
            self._compact()

    def unused_folders(self) -> list[str]:
        """List compacted or uncommitted subfolders, safe to delete while the table is not in use."""
        live_parts = self._live_parts()
        return [part.folder for part in self._all_parts() if part not in live_parts]

    def _all_parts(self) -> list[_Part]:
        return [
            _Part(int(match["first"]), int(match["last"]), f"{self._folder}/{name}")
            for name in SharedPath(self._spark, self._folder).entries()
            if (match := _PART_NAME.fullmatch(name))
        ]

    def _live_parts(self) -> list[_Part]:
        """Return the committed parts not superseded by compaction, oldest first."""
        live_parts: list[_Part] = []
        for part in sorted(
            self._all_parts(), key=lambda part: (-part.last, part.first)
        ):
            is_superseded = live_parts and part.last >= live_parts[0].first
            if (
                not is_superseded
                and SharedPath(self._spark, f"{part.folder}/{_COMMITTED}").exists()
            ):
                live_parts.insert(0, part)
        return live_parts

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        reader = self._spark.read.schema(to_ddl(self._stored_schema))
        entries_df = reader.parquet(*(part.folder for part in parts))
        return entries_df if parts else entries_df.limit(0)

    def _overlay(self, parts: Sequence[_Part]) -> DataFrame:
        """Return the latest entry per key, including tombstones. Only the deltas are sorted."""
        base_df = self._scan(parts[:1])
        if len(parts) <= 1:
            return base_df
        changes_df = self._scan(parts[1:])
        changed_keys_df = changes_df.select(*self._keys)
        unchanged_df = lookup(
            base_df, changed_keys_df, self._keys, "left_anti", match_nulls=True
        )
        if len(parts) > 2:
            changes_df = latest_per_key(changes_df, self._keys, ["_version"])
        return unchanged_df.unionByName(changes_df)

    def _undeleted(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.filter("NOT _deleted").selectExpr(*self._columns)

    def _write(
        self,
        entries_df: DataFrame,
        first_version: int,
        last_version: int,
        note: str | None,
    ) -> None:
        folder = f"{self._folder}/versions-{first_version}-to-{last_version}-{uuid.uuid4().hex[:12]}"
        cast_exprs = (
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in self._stored_schema.items()
        )
        entries_df.selectExpr(*cast_exprs).write.parquet(
            folder, compression=PARQUET_CODEC
        )
        if note:
            SharedPath(self._spark, f"{folder}/{_NOTE}").create_file(note.encode())
        SharedPath(self._spark, f"{folder}/{_COMMITTED}").create_empty_file()

    def _compact(self) -> None:
        """Merge the newest parts once there are more than `max_change_parts` deltas.

        An older part is included only if it is not much larger than the newer parts combined, so a
        small batch never triggers a rewrite of a large base part.
        """
        parts = self._live_parts()
        if len(parts) - 1 <= self._max_change_parts:
            return
        sizes = [SharedPath(self._spark, part.folder).size() for part in parts]
        start_index = len(parts) - 2
        while start_index > 0 and sizes[start_index - 1] <= 4 * sum(
            sizes[start_index:]
        ):
            start_index -= 1
        merged_df = self._overlay(parts[start_index:])
        if start_index == 0:
            merged_df = merged_df.filter("NOT _deleted")
        self._write(
            merged_df.orderBy(*self._keys),
            parts[start_index].first,
            parts[-1].last,
            self.note(),
        )
