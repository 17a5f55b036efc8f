"""Versioned internal tables with atomic writes on any file system.

Each write creates a directory under the next version number and commits by adding a marker file::

    location/00000001/full.6.3f9a1c2e/_COMMITTED
    location/00000002/more.7.b81d07aa/_COMMITTED

A table consists of its latest snapshot (``full``) and subsequent appends (``more``). Directory
names also record the last applied streaming batch ID. Version numbers are contiguous, so the latest
is found by binary search and writes never list the table's history.

An interrupted write leaves an uncommitted directory that readers ignore, and a job can read a table
while writing its next version. Nothing is deleted: ``superseded`` lists the paths that are safe to
clean up. A table supports one writer at a time.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.sources import filesystem
from skyledger.sources.filesystem import join_path
from skyledger.sources.formats import PARQUET
from skyledger.sources.scratch import run_with_row_count

_COMMIT_MARKER = "_COMMITTED"
_FULL, _MORE = "full", "more"
_NO_BATCH_ID = -1


@dataclass(frozen=True)
class TableVersion:
    """The directory and metadata of a single table write."""

    folder: str
    number: int
    is_full: bool
    last_batch: int

    @classmethod
    def at(cls, folder: str) -> TableVersion:
        """Parse version metadata from a directory path."""
        _, version_number, name = folder.rsplit("/", 2)
        write_mode, last_batch_id, _ = name.split(".")
        return cls(folder, int(version_number), write_mode == _FULL, int(last_batch_id))


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table with a fixed schema. A table with no commits reads as empty."""

    spark: SparkSession
    location: str
    schema: StructType

    def versions(self) -> list[TableVersion]:
        """Return the versions that make up the current table state, oldest first."""
        active_versions, version = [], self._latest()
        while version:
            active_versions.append(version)
            version = None if version.is_full else self._committed(version.number - 1)
        return active_versions[::-1]

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._latest() is not None

    def superseded(self) -> list[str]:
        """List the directories of overwritten versions and of failed writes that were retried.

        Their numbered parent directories must be kept, even if empty.
        """
        active_versions = self.versions()
        latest_number = active_versions[-1].number if active_versions else 0
        version_dirs = filesystem.glob(
            self.spark, join_path(self.location, "[0-9]*", "*.*.*")
        )
        inactive_versions = set(map(TableVersion.at, version_dirs)).difference(
            active_versions
        )
        return sorted(
            version.folder
            for version in inactive_versions
            if version.number <= latest_number
        )

    def read(self, versions: list[TableVersion] | None = None) -> DataFrame:
        """Read the current table or the given ``versions``, isolated from later writes."""
        selected_versions = self.versions() if versions is None else versions
        return PARQUET.read(
            self.spark, self.schema, [version.folder for version in selected_versions]
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Append ``df`` and return the number of rows written. Replayed batches are skipped."""
        return self._write(df, _MORE, batch_id)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        return self._write(df, _FULL, batch_id)

    def _numbered(self, version_number: int) -> str:
        return join_path(self.location, f"{version_number:08d}")

    def _committed(self, version_number: int) -> TableVersion | None:
        markers = filesystem.glob(
            self.spark, join_path(self._numbered(version_number), "*", _COMMIT_MARKER)
        )
        return (
            TableVersion.at(markers[0].removesuffix(f"/{_COMMIT_MARKER}"))
            if markers
            else None
        )

    def _latest(self) -> TableVersion | None:
        def is_unused(version_number: int) -> bool:
            return not filesystem.exists(self.spark, self._numbered(version_number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        latest_number = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_unused)
            - 1
        )
        # Only the highest version number can be uncommitted.
        return (
            self._committed(latest_number) or self._committed(latest_number - 1)
            if latest_number
            else None
        )

    def _write(self, df: DataFrame, write_mode: str, batch_id: int | None) -> int:
        latest = self._latest()
        latest_number, last_batch_id = (
            (latest.number, latest.last_batch) if latest else (0, _NO_BATCH_ID)
        )
        if batch_id is not None:
            if batch_id <= last_batch_id:
                return 0
            last_batch_id = batch_id
        version_dir = join_path(
            self._numbered(latest_number + 1),
            f"{write_mode}.{last_batch_id}.{uuid.uuid4().hex[:8]}",
        )
        write = partial(PARQUET.write, folder=version_dir)
        _, row_count = run_with_row_count(write, df.select(*self.schema.names))
        filesystem.create_marker(self.spark, join_path(version_dir, _COMMIT_MARKER))
        return row_count
