"""Datasets stored as plain files at a fixed path, readable by any tool.

Writes are staged in a hidden work directory next to the dataset and committed by renaming the
staging directory to ``ready`` (overwrite) or ``adding`` (append). Only then are files promoted::

    clean/part-00000-....csv            the dataset
    _clean.work/staged-3f9a1c2e/        an in-progress or interrupted write
    _clean.work/retired-b81d07aa/       a superseded copy

An uncommitted write leaves the dataset unchanged. If a job fails during promotion, the library's
readers find the files in the work directory, and the next write completes the move. Nothing is
deleted: ``retired`` lists the paths that are safe to clean up. A dataset supports one writer at a
time and requires a file system with atomic directory renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.sources import filesystem
from skyledger.sources.filesystem import join_path, name_of
from skyledger.sources.formats import PARQUET, FileFormat
from skyledger.sources.scratch import run_with_row_count

_READY, _ADDING = "ready", "adding"
_VISIBLE_FILES_GLOB = "[^_.]*"

WriteValidator = Callable[[DataFrame, int], None]


class ForeignFilesError(FileExistsError):
    """Raised when a write target contains files or directories that are not part of the dataset."""


def _work_folder(location: str) -> str:
    parent, separator, name = str(location).rstrip("/").rpartition("/")
    return f"{parent}{separator}_{name}.work"


def new_work_path(location: str, prefix: str) -> str:
    """Return a unique path in the work directory for ``location``."""
    return join_path(_work_folder(location), f"{prefix}-{uuid.uuid4().hex[:8]}")


def promote_staged(
    spark: SparkSession, staged_path: str, target_path: str, retired_path: str
) -> None:
    """Move staged output to ``target_path``, first moving any existing data to ``retired_path``."""
    if filesystem.exists(spark, target_path):
        filesystem.move(spark, target_path, retired_path)
    filesystem.move(spark, staged_path, target_path)


def resolve_data_paths(spark: SparkSession, location: str) -> list[str]:
    """Return the paths to read for a dataset, file or glob pattern, or an empty list if absent."""
    ready_path, adding_path = (
        join_path(_work_folder(location), name) for name in (_READY, _ADDING)
    )
    if filesystem.exists(spark, ready_path):
        return [ready_path]
    return [
        path for path in (location, adding_path) if filesystem.has_content(spark, path)
    ]


def require_data_paths(
    spark: SparkSession, location: str, description: str
) -> list[str]:
    """Like ``resolve_data_paths``, but raise ``FileNotFoundError`` if no paths are found."""
    paths = resolve_data_paths(spark, location)
    if not paths:
        raise FileNotFoundError(f"no {description} at {location}")
    return paths


@dataclass(frozen=True)
class Dataset:
    """Files with a common schema, written by any tool. A missing dataset reads as empty."""

    spark: SparkSession
    location: str
    schema: StructType
    file_format: FileFormat = PARQUET

    def exists(self) -> bool:
        """Return whether the dataset has any files, even if they contain no rows."""
        return bool(resolve_data_paths(self.spark, self.location))

    def read(self) -> DataFrame:
        """Read the current rows. The DataFrame is valid until the dataset is overwritten."""
        return self.file_format.read(
            self.spark, self.schema, resolve_data_paths(self.spark, self.location)
        )

    def retired(self) -> list[str]:
        """List the paths of superseded copies, which are no longer read."""
        return filesystem.glob(
            self.spark, join_path(_work_folder(self.location), "retired-*")
        )

    def replace(self, df: DataFrame, check: WriteValidator | None = None) -> int:
        """Overwrite the dataset with ``df`` and return the number of rows written.

        ``check`` receives the data read back from staging and the number of rows written. If it
        raises, the dataset is left unchanged.
        """
        for name in map(
            name_of,
            filesystem.glob(self.spark, join_path(self.location, _VISIBLE_FILES_GLOB)),
        ):
            if "=" not in name and f".{self.file_format.name}" not in name:
                raise ForeignFilesError(
                    f"{name} in {self.location} is not part of the dataset"
                )
        return self._write(df, _READY, check)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` without rewriting existing files and return the number of rows written.

        If the location is a single file, it becomes a same-named directory containing that file.
        """
        if filesystem.exists(
            self.spark, join_path(self.location, _VISIBLE_FILES_GLOB, "*")
        ):
            raise ForeignFilesError(
                f"{self.location} has subfolders, whose rows would go unread"
            )
        return self._write(df, _ADDING, None)

    def finish_move(self) -> None:
        """Promote committed files into the dataset, including any left by an interrupted job."""
        spark, location = self.spark, self.location
        ready_path, adding_path = (
            join_path(_work_folder(location), name) for name in (_READY, _ADDING)
        )
        if filesystem.exists(spark, ready_path):
            promote_staged(
                spark, ready_path, location, new_work_path(location, "retired")
            )
        if filesystem.exists(spark, adding_path):
            if filesystem.exists(spark, location) and not filesystem.is_folder(
                spark, location
            ):
                filesystem.move(
                    spark, location, join_path(adding_path, name_of(location))
                )
            for entry in filesystem.glob(spark, join_path(adding_path, "*")):
                if name_of(entry) != "_SUCCESS":
                    filesystem.move(spark, entry, join_path(location, name_of(entry)))
            filesystem.move(spark, adding_path, new_work_path(location, "retired"))

    def _write(
        self, df: DataFrame, commit_dir_name: str, check: WriteValidator | None
    ) -> int:
        staged_path = new_work_path(self.location, "staged")
        write = partial(self.file_format.write, folder=staged_path)
        _, row_count = run_with_row_count(write, df.select(*self.schema.names))
        if check:
            check(
                self.file_format.read(self.spark, self.schema, [staged_path]), row_count
            )
        self.finish_move()
        filesystem.move(
            self.spark,
            staged_path,
            join_path(_work_folder(self.location), commit_dir_name),
        )
        self.finish_move()
        return row_count
