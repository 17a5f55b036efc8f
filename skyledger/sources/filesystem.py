"""Hadoop FileSystem wrappers for operations that the PySpark API does not expose."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def join_path(location: str, *parts: str) -> str:
    """Append path components to ``location``."""
    return "/".join([str(location).rstrip("/"), *parts])


def name_of(location: str) -> str:
    """Return the basename of a path."""
    return str(location).rstrip("/").rpartition("/")[2]


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted files and directories that match a path or Hadoop glob pattern."""
    fs, path = _resolve(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether anything matches a path or Hadoop glob pattern."""
    fs, path = _resolve(spark, pattern)
    return bool(fs.globStatus(path))


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a directory."""
    fs, path = _resolve(spark, location)
    return fs.isDirectory(path)


def has_content(spark: SparkSession, pattern: str) -> bool:
    """Like ``exists``, but return False for an empty directory."""
    return exists(
        spark, join_path(pattern, "*") if is_folder(spark, pattern) else pattern
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating parent directories. ``target`` must not exist."""
    fs, path = _resolve(spark, target)
    if fs.exists(path):
        raise FileExistsError(target)
    fs.mkdirs(path.getParent())
    if not fs.rename(_resolve(spark, source)[1], path):
        raise OSError(f"cannot move {source} to {target}")


def move_single_part_file(spark: SparkSession, folder: str, target: str) -> None:
    """Move the single Spark part file in ``folder`` to ``target``, which must not exist."""
    fs, path = _resolve(spark, folder)
    if fs.getScheme() == "file":
        # Use the raw file system so the hidden checksum file is not moved with the output.
        fs = fs.getRawFileSystem()
    files = [status.getPath() for status in fs.listStatus(path)]
    [part_file] = [file for file in files if file.getName().startswith("part-")]
    if not fs.rename(part_file, _resolve(spark, target)[1]):
        raise OSError(f"cannot move {part_file.toString()} to {target}")


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, path = _resolve(spark, location)
    fs.create(path, False).close()


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a directory under ``parent`` that Hadoop deletes when the application exits."""
    location = join_path(parent, f"skyledger-{uuid.uuid4().hex}")
    fs, path = _resolve(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location
