"""Read and write JSON results, with one dataset or array file per result under a base path."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.results import RESULT_SPECS
from skyledger.session import run_concurrently
from skyledger.sources import filesystem
from skyledger.sources.datasets import (
    Dataset,
    resolve_data_paths,
    promote_staged,
    new_work_path,
)
from skyledger.sources.filesystem import join_path
from skyledger.sources.formats import JSON, empty_dataframe
from skyledger.sources.scratch import run_with_row_count


def _write_concurrently(
    results: Mapping[str, DataFrame], write: Callable[[str, DataFrame], int]
) -> dict[str, int]:
    if not results:
        return {}
    spark = next(iter(results.values())).sparkSession
    return run_concurrently(spark, lambda name: write(name, results[name]), results)


def write_results_json(
    results: Mapping[str, DataFrame], location: str
) -> dict[str, int]:
    """Overwrite each result's JSON Lines dataset and return the record counts."""

    def write(name: str, df: DataFrame) -> int:
        dataset = Dataset(
            df.sparkSession, join_path(location, name), RESULT_SPECS[name].schema, JSON
        )
        return dataset.replace(df)

    return _write_concurrently(results, write)


def _to_json_array_lines(name: str, df: DataFrame) -> DataFrame:
    """Serialize ``df`` as the lines of a JSON array in a single partition.

    The output has one line per record, sorted by key, followed by a line with the closing bracket.
    """
    record = F.to_json(F.struct(*RESULT_SPECS[name].schema.names))
    position = F.monotonically_increasing_id()
    records = df.orderBy(*RESULT_SPECS[name].keys).select(
        position.alias("place"), record.alias("line")
    )
    closing_line = df.sparkSession.range(1, numPartitions=1).select(
        F.lit((1 << 63) - 1), F.lit("]")
    )
    lines = records.union(closing_line).repartition(1).sortWithinPartitions("place")
    is_first = F.monotonically_increasing_id() == 0
    prefix = F.when(is_first, "[").when(F.col("line") == "]", "").otherwise(",")
    return lines.select(F.concat(prefix, "line"))


def _write_one_file(lines: DataFrame, folder: str) -> None:
    lines.write.option("maxRecordsPerFile", 0).text(folder, compression="none")


def export_result_files(
    results: Mapping[str, DataFrame], folder: str
) -> dict[str, int]:
    """Export each result as a JSON array sorted by key and return the record counts.

    Records are sorted and serialized in parallel. A file can have only one writer, so a single task
    per result writes a staging file, which replaces ``<name>.json`` in ``folder`` once complete.
    Other files are left unchanged.
    """

    def write(name: str, df: DataFrame) -> int:
        spark = df.sparkSession
        staged_path = new_work_path(folder, "staged")
        temp_dir = filesystem.create_temporary_folder(
            spark, staged_path.rpartition("/")[0]
        )
        output_dir = join_path(temp_dir, name)
        _, line_count = run_with_row_count(
            lambda lines: _write_one_file(lines, output_dir),
            _to_json_array_lines(name, df),
        )
        filesystem.move_single_part_file(spark, output_dir, staged_path)
        promote_staged(
            spark,
            staged_path,
            join_path(folder, f"{name}.json"),
            new_work_path(folder, "retired"),
        )
        return line_count - 1

    return _write_concurrently(results, write)


def find_result_json(
    spark: SparkSession, location: str, name: str, *metadata_columns: Column
) -> DataFrame | None:
    """Read a saved result with its declared schema, or return None if it is missing.

    Reads the ``<name>`` directory, falling back to ``<name>.json``. Each file may contain a JSON
    array or JSON Lines. ``metadata_columns`` are selected before the union, while ``_metadata`` is
    still available.
    """
    folder = join_path(location, name)
    paths = resolve_data_paths(spark, folder) or resolve_data_paths(
        spark, f"{folder}.json"
    )
    if not paths:
        return None
    dfs = JSON.read_parts(spark, RESULT_SPECS[name].schema, paths)
    return reduce(DataFrame.union, (df.select("*", *metadata_columns) for df in dfs))


def read_results_json(
    spark: SparkSession, location: str, names: Iterable[str] = tuple(RESULT_SPECS)
) -> dict[str, DataFrame]:
    """Read saved results by name, using an empty DataFrame for any that are missing."""
    results = {name: find_result_json(spark, location, name) for name in names}
    return {
        name: empty_dataframe(spark, RESULT_SPECS[name].schema) if df is None else df
        for name, df in results.items()
    }
