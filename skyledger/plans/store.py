"""Store job: upsert the saved flat results into keyed tables that persist across analysis runs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.relational import last_per_key, upsert_by_key
from skyledger.results import RESULT_SPECS, STORED_RESULT_NAMES
from skyledger.session import run_concurrently
from skyledger.sources.datasets import Dataset
from skyledger.sources.filesystem import join_path, glob
from skyledger.sources.json_results import find_result_json
from skyledger.sources.scratch import checkpoint, run_with_row_count

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoreReport:
    """Upserted row counts per table, and the tables skipped because their result was missing."""

    written: dict[str, int]
    skipped: list[str]


def result_table(spark: SparkSession, location: str, name: str) -> Dataset:
    """Return the table for one result: Parquet files at a fixed path, with one row per key."""
    return Dataset(spark, join_path(location, name), RESULT_SPECS[name].schema)


def read_result_tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Read the seven result tables into a dict keyed by name."""
    return {
        name: result_table(spark, location, name).read() for name in STORED_RESULT_NAMES
    }


def _read_deduplicated_result(
    spark: SparkSession, location: str, name: str
) -> DataFrame | None:
    """Read a result, keeping the last row per key by file path and then position in the file."""
    row_position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    result_df = find_result_json(spark, location, name, row_position.alias("_place"))
    if result_df is None:
        return None
    return last_per_key(result_df, RESULT_SPECS[name].keys, ["_place"]).drop("_place")


def store_result_tables(
    spark: SparkSession, results_location: str, location: str, drop_stale: bool = False
) -> StoreReport:
    """Upsert each saved result into its table, creating the table if needed.

    Unmatched rows are retained unless ``drop_stale`` is set. Each table is updated atomically.
    A missing result leaves its table unchanged.
    """

    def store_result(name: str) -> int | None:
        table = result_table(spark, location, name)
        result_df = _read_deduplicated_result(spark, results_location, name)
        if result_df is None:
            logger.warning("no saved result %s in %s", name, results_location)
            if not table.exists():
                table.replace(table.read())
            return None
        if drop_stale or not table.exists():
            return table.replace(result_df)
        updates, count = run_with_row_count(checkpoint, result_df)
        table.replace(upsert_by_key(table.read(), updates, RESULT_SPECS[name].keys))
        return count

    counts = run_concurrently(spark, store_result, STORED_RESULT_NAMES)
    report = StoreReport(
        written={name: count for name, count in counts.items() if count is not None},
        skipped=[name for name, count in counts.items() if count is None],
    )
    logger.info("stored results in %s: %s", location, report)
    return report


def expose_result_tables(
    spark: SparkSession, location: str, database: str | None = None
) -> None:
    """Register the stored tables as views in ``database``, or as temporary views if it is unset.

    Each query rereads the table's fixed path, so the views reflect all later writes.
    """
    if database:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
    view_type, prefix = ("VIEW", f"{database}.") if database else ("TEMPORARY VIEW", "")
    for name in STORED_RESULT_NAMES:
        escaped_path = glob(spark, join_path(location, name))[0].replace("`", "``")
        spark.sql(
            f"CREATE OR REPLACE {view_type} IDENTIFIER(?) AS SELECT * FROM parquet.`{escaped_path}`",
            [prefix + name],
        )
