"""Persist intermediate data to shared storage so that it survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.filesystem import join_path, create_temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Outcome = TypeVar("Outcome")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="skyledger-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory, deleted when the application exits."""
    return join_path(create_temporary_folder(spark, get_checkpoint_folder(spark)), name)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, truncating lineage so later steps avoid recomputation."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back for compression, pruning and size statistics.

    This is more expensive than ``checkpoint``, but preferable in three cases:

    * Large intermediate results.
    * Group aggregates joined back to their source rows. Spark broadcasts them only if the files are
      below the broadcast threshold. Otherwise adaptive query execution splits skewed partitions,
      which it cannot do while one side is still an aggregate over the join key.
    * State carried between iterations. A checkpoint inherits the planner's size estimate and joins
      multiply those estimates, so they grow large enough to stall planning in a dozen iterations.
    """
    spark = rows.sparkSession
    location = new_scratch_folder(spark, "table")
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def run_with_row_count(
    action: Callable[[DataFrame], Outcome], rows: DataFrame
) -> tuple[Outcome, int]:
    """Run ``action`` and return its result and the row count, computed in the same pass.

    The action must consume all of ``rows``.
    """
    metrics = Observation()
    result = action(rows.observe(metrics, F.count("*").alias("rows")))
    return result, metrics.get["rows"]
