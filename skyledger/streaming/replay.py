"""File stream sources that watch a landing folder or replay a stored table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.sources.scratch import new_scratch_folder
from skyledger.streaming.job import StreamJob


def watch_folder(
    spark: SparkSession, location: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(location)


def replay_table(
    spark: SparkSession, location: str, schema: StructType, num_batches: int = 3
) -> DataFrame:
    """Replay a Parquet table as a stream of approximately ``num_batches`` micro-batches.

    A table with enough files is read in place. Otherwise it is first copied into smaller files.
    """
    df = spark.read.schema(schema).parquet(location)
    if len(df.inputFiles()) < max(num_batches, 2):
        location = new_scratch_folder(spark, "replay")
        rows_per_file = math.ceil(df.count() / num_batches)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(location)
        df = spark.read.schema(schema).parquet(location)
    return watch_folder(
        spark, location, schema, math.ceil(len(df.inputFiles()) / num_batches)
    )


def replay_into(job: StreamJob, location: str, num_batches: int = 3) -> DataFrame:
    """Replay a stored table through a new job and return the job's result.

    Spark cannot repartition streaming state, so the partition count is taken from a scan of the table.
    """
    spark, schema = job.spark, job.input_schema
    scan_partitions = spark.read.schema(schema).parquet(location).rdd.getNumPartitions()
    state_partitions = max(scan_partitions, spark.sparkContext.defaultParallelism)
    return job.catch_up(
        replay_table(spark, location, schema, num_batches), state_partitions
    )
