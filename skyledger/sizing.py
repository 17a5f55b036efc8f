"""Task sizing that keeps sorts and aggregations of daily rows in memory.

Spark sizes tasks by compressed bytes. A reading takes under 10 bytes in Parquet and up to 200
in a sort buffer or hash table, so a default-sized task would need gigabytes and spill to disk.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from skyledger.session import session_settings

# About a million readings.
TASK_BYTES = 8 << 20
# Spark's estimate for a source of unknown size exceeds this threshold.
_UNKNOWN_BYTES = 1 << 50


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate a partition count: one per ``TASK_BYTES`` of input files, at least one per core."""
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = [leaves.apply(index) for index in range(leaves.size())]
    file_sources = [
        source for source in sources if source.nodeName() == "LogicalRelation"
    ]
    total_bytes = sum(int(source.stats().sizeInBytes()) for source in file_sources)
    if not 0 < total_bytes < _UNKNOWN_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, total_bytes // TASK_BYTES + 1)


def limit_task_size(rows: DataFrame) -> AbstractContextManager[None]:
    """Temporarily cap scan and shuffle tasks for ``rows`` at about ``TASK_BYTES``."""
    spark = rows.sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        # Shuffled rows are less compact than Parquet.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * TASK_BYTES,
    }
    settings = {
        key: min(limit, parse_bytes(spark.conf.get(key, str(limit))))
        for key, limit in limits.items()
    }
    partitions_key = "spark.sql.shuffle.partitions"
    settings[partitions_key] = max(
        int(spark.conf.get(partitions_key)), estimate_partition_count(rows)
    )
    return session_settings(spark, {key: str(value) for key, value in settings.items()})
