"""Helpers to collect task metrics from Spark's event log and generate small test datasets."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import session_settings
from skyledger.sources.scratch import materialize
from tests.support import day, observation


@dataclass
class ScanShuffleMetrics:
    """Total rows scanned and shuffled, plus per-task maximums for shuffle rows read and memory."""

    scanned_rows: int = 0
    shuffled_rows: int = 0
    largest_task_rows: int = 0
    peak_memory: int = 0


@contextmanager
def traffic(spark, broadcast_limit: str = "-1") -> Iterator[ScanShuffleMetrics]:
    """Collect task metrics for a ``with`` block. The yielded object is populated on exit."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    metrics = ScanShuffleMetrics()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            with session_settings(
                spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
            ):
                yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
    for task_metrics in filter(None, (event.get("Task Metrics") for event in events)):
        shuffle_rows_read = task_metrics["Shuffle Read Metrics"]["Total Records Read"]
        metrics.scanned_rows += task_metrics["Input Metrics"]["Records Read"]
        metrics.shuffled_rows += task_metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        metrics.largest_task_rows = max(metrics.largest_task_rows, shuffle_rows_read)
        metrics.peak_memory = max(
            metrics.peak_memory, task_metrics["Peak Execution Memory"]
        )


def network(spark, cities: int, days: int) -> DataFrame:
    """Generate and materialize daily observations from 2023-01-01 for cities at one longitude."""
    city_index = F.floor(F.col("id") / days)
    day_offset = (F.col("id") % days).cast("int")
    date = F.date_add(F.lit(day("2023-01-01")), day_offset)
    columns = {name: F.lit(value) for name, value in observation().items()} | {
        "city": F.concat(F.lit("S"), city_index),
        "lat": 30 + city_index / 10,
        "date": date,
        "year": F.year(date),
        "month": F.month(date),
        "temp_avg": F.round(10 + 2 * F.sin("id"), 1),
    }
    return materialize(spark.range(cities * days).withColumns(columns).drop("id"))


def get_distinct_stations(df: DataFrame) -> DataFrame:
    return materialize(df.select("city", "lat", "lon").distinct())


def make_corrections_feed(df: DataFrame) -> DataFrame:
    """Build a feed that corrects ``temp_avg`` to 14 degrees for each city's first observation."""
    updates_df = df.filter(F.col("date") == day("2023-01-01")).withColumn(
        "temp_avg", F.lit(14.0)
    )
    return materialize(
        updates_df.selectExpr("1L update_id", "timestamp(date) received_at", "*")
    )
