"""Shared streaming job infrastructure: checkpointing, state store settings and exactly-once writes.

No job sets a watermark, because readings can be corrected years later and none may be dropped.
State is therefore stored in RocksDB rather than on the executor heap.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyledger.rules import VALID_RANGES, Ranges
from skyledger.schemas import FEED_SCHEMA
from skyledger.session import session_settings
from skyledger.sources.filesystem import join_path
from skyledger.sources.keyed_tables import KeyedTable
from skyledger.sources.scratch import checkpoint
from skyledger.sources.tables import Table

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge sessions within each partition first, so a high-volume city shuffles few rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_ADAPTIVE = "spark.sql.adaptive.enabled"

# A keyed table writes a full snapshot once per this many batches; other batches write only deltas.
BATCHES_PER_SNAPSHOT = 16


class StreamJob(ABC):
    """Base class for a streaming transformation that maintains tables under ``location``.

    The checkpoint is stored alongside the tables, and every write is tagged with its batch ID. A job
    restarted on the same location resumes from the checkpoint without duplicating writes.
    """

    input_schema = FEED_SCHEMA
    output_mode = "append"
    # Stateless jobs that aggregate each micro-batch in a single pass can skip materialising it.
    copies_batches = True

    def __init__(
        self, spark: SparkSession, location: str, ranges: Ranges = VALID_RANGES
    ) -> None:
        self.spark = spark
        self.location = location
        self.ranges = ranges

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one transformed micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start a query that processes available data and stops, or triggers every ``interval``.

        ``interval`` is a processing time such as '1 minute'. The number of state ``partitions`` is
        fixed on the first run and defaults to the session's shuffle partition count.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        with session_settings(stream.sparkSession, STATE_SETTINGS | shuffle_settings):
            return (
                self.transform(stream)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", join_path(self.location, "checkpoint"))
                .trigger(**trigger)
                .foreachBatch(self._process)
                .start()
            )

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> DataFrame:
        """Process all available data and return the result."""
        query = self.start(stream, partitions=partitions)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        # Materialising the whole batch first also commits the state of a replayed batch, whose
        # writes are all skipped.
        df = checkpoint(batch) if self.copies_batches else batch
        # Spark disables adaptive query execution for stateful streams, but the writes are batch queries.
        with session_settings(
            batch.sparkSession, {_ADAPTIVE: self.spark.conf.get(_ADAPTIVE)}
        ):
            self.write_batch(df, batch_id)

    def _table(self, name: str, schema: StructType) -> Table:
        return Table(self.spark, join_path(self.location, name), schema)

    def _keyed_table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        sort_by: Sequence[str] = (),
    ) -> KeyedTable:
        location = join_path(self.location, name)
        return KeyedTable(
            self.spark, location, schema, keys, BATCHES_PER_SNAPSHOT - 1, sort_by
        )


def deduplicate_within_batches(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the last row per key, sorted by ``order_by``, within each Arrow batch, without a shuffle.

    Streaming deduplication has no map-side combine. This adds one, so that
    the duplicates of a hot key are not all shuffled to a single task.
    """

    def keep_last_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = (
                batch.sort_by([(name, "ascending") for name in order_by])
                if order_by
                else batch
            )
            indexed_keys = pa.table(ordered.select(keys)).append_column(
                "_row", [np.arange(len(ordered))]
            )
            last_indices = indexed_keys.group_by(
                list(keys), use_threads=False
            ).aggregate([("_row", "max")])
            yield ordered.take(last_indices["_row_max"].combine_chunks())

    return stream.mapInArrow(keep_last_per_key, stream.schema)
