"""Token files: a corpus's token ids in ``doc_id`` order, stored as Simple-8b frames.

Each shard is one file covering a ``doc_id`` range. A frame holds the token ids of consecutive
documents, about half a megabyte of text. Frames are stored with their index as uncompressed Parquet
rows, so Spark's commit protocol protects the output against executor loss on any file system.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm import simple8b
from skyledger.llm.batches import to_list_array, lengths_to_offsets, to_binary_array
from skyledger.llm.text_encoder import TextEncoder

FRAME_SCHEMA = (
    "shard int, shard_start long, n_tokens long, first_id long, last_id long,"
    " doc_ids array<long>, lengths array<long>, frame binary"
)

_WRITE_OPTIONS = {
    "compression": "none",
    # Keep row groups small, because a reader holds several copies of one in memory.
    "parquet.block.size": str(2 << 20),
    "parquet.enable.dictionary": "false",
    # Rows are large, so check the size after every row.
    "parquet.page.size.row.check.min": "1",
}


def _encode_frames(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int, slot_bits: int
) -> Iterator[pa.RecordBatch]:
    shard_offset = 0
    for batch in batches:
        for row_slice, ids in encoder.encode(batch["text"]):
            offsets = ids.offsets.to_numpy()
            doc_ids = batch["doc_id"][row_slice]
            values = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
            single_row_offsets = np.array([0, len(doc_ids)])
            yield pa.record_batch(
                {
                    "shard": batch["shard"][:1],
                    "shard_start": [shard_offset],
                    "n_tokens": [len(values)],
                    "first_id": doc_ids[:1],
                    "last_id": doc_ids[-1:],
                    "doc_ids": to_list_array(single_row_offsets, doc_ids),
                    "lengths": to_list_array(
                        single_row_offsets, np.diff(offsets).astype(np.int64) + 1
                    ),
                    "frame": [simple8b.encode(values, slot_bits)],
                }
            )
            shard_offset += len(values)
    # The worker outlives the task and would otherwise retain the encoder's buffers while idle.
    pa.default_memory_pool().release_unused()


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    slot_bits: int = simple8b.SLOT_BITS,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the token ids to a new directory.

    ``tokenizer_path`` is a ``tokenizers`` JSON file. The shard count is at most the number of
    shuffle partitions. A null or empty text is encoded as just ``end_id``. Duplicate rows are
    preserved. Null ids sort first, and ties are broken by text hash. Other columns are
    ignored.
    """
    encoder = TextEncoder.from_file(tokenizer_path)
    sort_keys = ["doc_id", F.xxhash64("text")]
    shards = (
        documents.select(
            F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", F.spark_partition_id())
    )
    encode_partition = partial(
        _encode_frames, encoder=encoder, end_id=end_id, slot_bits=slot_bits
    )
    shards.mapInArrow(encode_partition, FRAME_SCHEMA).write.options(
        **_WRITE_OPTIONS
    ).parquet(path)


def _decode_frames(
    batches: Iterator[pa.RecordBatch], as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            doc_start = row["skipped"].as_py()
            doc_stop = row["reached"].as_py()
            offsets = lengths_to_offsets(row["lengths"].values.to_numpy())[
                doc_start : doc_stop + 1
            ]
            ids = simple8b.decode(
                row["frame"].as_buffer(), offsets[0], offsets[-1]
            ).astype("<u4")
            relative_offsets = offsets - offsets[0]
            yield pa.record_batch(
                {
                    "doc_id": row["doc_ids"].values[doc_start:doc_stop],
                    "start": row["start"].as_py() + offsets[:-1],
                    "ids": (
                        to_binary_array(ids.view(np.uint8), 4 * relative_offsets).cast(
                            pa.binary()
                        )
                        if as_bytes
                        else to_list_array(relative_offsets, ids.view(np.int32))
                    ),
                }
            )


def read_token_files(
    spark: SparkSession,
    path: str,
    id_range: tuple[int, int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, token ``ids`` and global token offset ``start``.

    ``ids`` is an array, or packed little-endian uint32 values if ``as_bytes`` is set. Given an
    inclusive ``id_range``, only the frames and blocks containing those documents are decoded.
    """
    frames = spark.read.schema(FRAME_SCHEMA).parquet(path)
    shard_token_count = F.sum("n_tokens")
    shard_offsets = frames.groupBy("shard").agg(
        (
            F.sum(shard_token_count).over(Window.orderBy("shard")) - shard_token_count
        ).alias("before")
    )
    doc_start, doc_stop = F.lit(0), F.size("doc_ids")
    if id_range is not None:
        min_id, max_id = id_range
        within_upper_bound = F.col("first_id").isNull() | (F.col("first_id") <= max_id)
        frames = frames.filter(
            within_upper_bound & (F.col("last_id") >= min_id) & F.lit(min_id <= max_id)
        )
        doc_start = doc_stop - F.size(
            F.filter("doc_ids", lambda doc_id: doc_id >= min_id)
        )
        doc_stop = doc_stop - F.size(
            F.filter("doc_ids", lambda doc_id: doc_id > max_id)
        )
    # The shard offsets have one row per file, so they are small enough to broadcast.
    frames_with_offsets = frames.join(F.broadcast(shard_offsets), "shard").select(
        (F.col("before") + F.col("shard_start")).alias("start"),
        doc_start.alias("skipped"),
        doc_stop.alias("reached"),
        "doc_ids",
        "lengths",
        "frame",
    )
    schema = f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}"
    return frames_with_offsets.mapInArrow(
        partial(_decode_frames, as_bytes=as_bytes), schema
    )
