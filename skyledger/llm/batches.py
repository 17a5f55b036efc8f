"""Helpers for processing Arrow text batches with NumPy in size-limited slices.

Nested lists are stored as a flat array of values plus an ``offsets`` array, which holds the start
index of each list followed by the total length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3_500_000


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert list lengths to offsets into a flat array."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and position in that list."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' UTF-8 bytes, along with their offsets."""
    _, offsets_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``slice_bytes``, not counting the first string in each slice."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // slice_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES``, unless a limit is already set.

    A batch of 10,000 full documents is held in several off-heap copies, which cannot spill to disk.
    The setting must remain on the session because Spark only reads it at execution time.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column and any additional columns.

    ``func`` is called on one slice of complete texts at a time, with null texts replaced by empty
    strings. As a side effect, this calls ``limit_arrow_batch_size`` on the active session.
    """
    limit_arrow_batch_size(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *other_columns = batch if isinstance(batch, tuple) else (batch,)
            texts = texts.fill_null("") if texts.null_count else texts
            for row_slice in text_slices(texts, slice_bytes):
                yield func(
                    texts[row_slice], *(column[row_slice] for column in other_columns)
                )

    return F.arrow_udf(process_batches, return_type)
