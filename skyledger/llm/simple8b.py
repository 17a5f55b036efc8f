"""Vectorised Simple-8b encoding and decoding of unsigned integers (Anh and Moffat, 2010).

The top four bits of a 64-bit word select how many equal-width slots its other 60 bits hold. A slot
stores its value plus one. A zero slot is an escape: the value is the next entry in a list of large
values, so a single outlier does not widen adjacent slots. No word spans two blocks of
``BLOCK_VALUES`` values, and all block offsets are stored, so any range decodes independently.

Frame layout (little-endian)::

    "S8B1" | bytes per escape: uint32 | values: uint64
    (first word, first escape): 2 x uint32 per block, plus a final pair of end offsets
    words: uint64 each
    escapes
"""

from __future__ import annotations

import struct

import numpy as np

from skyledger.llm.batches import lengths_to_offsets

BLOCK_VALUES = 1024
SLOT_BITS = 15

# Slots per word, indexed by selector. The first two are zero-width and encode runs of escapes.
_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_PAYLOAD_BITS = 60
_WIDTHS = _PAYLOAD_BITS // _COUNTS
_MAGIC, _HEADER = b"S8B1", "<4sIQ"
_HEADER_BYTES = struct.calcsize(_HEADER)


def _densest_selectors(slots: np.ndarray, n_blocks: int) -> np.ndarray:
    """Return, for each start position, the selector that packs the most slots within its block."""
    required_bits = np.full(n_blocks * BLOCK_VALUES, 255, np.uint8)
    required_bits[: len(slots)] = np.frexp(slots)[1]
    required_bits = required_bits.reshape(n_blocks, BLOCK_VALUES)
    selectors = np.full(required_bits.shape, len(_COUNTS), np.uint8)
    prev_count = 1
    for count, width in zip(_COUNTS[::-1].tolist(), _WIDTHS[::-1].tolist()):
        # The count at most doubles each step, so two overlapping windows give the next maximum.
        required_bits = np.maximum(
            required_bits[:, count - prev_count :],
            required_bits[:, : BLOCK_VALUES - count + 1],
        )
        selectors[:, : required_bits.shape[1]] -= required_bits <= width
        prev_count = count
    return selectors.ravel()


def _word_starts(selectors: np.ndarray, n_values: int) -> np.ndarray:
    """Return the start position of each greedily packed word, vectorised across blocks."""
    is_start = np.zeros(n_values, bool)
    positions = np.arange(0, n_values, BLOCK_VALUES)
    while len(positions):
        is_start[positions] = True
        positions += _COUNTS[selectors[positions]]
        positions = positions[(positions % BLOCK_VALUES > 0) & (positions < n_values)]
    return np.flatnonzero(is_start)


def encode(values: np.ndarray, slot_bits: int = SLOT_BITS) -> bytes:
    """Encode unsigned ``values`` as a frame, escaping any that do not fit in ``slot_bits``."""
    if values.dtype.kind != "u" or not 1 <= slot_bits <= 30:
        raise ValueError(
            "values must be unsigned, and slots between 1 and 30 bits wide"
        )
    escape_idx = np.flatnonzero(values >= (1 << slot_bits) - 1)
    escapes = values[escape_idx].astype(
        np.min_scalar_type(values.max(initial=0)).newbyteorder("<")
    )
    slots = values.astype(np.uint32) + np.uint32(1)
    slots[escape_idx] = 0

    block_offsets = np.append(np.arange(0, len(values), BLOCK_VALUES), len(values))
    selectors = _densest_selectors(slots, len(block_offsets) - 1)
    starts = _word_starts(selectors, len(values))
    selectors = selectors[starts]
    words = np.empty(len(starts), "<u8")
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_idx = np.flatnonzero(selectors == selector)
        positions = starts[word_idx]
        packed = np.full(len(word_idx), selector << _PAYLOAD_BITS, np.uint64)
        for slot in range(_COUNTS[selector]):
            packed |= slots[slot:].take(positions) << np.uint64(
                slot * _WIDTHS[selector]
            )
        words[word_idx] = packed

    offsets = np.column_stack(
        [
            np.searchsorted(starts, block_offsets),
            np.searchsorted(escape_idx, block_offsets),
        ]
    )
    header = struct.pack(_HEADER, _MAGIC, escapes.itemsize, len(values))
    return b"".join(
        [header, offsets.astype("<u4").tobytes(), words.tobytes(), escapes.tobytes()]
    )


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(_COUNTS.take(selectors))
    slots = np.empty(offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_idx = np.flatnonzero(selectors == selector)
        width = int(_WIDTHS[selector])
        positions = offsets[word_idx]
        packed = words[word_idx]
        for slot in range(_COUNTS[selector]):
            slots[slot:][positions] = (packed >> (slot * width)) & ((1 << width) - 1)
    return slots


def decode(
    frame: bytes | memoryview, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode values ``[start, stop)`` of a frame, reading only the blocks that contain them."""
    magic, escape_bytes, count = struct.unpack_from(_HEADER, frame)
    if magic != _MAGIC:
        raise ValueError("not a Simple-8b frame")
    stop = count if stop is None else stop
    if not 0 <= start <= stop <= count:
        raise IndexError(
            f"the frame has {count} values, not those from {start} to {stop}"
        )
    n_blocks = -(-count // BLOCK_VALUES)
    offsets = np.frombuffer(frame, "<u4", 2 * (n_blocks + 1), _HEADER_BYTES).reshape(
        -1, 2
    )
    words_offset = _HEADER_BYTES + offsets.nbytes
    words = np.frombuffer(frame, "<u8", offsets[-1, 0], words_offset)
    escapes = np.frombuffer(
        frame, f"<u{escape_bytes}", offsets[-1, 1], words_offset + words.nbytes
    )

    first_block, offset_in_block = divmod(start, BLOCK_VALUES)
    word_range, escape_range = offsets[[first_block, -(-stop // BLOCK_VALUES)]].T
    slots = _unpack(words[slice(*word_range)])
    values = slots - np.uint64(1)
    values[slots == 0] = escapes[slice(*escape_range)]
    return values[offset_in_block : offset_in_block + stop - start]
