"""SentencePiece encoding with deterministic per-row sampling and lossless decoding."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    to_list_array,
    to_struct_array,
    to_binary_array,
    flatten_utf8,
    make_text_udf,
)
from skyledger.llm.piece_lattice import Lattice, Vocabulary

ALPHA = 0.5

_SLICE_BYTES = 1 << 21


def _sample_segmentations(
    vocabulary: Vocabulary, texts: pa.Array, seeds: pa.Array
) -> pa.ListArray:
    """Run forward filtering once per distinct chunk, then sample each occurrence independently."""
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )
    data, offsets = flatten_utf8(prefixed)
    if not len(data):
        return to_list_array(offsets, np.zeros(0, np.int32))
    chunk_offsets = vocabulary.cuts(data, offsets)
    chunks = pc.dictionary_encode(to_binary_array(data, chunk_offsets))
    lattice = Lattice.filter_forward(vocabulary, *flatten_utf8(chunks.dictionary))
    # Subtract each text's start offset so that draws do not depend on other rows in the batch.
    base_seeds = (seeds.to_numpy() - offsets[:-1]).view(np.uint64)
    base_seeds = np.repeat(base_seeds, np.diff(np.searchsorted(chunk_offsets, offsets)))
    sampled_ids = lattice.sample_backward(
        chunks.indices.to_numpy(), chunk_offsets[1:], base_seeds
    )
    piece_ends = np.flatnonzero(sampled_ids >= 0)
    return to_list_array(np.searchsorted(piece_ends, offsets), sampled_ids[piece_ends])


def _decode(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    offsets = ids.offsets.to_numpy()
    piece_bytes = vocabulary.spellings.take(ids.values[offsets[0] : offsets[-1]])
    joined = pc.binary_join(to_list_array(offsets - offsets[0], piece_bytes), b"")
    unprefixed = pc.binary_replace_slice(joined, 0, 1, b"")
    return pc.if_else(pc.starts_with(joined, " "), unprefixed, joined)


def _encode(texts: pa.Array, seeds: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = _sample_segmentations(vocabulary, texts, seeds)
    is_lossless = pc.equal(_decode(vocabulary, ids), texts.cast(pa.binary()))
    return to_struct_array(piece_ids=ids, is_lossless=is_lossless)


def encode_pieces(
    documents: DataFrame, model_path: str, alpha: float = ALPHA, seed: int = 0
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``piece_ids``, ``n_pieces`` and ``is_lossless``.

    Segmentations are sampled in proportion to ``probability ** alpha``: 0 samples uniformly, and
    large values approach the most likely segmentation. Sampling depends only on the text,
    ``doc_id`` and ``seed``, so it is stable across retries and repartitioning; use a new seed per
    epoch. Runs of over 4,096 bytes with no natural piece boundary are split at that interval.
    ``is_lossless`` is the result of a round-trip decoding check.

    Texts are not normalised. Characters without a piece, including the word marker, use byte
    fallback. Null and empty texts produce no pieces. Duplicate rows get identical piece ids, a null
    ``doc_id`` is a valid key, and other columns are ignored. No shuffle is required.
    """
    encode_udf = make_text_udf(
        partial(_encode, vocabulary=Vocabulary.from_file(model_path, alpha)),
        "struct<piece_ids array<int>, is_lossless boolean>",
        _SLICE_BYTES,
    )
    row_seed = F.xxhash64(F.lit(seed), "doc_id")
    encoded = documents.select("doc_id", encode_udf("text", row_seed).alias("found"))
    n_pieces = F.size("found.piece_ids").alias("n_pieces")
    return encoded.select("doc_id", "found.piece_ids", n_pieces, "found.is_lossless")


def decode_pieces(piece_ids: Column, model_path: str) -> Column:
    """Decode an array of piece ids to text, returning null for null input.

    Control pieces decode to an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    vocabulary = Vocabulary.from_file(model_path)
    decode_udf = F.arrow_udf(lambda ids: _decode(vocabulary, ids), "binary")
    return F.when(
        piece_ids.isNotNull(), F.make_valid_utf8(decode_udf(piece_ids).cast("string"))
    )
