"""SimHash near-duplicate detection, using Golay-code fuzzy hashing for candidate generation.

A fingerprint is split into three segments. If two fingerprints differ in up to two bits, one
segment is equal and the next has at most two errors, so it decodes to a common Golay codeword. For
up to four bits, two adjacent segments have at most two errors each. In both cases the fingerprints
share a bucket key, so candidate generation has no false negatives.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import to_list_array, make_text_udf
from skyledger.llm.classes import filter_shared_buckets, with_component_min_id
from skyledger.llm.golay import INDEX_BITS, WORD_BITS, GolayDecoder, flip_masks
from skyledger.operators.relational import top_n_per_group
from skyledger.sources.scratch import materialize

SHINGLE_WORDS, MAX_DISTANCE = 3, 2
MAX_PAIRWISE_BUCKET_SIZE = 16

_SEED = 42
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _fingerprint(text: bytes, width: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[start:] for start in range(min(width, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _fingerprints(texts: pa.Array, width: int) -> pa.Array:
    packed = b"".join(
        _fingerprint(text, width) for text in texts.cast(pa.binary()).to_pylist()
    )
    return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a long: the bits set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words``
    words is treated as a single shingle. A text that is null or has no words gets a fingerprint of
    zero.
    """
    return make_text_udf(partial(_fingerprints, width=shingle_words), "long")(text)


def golay_keys(fingerprint: Column | str, max_distance: int = MAX_DISTANCE) -> Column:
    """Generate bucket keys so that fingerprints within ``max_distance`` bits share at least one."""
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must lie between 0 and 4")
    decoder = GolayDecoder.build()

    def compute_bucket_keys(fingerprints):
        bits = fingerprints.to_numpy()
        segments = [
            (bits >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
        ]
        decoded = [decoder.nearby_indices(segment) for segment in segments]
        leading = (
            decoded if max_distance > 2 else [segment[:, None] for segment in segments]
        )
        tables = []
        for table_idx, (first, second) in enumerate(
            zip(leading, decoded[1:] + decoded[:1])
        ):
            prefix = ((table_idx << WORD_BITS) | first[:, :, None]) << INDEX_BITS
            tables.append((prefix | second[:, None, :]).reshape(len(bits), -1))
        keys = np.hstack(tables)
        return to_list_array(np.arange(len(bits) + 1) * keys.shape[1], keys.ravel())

    return F.array_distinct(
        F.arrow_udf(compute_bucket_keys, "array<long>")(fingerprint)
    )


def _hamming_distance(left: str, right: str) -> Column:
    return F.bit_count(F.col(left).bitwiseXOR(F.col(right)))


def _midpoint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build valid edges that preserve the connected components without pairwise comparison.

    Two matching fingerprints are both close to a midpoint in Hamming space. Each fingerprint near a
    midpoint is linked to the smallest one there, so the cost is linear in the fingerprint count.
    """
    masks = np.array(flip_masks(64, (max_distance + 1) // 2), np.uint64).view(np.int64)
    flips = F.explode(F.expr(f"array({', '.join(f'{mask}L' for mask in masks)})"))
    probes = fingerprints.select(F.col("fingerprint").alias("b"), flips.alias("flips"))
    is_within_radius = F.bit_count("flips") <= max_distance // 2
    midpoint_window = Window.partitionBy(F.col("b").bitwiseXOR(F.col("flips")))
    return probes.select(
        F.min(F.when(is_within_radius, F.col("b"))).over(midpoint_window).alias("a"),
        "b",
    )


def fingerprint_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_pairwise_bucket_size: int = MAX_PAIRWISE_BUCKET_SIZE,
) -> DataFrame:
    """Return verified edges ``a``, ``b`` that give the same components as all matching pairs.

    Fingerprints are deduplicated first. Buckets of up to ``max_pairwise_bucket_size`` fingerprints
    are self-joined. Larger buckets, caused by big near-duplicate clusters, are linked through
    midpoints. The threshold affects the cost but not the connected components.
    """
    distinct = fingerprints.select("fingerprint").distinct()
    bucketed = filter_shared_buckets(
        distinct.withColumn("key", F.explode(golay_keys("fingerprint", max_distance)))
    )
    is_large_bucket = F.col("bucket_size") > max_pairwise_bucket_size
    small_buckets = bucketed.filter(~is_large_bucket).select("key", "fingerprint")
    pairs = (
        small_buckets.toDF("key", "a")
        .join(small_buckets.toDF("key", "b"), "key")
        .filter(F.col("a") < F.col("b"))
    )
    large_bucket_members = (
        bucketed.filter(is_large_bucket).select("fingerprint").distinct()
    )
    candidates = pairs.select("a", "b").union(
        _midpoint_links(large_bucket_members, max_distance)
    )
    return candidates.filter(_hamming_distance("a", "b").between(1, max_distance))


def _with_component_id(fingerprinted: DataFrame, max_distance: int) -> DataFrame:
    materialized = materialize(fingerprinted)
    edges = fingerprint_links(materialized, max_distance)
    return with_component_min_id(materialized, "fingerprint", edges, "component_id")


def simhash_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``.

    ``component_id`` is the minimum id in the row's connected component. Fingerprints are connected
    if their Hamming distance is at most ``max_distance``. Null and empty texts match each other.
    Duplicate rows are preserved, and other columns are ignored. A row with a null id contributes
    edges but does not supply a component id.
    """
    fingerprinted = documents.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return _with_component_id(fingerprinted, max_distance).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per SimHash component: the one with the minimum id.

    All columns are preserved. Ties are broken by text hash, and null ids sort last.
    """
    key_cols = [
        F.zeroifnull("doc_id").alias("id"),
        F.xxhash64("doc_id", "text").alias("digest"),
    ]
    fingerprinted = documents.select(
        "doc_id", *key_cols, simhash("text", shingle_words).alias("fingerprint")
    )
    canonical_keys = (
        _with_component_id(fingerprinted, max_distance)
        .filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("component", "id")
        .agg(F.min("digest").alias("digest"))
    )
    keyed_rows = documents.select(*key_cols, F.struct("*").alias("row"))
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    deduplicated = top_n_per_group(keyed_rows, ["id", "digest"], [tiebreaker], 1)
    return deduplicated.join(
        materialize(canonical_keys), ["id", "digest"], "left_semi"
    ).select("row.*")
