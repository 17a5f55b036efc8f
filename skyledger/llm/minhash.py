"""MinHash signatures and near-duplicate clustering with LSH banding (Broder, 1997)."""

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
    make_text_udf,
)
from skyledger.llm.classes import with_component_min_id
from skyledger.llm.jaccard import jaccard_links
from skyledger.llm.words import Words, deduplicate_lists, mix64
from skyledger.operators.relational import with_columns_evaluated_once
from skyledger.sources.scratch import materialize
from skyledger.spatial.components import with_component

SHINGLE_WORDS, THRESHOLD = 5, 0.8
BANDS, BAND_ROWS = 24, 5
PERMUTATIONS = BANDS * BAND_ROWS

_VALUE_BYTES = 4


def min_hashes(
    shingles: np.ndarray, starts: np.ndarray, permutations: int
) -> np.ndarray:
    """Return the minimum hash of each non-empty segment at ``starts``, one row per permutation.

    The permutations are ``a * x + b`` modulo 2^64 with odd ``a``, whose upper 32 bits form a
    universal family of hash functions (Dietzfelbinger, STACS 1996).
    """
    coefficients = mix64(
        mix64(np.arange(1, 2 * permutations + 1, dtype=np.uint64))
    ).reshape(-1, 2)
    min_values = np.empty((permutations, len(starts)), np.uint64)
    permuted = np.empty_like(shingles)
    for row, (factor, offset) in zip(min_values, coefficients):
        np.multiply(shingles, factor | np.uint64(1), out=permuted)
        permuted += offset
        np.minimum.reduceat(permuted, starts, out=row)
    return min_values


def _compute_signatures(*columns: pa.Array, width: int, permutations: int) -> pa.Array:
    texts = pc.dictionary_encode(pa.concat_arrays(columns).fill_null(""))
    shingles, offsets = Words.of(texts.dictionary).shingles(width)
    hashes = (min_hashes(shingles, offsets[:-1], permutations).T >> 32).astype(
        ">u4", order="C"
    )
    n_bytes = _VALUE_BYTES * permutations
    signatures = to_binary_array(
        hashes.view(np.uint8).ravel(), np.arange(len(offsets)) * n_bytes
    )
    indices = texts.indices.to_numpy().reshape(len(columns), -1).T
    return to_list_array(
        np.arange(len(indices) + 1) * len(columns), signatures.take(indices.ravel())
    )


def minhash_signatures(
    *texts: Column | str,
    shingle_words: int = SHINGLE_WORDS,
    permutations: int = PERMUTATIONS,
) -> Column:
    """Return an array with the MinHash signature of each full text, four bytes per permutation.

    Texts with the same set of word shingles have the same signature, and duplicate texts in a batch
    are hashed once. A text shorter than ``shingle_words`` has a single shingle, so null texts and
    texts with no words match only each other.
    """
    compute = partial(
        _compute_signatures, width=shingle_words, permutations=permutations
    )
    return make_text_udf(compute, "array<binary>", slice_bytes=1 << 18)(*texts)


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of positions where two signatures match."""
    size = F.lit(_VALUE_BYTES)
    positions = F.sequence(F.lit(1), F.length(left), size)
    matches = F.filter(
        positions, lambda pos: left.substr(pos, size) == right.substr(pos, size)
    )
    return F.size(matches) / F.size(positions)


def _shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, their offsets, and a digest identifying the set."""
    shingles, offsets = deduplicate_lists(*Words.of(texts).shingles(width))
    return shingles, offsets, np.add.reduceat(shingles, offsets[:-1]).view(np.int64)


def _compute_band_keys(
    texts: pa.Array, width: int, bands: int, band_rows: int
) -> pa.Array:
    shingles, offsets, digests = _shingle_sets(texts, width)
    hashes = mix64(min_hashes(shingles, offsets[:-1], bands * band_rows))
    keys = hashes.reshape(bands, band_rows, -1).sum(axis=1).T.ravel().view(np.int64)
    keys = to_list_array(np.arange(len(offsets)) * bands, keys)
    return to_struct_array(node=digests, keys=keys)


def _shingle_sets_with_digest(texts: pa.Array, width: int) -> pa.Array:
    shingles, offsets, digests = _shingle_sets(texts, width)
    return to_struct_array(
        node=digests, shingles=to_list_array(offsets, shingles.view(np.int64))
    )


def _find_candidate_components(sketches: DataFrame) -> DataFrame:
    """Return the nodes that share a band key with another node, labelled by connected component."""
    band_keys = sketches.select("doc_id", "node", F.explode("keys").alias("key"))
    buckets = band_keys.groupBy("key").agg(
        F.min("node").alias("least"), F.max("node").alias("most")
    )
    shared_buckets = materialize(
        buckets.filter(F.col("least") < F.col("most")).drop("most")
    )
    candidates = materialize(
        band_keys.join(shared_buckets, "key")
        .groupBy("node")
        .agg(F.min("doc_id").alias("first_id"), F.collect_set("least").alias("others"))
    )
    edges = candidates.select(F.col("node").alias("a"), F.explode("others").alias("b"))
    labelled = with_component(candidates.drop("others"), "node", edges)
    return labelled.withColumnRenamed("component", "neighbourhood")


def near_duplicate_classes(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its connected component.

    Two documents are linked if matching signature bands connect them, directly or transitively, and
    the exact Jaccard similarity of their shingles is at least ``threshold``. The default bands miss
    at most one pair in 14,000 at a similarity of exactly 0.8.

    Exact duplicates are verified once. Null and empty texts form one class. Duplicate rows are kept
    and other columns are ignored. Rows with a null id are linked but do not determine ``class_id``.
    """
    sketch_udf = make_text_udf(
        partial(
            _compute_band_keys, width=shingle_words, bands=bands, band_rows=band_rows
        ),
        "struct<node long, keys array<long>>",
    )
    nested_sketches = documents.select("doc_id", sketch_udf("text").alias("sketch"))
    sketches = materialize(nested_sketches.select("doc_id", "sketch.*"))
    candidates = materialize(_find_candidate_components(sketches))

    shingle_set_udf = make_text_udf(
        partial(_shingle_sets_with_digest, width=shingle_words),
        "struct<node long, shingles array<long>>",
    )
    candidate_ids = materialize(candidates.select("first_id"))
    is_candidate = F.col("doc_id").eqNullSafe(F.col("first_id"))
    texts = documents.select("doc_id", "text").join(
        candidate_ids, is_candidate, "left_semi"
    )
    sets = materialize(
        with_columns_evaluated_once(texts, found=shingle_set_udf("text"))
        .select("found.*")
        .dropDuplicates(["node"])
        .join(candidates.drop("first_id"), "node")
    )
    edges = jaccard_links(sets, threshold)
    classes = with_component_min_id(
        sketches.select("doc_id", "node"), "node", edges, "class_id"
    )
    return classes.select("doc_id", "class_id")
