"""Tests for SimHash components against brute force, and for the Golay key collision guarantee."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from skyledger.llm.golay import WORD_BITS, GolayDecoder, flip_masks
from skyledger.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    simhash_components,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    brute_force_component_ids,
    generate_text,
    read_rows,
    table,
)
from tests.support import assert_rows_equal, collect_tuples


def _reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def _hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_words_within_hamming_distance_two_share_a_codeword():
    decoder = GolayDecoder.build()
    # The Golay code is linear, so testing one representative per coset is sufficient.
    words = np.array(flip_masks(WORD_BITS, 3)) ^ 0x2AC75
    original_indices = decoder.nearby_indices(words)
    assert {len(set(row)) for row in original_indices.tolist()} == {1, 6}
    for mask in flip_masks(WORD_BITS, 2):
        flipped_indices = decoder.nearby_indices(words ^ mask)
        assert (
            (original_indices[:, :, None] == flipped_indices[:, None, :])
            .any(axis=(1, 2))
            .all()
        )


@pytest.mark.parametrize(
    "max_distance, crowded_bucket", [(2, 10**6), (2, 4), (3, 8), (4, 10**6)]
)
def test_links_are_within_max_distance_and_match_brute_force_components(
    spark, max_distance, crowded_bucket
):
    rng = random.Random(max_distance)
    fingerprints = set()
    for cluster_size in [60] + [4] * 40:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randrange(max_distance + 2))
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    fingerprints = sorted(fingerprints)
    fingerprints_df = table(
        spark, "fingerprint long", [(value,) for value in fingerprints * 2]
    )
    links = {
        frozenset(pair)
        for pair in collect_tuples(
            fingerprint_links(fingerprints_df, max_distance, crowded_bucket)
        )
    }
    assert all(_hamming_distance(*pair) <= max_distance for pair in links)
    expected = brute_force_component_ids(
        fingerprints, fingerprints, lambda a, b: _hamming_distance(a, b) <= max_distance
    )
    assert (
        brute_force_component_ids(
            fingerprints, fingerprints, lambda a, b: {a, b} in links
        )
        == expected
    )


def test_dense_cluster_is_connected_by_one_link_per_midpoint(spark):
    fingerprints_df = table(
        spark, "fingerprint long", [(value,) for value in range(2**12)]
    )
    links = collect_tuples(fingerprint_links(fingerprints_df))
    assert len(links) <= 65 * 2**12
    assert {max(link) for link in links} == set(range(1, 2**12))


def test_connected_components_match_brute_force(spark, small_dir):
    near_duplicates = [
        (2000 + n, f"{generate_text(5, 400)} {generate_text(n, n)}") for n in range(12)
    ]
    sample = [
        (n + 100, text)
        for n, text in read_rows(small_dir, "documents", "doc_id", "text")
    ]
    rows = EDGE_CASE_DOCUMENTS + near_duplicates + sample
    ids = [row[0] for row in rows]
    fingerprints = [_reference_simhash(row[1]) for row in rows]
    component_ids = brute_force_component_ids(
        ids, fingerprints, lambda a, b: _hamming_distance(a, b) <= 2
    )
    assert len(set(component_ids)) < len(set(fingerprints))
    expected = [
        (n, f"{value:016x}", component_id)
        for n, value, component_id in zip(ids, fingerprints, component_ids)
    ]
    assert_rows_equal(simhash_components(documents(spark, rows)), expected)


def test_keeps_exactly_one_row_per_component(spark):
    duplicates = [
        (n, generate_text(1, 50).upper() if n % 2 else generate_text(1, 50))
        for n in range(20, 320)
    ]
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            *duplicates,
            (None, generate_text(1, 50)),
            (21, generate_text(2, 50)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (1, 4, 5, 6, 7, 8, None, -(2**62), 20, 21)],
    )


def test_empty_input_returns_no_components(spark):
    assert not collect_tuples(simhash_components(documents(spark, [])))
