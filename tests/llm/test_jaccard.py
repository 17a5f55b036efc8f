"""Tests for Jaccard links built from core sets and set differences, checked by brute force."""

from __future__ import annotations

import random

import pytest

from skyledger.llm import jaccard as links_module
from skyledger.llm.jaccard import jaccard_links
from tests.llm.support import jaccard, brute_force_component_ids, table
from tests.support import collect_tuples

SCHEMA = "neighbourhood long, node long, shingles array<long>"


def _mutate_shingles(
    rng: random.Random, base: range, max_edits: int, pool: range
) -> set[int]:
    retained_shingles = rng.sample(base, len(base) - rng.randint(0, max_edits))
    return {*retained_shingles, *rng.sample(pool, rng.randint(0, max_edits))}


def _assert_same_clusters(
    spark, neighbourhoods: list[list[set]], threshold: float
) -> list[int]:
    members = [
        (group_id, shingles)
        for group_id, sets in enumerate(neighbourhoods)
        for shingles in sets
    ]
    nodes = list(range(len(members)))
    rows = [
        (group_id, node, sorted(shingles))
        for node, (group_id, shingles) in enumerate(members)
    ]
    links = set(collect_tuples(jaccard_links(table(spark, SCHEMA, rows), threshold)))
    component_ids = brute_force_component_ids(
        nodes, nodes, lambda a, b: (a, b) in links or (b, a) in links
    )
    assert component_ids == brute_force_component_ids(
        nodes, members, lambda a, b: a[0] == b[0] and jaccard(a[1], b[1]) >= threshold
    )
    return component_ids


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_connected_components_match_brute_force(spark, threshold):
    rng = random.Random(threshold)
    pool = range(1000, 1030)
    one_core = [_mutate_shingles(rng, range(45), 16, pool) for _ in range(200)]
    two_cores = [
        _mutate_shingles(rng, range(start, start + 40), 7, pool)
        for start in [0] * 70 + [30] * 50
    ]
    no_core = [
        set(range(start, start + rng.randint(15, 25))) for start in range(0, 200, 2)
    ]
    small_groups = [
        [_mutate_shingles(rng, range(9), 4, pool[:5]) for _ in range(rng.randint(1, 6))]
        for _ in range(150)
    ]
    _assert_same_clusters(
        spark, [one_core, two_cores, no_core, *small_groups], threshold
    )


def test_borderline_sets_are_not_compared_with_large_cluster_members(
    spark, monkeypatch
):
    rng, base = random.Random(0), range(90)
    # Each pair of variants shares its added shingles, so no added shingle is unique to one set.
    variants = [
        {*rng.sample(base, 90 - n % 15), *range(1000 * n, 1000 * n + n % 15)}
        for n in range(1, 201)
        for _ in "ab"
    ]
    max_bucket_sizes = []
    original_pivot_links = links_module._pivot_links

    def pivot_links_spy(members_df, *args):
        max_bucket_sizes.append(
            max(size for _, size in collect_tuples(members_df.groupBy("key").count()))
        )
        return original_pivot_links(members_df, *args)

    monkeypatch.setattr(links_module, "_pivot_links", pivot_links_spy)
    component_ids = _assert_same_clusters(spark, [[set(base), *variants]], 0.8)
    assert 250 < component_ids.count(0) < 350
    assert max(max_bucket_sizes) == 2


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_links(table(spark, SCHEMA, []), 0)
