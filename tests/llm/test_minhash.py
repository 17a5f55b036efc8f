"""Tests for MinHash estimates and near-duplicate clusters against exact Jaccard similarity."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from skyledger.llm.minhash import (
    PERMUTATIONS,
    minhash_signatures,
    estimate_jaccard,
    near_duplicate_classes,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    jaccard,
    brute_force_component_ids,
    generate_text,
    read_rows,
    word_shingles,
    table,
)
from tests.support import assert_rows_equal, collect_tuples


def _estimate_similarities(spark, pairs) -> list[float]:
    signatures_df = table(spark, "a string, b string", pairs).select(
        minhash_signatures("a", "b").alias("both")
    )
    return [
        row[0]
        for row in collect_tuples(
            signatures_df.select(estimate_jaccard(F.col("both")[0], F.col("both")[1]))
        )
    ]


def test_jaccard_estimate_is_unbiased(spark):
    pairs = [
        (
            generate_text(n, 200),
            f"{generate_text(n, 2 * n)} {generate_text(999, 200 - 2 * n)}",
        )
        for n in range(101)
    ]
    exact = np.array([jaccard(word_shingles(a), word_shingles(b)) for a, b in pairs])
    errors = _estimate_similarities(spark, pairs) - exact
    assert abs(errors.mean()) < 0.015
    assert (
        np.abs(errors) <= 4 * np.sqrt(exact * (1 - exact) / PERMUTATIONS) + 0.01
    ).all()


def test_similarity_is_one_when_texts_are_identical_or_both_have_no_words(spark):
    texts = [text for _, text in EDGE_CASE_DOCUMENTS]
    assert _estimate_similarities(spark, zip(texts, texts)) == [1.0] * len(texts)
    assert (
        _estimate_similarities(spark, [(text, None) for text in texts])
        == [1.0] * 4 + [0.0] * 7
    )


def test_near_duplicate_clusters_match_brute_force(spark, small_dir):
    words = generate_text(7, 400).split()
    # Adjacent texts in the chain meet the similarity threshold; more distant ones only share buckets.
    chain = [(1000 + n, " ".join(words[8 * n : 8 * n + 104])) for n in range(12)]
    at_threshold = [
        (2000, generate_text(8, 104)),
        (2001, generate_text(8, 84)),
        (2002, generate_text(8, 67)),
    ]
    near_duplicates = [
        (3000 + n, f"{generate_text(9, 100)} {generate_text(100 + n % 40, 1)}")
        for n in range(120)
    ]
    sample = [
        (n + 100, text)
        for n, text in read_rows(small_dir, "documents", "doc_id", "text")
    ]
    boilerplate = [
        (4000 + n, f"{generate_text(10, 24)} {generate_text(200 + n, 1 + n % 8)}")
        for n in range(80)
    ]
    rows = (
        EDGE_CASE_DOCUMENTS
        + chain
        + at_threshold
        + near_duplicates
        + boilerplate
        + sample
    )
    ids = [row[0] for row in rows]
    shingle_sets = [word_shingles(row[1]) for row in rows]
    expected = list(
        zip(
            ids,
            brute_force_component_ids(
                ids, shingle_sets, lambda a, b: jaccard(a, b) >= 0.8
            ),
        )
    )
    assert {(1011, 1000), (2001, 2000), (2002, 2002), (3119, 3000)} <= set(expected)
    assert_rows_equal(near_duplicate_classes(documents(spark, rows)), expected)


def test_empty_input_returns_no_clusters(spark):
    assert not collect_tuples(near_duplicate_classes(documents(spark, [])))
