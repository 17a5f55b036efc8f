"""Tests for token-to-section attribution against a brute-force reference."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.inputs import tokenizer_file
from skyledger.llm.queries import BYTE_RANKS
from skyledger.llm.token_counts import (
    ALLOCATION_RULES,
    count_field_tokens,
    count_tokens,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    read_rows,
    table,
)
from tests.support import collect_tuples

SECTIONED_DOC_SCHEMA = (
    "doc_id long, text string, parts array<struct<name string, start long, end long>>"
)


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return tokenizer_file(BYTE_RANKS)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    """Return an independent tokenizer that uses the same vocabulary and reports token offsets."""
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


def _collect_token_counts(counts_df) -> list[tuple]:
    return [
        (*row[1:4], [section["n_tokens"] for section in row[4]])
        for row in collect_tuples(counts_df)
    ]


def _reference_token_counts(offsets, sections, rule: str) -> tuple:
    counts = [0] * len(sections)
    num_crossing = 0
    num_unassigned = 0
    for token_start, token_end in offsets:
        candidates = []
        for section_index, (_, start, end) in enumerate(sections):
            overlap_start = max(start, token_start)
            overlap_end = min(end, token_end)
            if overlap_start < overlap_end:
                candidates.append(
                    (
                        {
                            "largest": overlap_start - overlap_end,
                            "first": overlap_start,
                            "last": -overlap_end,
                        }[rule],
                        section_index,
                    )
                )
        num_crossing += len(candidates) > 1
        num_unassigned += not candidates
        if candidates:
            counts[min(candidates)[1]] += 1
    return len(offsets), num_crossing, num_unassigned, counts


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_token_allocation_matches_reference(spark, ranks_path, tokenizer, rule):
    rng = random.Random(0)
    words = [
        "weather ",
        "temperature",
        "\n\n",
        " 岚澈",
        "🙂",
        "é",
        "12.5",
        "<|endoftext",
    ]
    rows = []
    for n in range(150):
        text = "".join(rng.choices(words, k=rng.randrange(10)))
        boundaries = [rng.randrange(-2, len(text) + 3) for _ in range(rng.randrange(8))]
        boundaries = sorted(boundaries) if n % 2 else boundaries
        rows.append(
            (
                n,
                text,
                [
                    ("part", start, end)
                    for start, end in zip(boundaries, boundaries[1:])
                ],
            )
        )
    counts_df = count_tokens(
        table(spark, SECTIONED_DOC_SCHEMA, rows), ranks_path, F.col("parts"), rule
    )
    expected = [
        _reference_token_counts(tokenizer.encode(row[1]).offsets, row[2], rule)
        for row in rows
    ]
    assert _collect_token_counts(counts_df) == expected


def test_sentence_and_unassigned_counts_sum_to_document_total(
    spark, ranks_path, tokenizer, small_dir
):
    rows = EDGE_CASE_DOCUMENTS + read_rows(small_dir, "documents", "doc_id", "text")
    counts_df = count_tokens(documents(spark, rows), ranks_path)
    assert (
        "Exchange" not in get_executed_plan(counts_df)
        and get_executed_plan(counts_df).count("ArrowEvalPython") == 1
    )
    for (_, text), (total, _, num_unassigned, section_counts) in zip(
        rows, _collect_token_counts(counts_df), strict=True
    ):
        assert (
            total
            == len(tokenizer.encode(text or ""))
            == num_unassigned + sum(section_counts)
        )


def test_fields_are_concatenated_before_tokenization(spark, ranks_path):
    records_df = table(
        spark,
        "doc_id long, head string, tail string",
        [(1, "we", "ather"), (2, None, "a")],
    )
    counts_df = count_field_tokens(
        records_df, ranks_path, ["head", "tail"], separator=""
    )
    assert _collect_token_counts(counts_df) == [(1, 1, 0, [0, 1]), (1, 0, 0, [0, 1])]
    counts_df = count_field_tokens(records_df, ranks_path, ["head", "tail"])
    assert _collect_token_counts(counts_df) == [(3, 0, 1, [1, 1]), (2, 0, 1, [0, 1])]


def test_handles_null_sections_long_whitespace_and_empty_input(spark, ranks_path):
    rows = [
        (1, "a b", None),
        (2, "a b", [(None, None, None)]),
        (3, " " * 2_000_000 + "x", []),
    ]
    counts_df = count_tokens(
        table(spark, SECTIONED_DOC_SCHEMA, rows), ranks_path, F.col("parts")
    )
    assert _collect_token_counts(counts_df) == [
        (2, 0, 2, []),
        (2, 0, 0, [2]),
        (2_000_000, 0, 2_000_000, []),
    ]
    assert not collect_tuples(count_tokens(documents(spark, []), ranks_path))
