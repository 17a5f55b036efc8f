"""Tests for sentence span deduplication, using explicit cases and a reference implementation."""

from __future__ import annotations

import random

import pytest

from skyledger.llm.sentence_dedup import remove_repeated_spans
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    generate_text,
    words_of,
)
from tests.support import assert_rows_equal, collect_tuples


def _generate_sentences(*seeds: int, words: int = 8) -> str:
    return " ".join(f"{generate_text(seed, words)}." for seed in seeds)


def _run_sentence_dedup(spark, rows, **options):
    deduplicated_df = remove_repeated_spans(
        documents(spark, rows).repartition(3), **options
    )
    return deduplicated_df.select("doc_id", "text", "removed_sentences")


def _reference_sentence_dedup(corpus: list[list[str]], min_words: int) -> list[tuple]:
    def count_words(span_sentences: list[str]) -> int:
        return len(" ".join(span_sentences).split())

    seen_spans, rows = set(), []
    for doc_id, sentences in enumerate(corpus):
        duplicate_indices = set()
        for i in range(len(sentences)):
            eligible_lengths = [
                n for n in (1, 2) if 0 < min_words <= count_words(sentences[i : i + n])
            ]
            stop = i + min(eligible_lengths, default=3)
            span = " ".join(sentences[i:stop])
            if stop <= len(sentences):
                duplicate_indices.update(range(i, stop) if span in seen_spans else ())
                seen_spans.add(span)
        retained, duplicate_run = [], []
        for i, sentence in enumerate([*sentences, None]):
            if i in duplicate_indices:
                duplicate_run.append(sentence)
            else:
                retained += [
                    *(duplicate_run if count_words(duplicate_run) < min_words else ()),
                    sentence,
                ]
                duplicate_run = []
        rows.append(
            (doc_id, " ".join(retained[:-1]), len(sentences) + 1 - len(retained))
        )
    return rows


def test_removes_duplicate_spans_and_keeps_first_occurrence(spark):
    passage = _generate_sentences(1, 2, 3, 4)
    long_sentence = _generate_sentences(5, words=60)
    cases = [
        (f"Intro. {passage} No. Yes. So. {long_sentence}", None, 0),
        (f"Before. {passage} After.", "Before. After.", 4),
        (f"Title\n{passage.upper()}\nEnd", "Title\nEnd", 4),
        (f"Line one. {passage}\nLine two", "Line one.\nLine two", 4),
        (f"Glued to {passage}", f"Glued to {_generate_sentences(1)}", 3),
        (passage, "", 4),
        (f"Open. {long_sentence} Shut.", "Open. Shut.", 1),
        (f"Two only. {_generate_sentences(2, 3)} Stay.", None, 0),
        ("Too short. No. Yes. So. Stay too.", None, 0),
        (
            f"{_generate_sentences(6, 7, 8)} Again. {_generate_sentences(6, 7, 8)}",
            f"{_generate_sentences(6, 7, 8)} Again.",
            3,
        ),
    ]
    expected = [
        (n, text if remaining is None else remaining, num_removed)
        for n, (text, remaining, num_removed) in enumerate(cases)
    ]
    rows = [(n, case[0]) for n, case in enumerate(cases)]
    assert_rows_equal(_run_sentence_dedup(spark, rows[::-1]), expected)


@pytest.mark.parametrize("min_words", [0, 12])
def test_deduplication_matches_reference(spark, min_words):
    rng = random.Random(min_words)
    pool = [
        _generate_sentences(n, words=rng.choice([1, 2, 3, 5, 8, 13])) for n in range(25)
    ]
    corpus = [
        rng.choices(pool, k=rng.randrange(14)) + pool[:4] * (n % 3 == 0)
        for n in range(300)
    ]
    rows = [(n, " ".join(sentences)) for n, sentences in enumerate(corpus)]
    assert_rows_equal(
        _run_sentence_dedup(spark, rows, min_words=min_words),
        _reference_sentence_dedup(corpus, min_words),
    )


@pytest.mark.parametrize("stop_chance", [0, 0.03, 0.1, 0.4])
def test_detects_all_long_duplicates_and_removes_only_duplicated_words(
    spark, stop_chance
):
    rng = random.Random(7)

    def generate_punctuated_text(words: int) -> str:
        random_words = generate_text(rng.getrandbits(40), words).split()
        return " ".join(
            word + "." * (rng.random() < stop_chance) for word in random_words
        )

    passages = [
        generate_punctuated_text(rng.choice([50, 51, 64, 200])) for _ in range(60)
    ]
    doc_parts = [
        (
            generate_punctuated_text(rng.randrange(60)),
            passage,
            generate_punctuated_text(rng.randrange(60)),
        )
        for passage in passages * 3
    ]
    rows = [(n, " ".join(parts)) for n, parts in enumerate(doc_parts)]
    actual = sorted(collect_tuples(_run_sentence_dedup(spark, rows)))
    assert actual[:60] == [(*row, 0) for row in rows[:60]]
    for (_, text, num_removed), parts in zip(actual[60:], doc_parts[60:], strict=True):
        prefix, passage, suffix = map(words_of, parts)
        remaining_words = words_of(text)
        assert (
            num_removed
            and [word for word in remaining_words if word not in passage]
            == prefix + suffix
        )
        is_removed = [word not in remaining_words for word in passage]
        assert all(sum(is_removed[i : i + 50]) >= 20 for i in range(len(passage) - 49))


def test_partial_sentence_removal_counts_once_and_can_be_disabled(spark):
    first = generate_text(1, 70)
    second = generate_text(2, 70)
    rows = [
        (
            1,
            f"{first} {second} {generate_text(3, 40)} {first} {generate_text(4, 40)} {second}",
        )
    ]
    ((_, text, num_removed),) = collect_tuples(_run_sentence_dedup(spark, rows))
    assert (text.count(first), text.count(second), num_removed) == (1, 1, 1)
    assert_rows_equal(_run_sentence_dedup(spark, rows, sure_words=0), [(*rows[0], 0)])
    with pytest.raises(ValueError, match="sure_words"):
        _run_sentence_dedup(spark, rows, sure_words=39)


def test_span_matching_both_span_types_is_not_its_own_duplicate(spark):
    rows = [(1, _generate_sentences(*range(2000), words=30))]
    assert_rows_equal(_run_sentence_dedup(spark, rows), [(*rows[0], 0)])


def test_edge_case_rows_are_unchanged_and_null_ids_sort_last(spark):
    passage = _generate_sentences(1, 2, 3)
    rows = [*EDGE_CASE_DOCUMENTS, (9, passage), (9, passage)]
    deduplicated_df = _run_sentence_dedup(spark, [(None, passage), *rows])
    assert_rows_equal(deduplicated_df, [(None, "", 3)] + [(*row, 0) for row in rows])
    assert (
        get_executed_plan(deduplicated_df.filter("removed_sentences > 0")).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_empty_input_preserves_columns(spark):
    docs_df = documents(spark, [])
    deduplicated_df = remove_repeated_spans(docs_df)
    assert deduplicated_df.columns == [
        *docs_df.columns,
        "removed_sentences",
    ] and not collect_tuples(deduplicated_df)
