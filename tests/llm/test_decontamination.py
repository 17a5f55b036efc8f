"""Tests for benchmark containment search against a brute-force reference."""

from __future__ import annotations

import os
import random
import tracemalloc

import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.decontamination import (
    SearchSettings,
    _ItemIndex,
    drop_contaminated,
    find_leaks,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_rows,
    word_shingles,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_rows_equal, collect_tuples


def _create_benchmark_df(spark, items):
    return with_conflicting_columns(table(spark, "item_id long, text string", items))


def _brute_force_leaks(rows, items) -> list[tuple]:
    item_shingles = [
        (n, word_shingles(text)) for n, text in set(items) if len(words_of(text)) >= 3
    ]
    leaks = []
    for doc_id, text in rows:
        doc_shingles = set().union(*(word_shingles(text, width) for width in (3, 4, 5)))
        leaks += [
            (doc_id, n, len(shingles & doc_shingles) / len(shingles))
            for n, shingles in item_shingles
        ]
    return [leak for leak in leaks if leak[2] >= 0.8]


@pytest.mark.parametrize("block_chars", [10**6, 4000])
def test_finds_full_partial_and_fragmented_leaks_of_varying_sizes(spark, block_chars):
    rng = random.Random(0)
    items = [
        (size, generate_text(10_000 + size, size))
        for size in (2, 3, 4, 5, 9, 14, 24, 54, 129, 604)
    ]
    rows = list(EDGE_CASE_DOCUMENTS)
    for n in range(100, 300):
        words = rng.choice(items)[1].upper().split()
        words = words[: round(len(words) * rng.choice([1, 1, 0.85, 0.8, 0.6]))]
        split_index = rng.choice([0, len(words) // 2])
        filler = generate_text(n, rng.choice([0, 30, 2000]))
        rows.append(
            (
                n,
                f"{filler} {', '.join(words[:split_index])} {filler}\n{' '.join(words[split_index:])}",
            )
        )
    items += [items[5], (None, "that has no id"), (700, None), (701, "")]
    expected = _brute_force_leaks(rows, items)
    assert 0.8 in {leak[2] for leak in expected} and (None, None, 1.0) in expected
    settings = SearchSettings(block_chars=block_chars)
    assert_rows_equal(
        find_leaks(
            documents(spark, rows), _create_benchmark_df(spark, items), settings
        ),
        expected,
    )


def test_builds_index_on_executors_and_handles_empty_blocks(spark, monkeypatch):
    original_build = _ItemIndex.of.__func__
    driver_pid = os.getpid()

    def build_on_executor_only(cls, items, settings):
        if os.getpid() == driver_pid:
            raise RuntimeError("items were indexed outside a task")
        return original_build(cls, items, settings)

    monkeypatch.setattr(_ItemIndex, "of", classmethod(build_on_executor_only))
    items = [(n, generate_text(n, 20)) for n in range(2)]
    settings = SearchSettings(block_chars=100)
    leaks_df = find_leaks(
        documents(spark, items), _create_benchmark_df(spark, items), settings
    )
    assert_rows_equal(leaks_df, [(0, 0, 1.0), (1, 1, 1.0)])


def test_sample_leaks_match_brute_force(spark, small_dir):
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    expected = _brute_force_leaks(
        rows, read_rows(small_dir, "benchmark", "item_id", "text")
    )
    assert expected
    assert_rows_equal(queries.benchmark_leaks(spark, small_dir), expected)


def test_finds_leaks_with_bounded_memory_despite_common_phrase():
    common_phrase = generate_text(0, 12)
    items = [f"{common_phrase} {generate_text(n, 22)}" for n in range(1, 1501)]
    index = _ItemIndex.of(
        pa.table({"item_id": range(1500), "text": items}), SearchSettings()
    )
    # Prefixes cover only the common phrase, then 23, 24 and all 30 of an item's shingles.
    lengths = [12, 27, 28, 34] * 100
    texts = [" ".join(item.split()[:length]) for item, length in zip(items, lengths)]
    tracemalloc.start()
    matches = index.search(pa.array(texts)).to_pylist()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert matches == [
        [{"item_id": n, "containment": (length - 4) / 30}] * (length >= 28)
        for n, length in enumerate(lengths)
    ]
    assert peak_bytes < 64 << 20


def test_drops_only_contaminated_rows(spark):
    docs_df = documents(spark, [*EDGE_CASE_DOCUMENTS, (8, "clean")])
    long_text_suffix = " ".join(generate_text(0, 60_000).split()[-10:])
    clean_df = drop_contaminated(
        docs_df,
        _create_benchmark_df(spark, [(1, long_text_suffix), (2, "same row twice")]),
    )
    assert_rows_equal(
        clean_df,
        [
            row
            for row in collect_tuples(docs_df)
            if row[0] not in (7, 8) or row[1] == "clean"
        ],
    )


def test_empty_tables_have_no_leaks(spark):
    assert not collect_tuples(
        find_leaks(
            documents(spark, EDGE_CASE_DOCUMENTS), _create_benchmark_df(spark, [])
        )
    )
    assert not collect_tuples(
        find_leaks(
            documents(spark, []),
            _create_benchmark_df(spark, [(1, generate_text(1, 9))]),
        )
    )
