"""Passage deduplication by exact matching of sentence spans (Raffel et al., 2020).

Only span hashes and document ids are shuffled to find the first document containing each span. A
second pass over the texts then removes the duplicates.

A passage that starts and ends inside long sentences contains no span of complete sentences. In such
run-on windows, span starts are content-defined using winnowing (Schleimer et al., SIGMOD 2003).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    to_list_array,
    to_struct_array,
    explode_indices,
    make_text_udf,
)
from skyledger.llm.words import Sentences, Words, hash_ranges, mix64
from skyledger.operators.relational import with_columns_evaluated_once
from skyledger.sources.scratch import materialize

SPAN_SENTENCES, MIN_WORDS, SURE_WORDS = 3, 20, 50

_MAX_ID = (1 << 63) - 1


def _sentence_spans(
    sentences: Sentences, span_sentences: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop word indices of the span starting at each sentence."""
    word_offsets = sentences.word_bounds
    stops = np.arange(len(sentences.text)) + span_sentences
    if min_words:
        stops = np.minimum(
            stops, np.searchsorted(word_offsets, word_offsets[:-1] + min_words)
        )
    starts = np.flatnonzero(stops <= sentences.bounds[1:][sentences.text])
    return word_offsets[starts], word_offsets[stops[starts]]


def _find_run_on_windows(
    words: Words, sentences: Sentences, min_words: int, window_size: int
) -> np.ndarray:
    """Return the starts of word windows with fewer than ``min_words`` in complete sentences.

    Only sentence boundaries inside a window count, so the result is independent of its context.
    """
    text_idx, positions = explode_indices(
        np.maximum(np.diff(words.bounds) - window_size + 1, 0)
    )
    starts = words.bounds[text_idx] + positions
    offsets = sentences.word_bounds
    sentence_idx, _ = explode_indices(np.diff(offsets))
    return starts[
        offsets[sentence_idx[starts + window_size - 1]]
        - offsets[sentence_idx[starts] + 1]
        < min_words
    ]


def _winnow(
    word_hashes: np.ndarray, window_starts: np.ndarray, window_size: int, width: int
) -> np.ndarray:
    """Return the distinct starts of the minimum-hash ``width``-word shingle in each window."""
    if not len(window_starts):
        return window_starts
    starts = np.arange(len(word_hashes) - width + 1)
    packed_keys = (
        hash_ranges(word_hashes, starts, starts + width).view(np.int64) << 32 | starts
    )
    min_keys = reduce(
        np.minimum, sliding_window_view(packed_keys, window_size - width + 1).T
    )
    return pd.unique(min_keys[window_starts] & 0xFFFFFFFF)


@dataclass(frozen=True)
class _Spans:
    """Spans sorted by start, each covering words ``[first, stop)`` and belonging to ``text``."""

    words: Words
    sentences: Sentences
    text: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, span_sentences: int, min_words: int, sure_words: int
    ) -> _Spans:
        words = Words.of(texts)
        sentences = words.sentences()
        word_hashes = words.hashes()
        starts, stops = _sentence_spans(sentences, span_sentences, min_words)
        span_groups = [(starts, stops, hash_ranges(word_hashes, starts, stops))]
        if min_words and sure_words:
            width = sure_words - min_words
            window_starts = _find_run_on_windows(
                words, sentences, min_words, sure_words
            )
            starts = _winnow(word_hashes, window_starts, sure_words, width)
            # Invert the hashes so a span found by both methods is not flagged as its own duplicate.
            span_groups.append(
                (
                    starts,
                    starts + width,
                    ~hash_ranges(word_hashes, starts, starts + width),
                )
            )
        starts, stops, hashes = map(np.concatenate, zip(*span_groups))
        order = np.argsort(starts, kind="stable")
        text_idx = np.searchsorted(words.bounds, starts[order], "right") - 1
        return cls(
            words,
            sentences,
            text_idx,
            starts[order],
            stops[order],
            hashes[order].view(np.int64),
        )

    def passages(self, mask: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
        """Merge selected spans into ``(text, first, stop)`` passages of at least ``min_words``."""
        text_idx = self.text[mask]
        starts = self.first[mask]
        stops = np.maximum.accumulate(self.stop[mask])
        is_start = (np.diff(text_idx, prepend=-1) > 0) | (starts > np.roll(stops, 1))
        text_idx = text_idx[is_start]
        starts = starts[is_start]
        stops = stops[np.roll(is_start, -1)]
        is_long_enough = stops - starts >= min_words
        return text_idx[is_long_enough], starts[is_long_enough], stops[is_long_enough]


def _span_keys(hashes: np.ndarray, text_idx: np.ndarray) -> pd.Index:
    """Build a deduplication key from each span hash and its text index."""
    return pd.Index(hashes.view(np.uint64) ^ mix64(text_idx.astype(np.uint64)))


def _distinct_spans(texts: pa.Array, **shape: int) -> pa.Array:
    spans = _Spans.of(texts, **shape)
    is_first = ~_span_keys(spans.hashes, spans.text).duplicated()
    offsets = np.searchsorted(spans.text[is_first], np.arange(len(texts) + 1))
    return to_list_array(offsets, spans.hashes[is_first])


def _remove_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
    """Remove character ranges, keeping a range's trailing line break as a separator."""
    segments, position = [], 0
    for start, end in ranges:
        prefix = text[position:start]
        removed = text[start:end]
        trailing_whitespace = removed[len(removed.rstrip()) :]
        if prefix and (end == len(text) or "\n" in trailing_whitespace):
            prefix = prefix.rstrip() + trailing_whitespace
        segments.append(prefix)
        position = end
    return "".join([*segments, text[position:]])


def _remove_seen_spans(
    texts: pa.Array, seen_earlier: pa.Array, **shape: int
) -> pa.Array:
    spans = _Spans.of(texts, **shape)
    keys = _span_keys(spans.hashes, spans.text)
    seen_text_idx = seen_earlier.value_parent_indices().to_numpy()
    is_duplicate = keys.duplicated() | keys.isin(
        _span_keys(seen_earlier.flatten().to_numpy(), seen_text_idx)
    )
    text_idx, word_starts, word_stops = spans.passages(is_duplicate, shape["min_words"])

    words = spans.words
    sentences = spans.sentences
    word_offsets = spans.sentences.word_bounds
    first_sentence, last_sentence = (
        np.searchsorted(word_offsets, [word_starts, word_stops - 1], "right") - 1
    )
    starts, ends = (
        words.starts.take([word_starts, word_stops], mode="clip")
        - words.point_bounds[text_idx]
    )
    starts = np.where(
        word_offsets[first_sentence] == word_starts,
        sentences.starts[first_sentence],
        starts,
    )
    ends = np.where(
        word_offsets[last_sentence + 1] == word_stops,
        sentences.ends[last_sentence],
        ends,
    )

    ranges_by_text: dict[int, list[tuple[int, int]]] = {}
    for i, start, end in zip(text_idx, starts, ends):
        ranges_by_text.setdefault(i, []).append((start, end))
    deduplicated = [
        (
            _remove_ranges(texts[i].as_py(), ranges_by_text[i])
            if i in ranges_by_text
            else None
        )
        for i in range(len(texts))
    ]
    sentence_counts = np.minimum(
        last_sentence - first_sentence + 1, np.diff(last_sentence, prepend=-1)
    )
    removed_counts = np.bincount(text_idx, sentence_counts, len(texts)).astype(np.int64)
    return to_struct_array(
        text=pa.array(deduplicated, pa.string()), removed=removed_counts
    )


def remove_repeated_spans(
    documents: DataFrame,
    span_sentences: int = SPAN_SENTENCES,
    min_words: int = MIN_WORDS,
    sure_words: int = SURE_WORDS,
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add a ``removed_sentences`` count to every row.

    A span starts at each sentence and covers ``span_sentences`` sentences, or fewer if they reach
    ``min_words`` sooner. Spans match if their words are equal. The first occurrence, ordered by
    ``doc_id`` and then position, is kept. Sentences in later occurrences are removed only if they
    form a passage of at least ``min_words``, because a few short sentences can recur by chance.
    Setting ``min_words`` to zero disables both the shorter spans and the minimum passage length.

    A window of ``sure_words`` words with fewer than ``min_words`` in complete sentences also gets a
    span, of ``sure_words - min_words`` words. Any duplicate of ``sure_words`` words with the same
    sentence boundaries is therefore at least partly removed, wherever it starts. Only duplicated
    words are removed, and a partly removed sentence counts as removed. If either parameter is zero,
    only complete sentences are removed.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty. Rows that share
    an id are not deduplicated against each other, and null ids sort last, by text hash. Other
    columns pass through, except that an existing ``removed_sentences`` is replaced.
    """
    if sure_words and sure_words < 2 * min_words:
        raise ValueError("sure_words must be zero or at least twice min_words")
    shape = {
        "span_sentences": span_sentences,
        "min_words": min_words,
        "sure_words": sure_words,
    }
    fallback_id = _MAX_ID - F.shiftrightunsigned(F.xxhash64("text"), 16)
    rank = F.coalesce("doc_id", fallback_id).alias("rank")
    distinct_spans_udf = make_text_udf(partial(_distinct_spans, **shape), "array<long>")
    spans = materialize(
        documents.select(rank, F.explode(distinct_spans_udf("text")).alias("span"))
    )
    duplicate_spans = materialize(
        spans.groupBy("span")
        .agg(F.min("rank").alias("first"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    seen_earlier = materialize(
        spans.join(duplicate_spans, "span")
        .where(F.col("rank") > F.col("first"))
        .groupBy("rank")
        .agg(F.collect_set("span").alias("spans"))
    )

    remove_spans_udf = make_text_udf(
        partial(_remove_seen_spans, **shape), "struct<text string, removed long>"
    )
    updated_row = F.col("row").withField("text", F.coalesce("cut.text", "row.text"))
    joined = documents.select(rank, F.struct("*").alias("row")).join(
        seen_earlier, "rank", "left"
    )
    return (
        with_columns_evaluated_once(joined, cut=remove_spans_udf("row.text", "spans"))
        .select(
            updated_row.withField("removed_sentences", F.col("cut.removed")).alias(
                "row"
            )
        )
        .select("row.*")
    )
