"""Test tokenisation, shingling and sentence splitting against plain Python string operations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.batches import text_slices
from skyledger.llm.words import Words
from tests.llm.support import words_of

TEXTS_STRATEGY = st.lists(
    st.text('abAé9 \n.,"岚。🙂', max_size=30), min_size=1, max_size=6
)


def _split_words(texts: list[str]) -> Words:
    return Words.of(pa.array(texts, pa.string()))


def _split_sentences(texts: list[str]) -> list[list[str]]:
    spans = _split_words(texts).sentences()
    sentences_by_text = [[] for _ in texts]
    for text_index, start, end in zip(spans.text, spans.starts, spans.ends):
        sentences_by_text[text_index].append(texts[text_index][start:end])
    return sentences_by_text


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_shingle_hashes_match_iff_words_match(texts):
    hashes, _ = _split_words(texts).shingles(2)
    shingles = [
        tuple(words[start : start + 2])
        for words in map(words_of, texts)
        for start in range(max(len(words) - 1, 1))
    ]
    assert len(hashes) == len(shingles)
    assert len(set(zip(shingles, hashes))) == len(set(shingles)) == len(set(hashes))
    unbatched_hashes = np.concatenate(
        [_split_words([text]).shingles(2)[0] for text in texts]
    )
    assert np.array_equal(hashes, unbatched_hashes)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_sentences_reconstruct_every_text_containing_words(texts):
    for text, sentences in zip(texts, _split_sentences(texts)):
        assert "".join(sentences) == (text if words_of(text) else "")
        assert all(map(words_of, sentences))


def test_sentences_split_on_terminators_and_newlines_but_not_decimal_points():
    assert _split_sentences(['It rose 2.5 mm. "Really?" Yes\n- next 天晴。好']) == [
        ["It rose 2.5 mm. ", '"Really?" ', "Yes\n- ", "next 天晴。", "好"]
    ]


def test_text_slices_cover_all_texts_with_bounded_size():
    texts = pa.array(["", "abc", "x" * 50, "de", "", "fghi", "j"])
    batches = [texts[batch_slice].to_pylist() for batch_slice in text_slices(texts, 5)]
    assert sum(batches, []) == texts.to_pylist()
    assert all(len("".join(batch[1:])) <= 5 for batch in batches)
