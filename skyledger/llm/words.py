"""Vectorised word tokenization, shingling and sentence splitting, using 64-bit hashes and offsets.

A word is a run of letters and digits, or one Chinese or Japanese character. Case and separators
are ignored, so copies of a passage that differ only in whitespace or punctuation hash identically.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.batches import lengths_to_offsets, explode_indices

_HASH_BASE = 0x9E3779B97F4A7C15
# Kana and the unified ideographs, which are written without spaces.
_CJK_RANGE = slice(0x3040, 0xA000)
_STOPS = ".!?…"
_CLOSERS = "\"')]”’»"
_BREAKS = "\n\r。！？"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent polynomial hash of each ``values[start:end]``."""
    count = len(values)
    powers = np.cumprod(np.full(count + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros(count + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    aligned = (prefix_sums[ends] - prefix_sums[starts]) * powers[count - starts]
    return mix64(aligned * np.uint64(pow(_HASH_BASE, -count, 1 << 64)))


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts, concatenated in ``points`` with a newline after each."""

    points: np.ndarray
    point_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split ``texts`` into words. The array must not contain nulls."""
        lowered = pc.utf8_lower(texts).to_pylist()
        code_points = np.frombuffer(
            "\n".join([*lowered, ""]).encode("utf-32-le"), np.uint32
        )
        text_offsets = lengths_to_offsets([len(text) + 1 for text in lowered])
        class_lookup = np.strings.isalnum(_alphabet(code_points)).astype(np.uint8)
        class_lookup[_CJK_RANGE] *= 2
        char_classes = np.concatenate(
            [np.zeros(1, np.uint8), class_lookup.take(code_points)]
        )
        is_boundary = (char_classes[1:] & char_classes[:-1]) != 1
        starts = np.flatnonzero(is_boundary & (char_classes[1:] > 0))
        ends = np.flatnonzero(is_boundary & (char_classes[:-1] > 0))
        return cls(
            code_points,
            text_offsets,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of every word."""
        return hash_ranges(self.points, self.starts, self.ends)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all ``width``-word shingle hashes, including duplicates, and per-text offsets.

        A shorter text, even an empty one, yields a single shingle of all its words.
        """
        counts = np.maximum(np.diff(self.bounds) - width + 1, 1)
        text_idx, shingle_idx = explode_indices(counts)
        starts = self.bounds[text_idx] + shingle_idx
        ends = np.minimum(starts + width, self.bounds[1:][text_idx])
        return hash_ranges(self.hashes(), starts, ends), lengths_to_offsets(counts)

    def sentences(self) -> Sentences:
        """Split into sentences at line breaks and terminal punctuation followed by whitespace."""
        alphabet = _alphabet(self.points)
        is_space = np.strings.isspace(alphabet).take(self.points)
        is_break = np.isin(alphabet, list(_BREAKS)).take(self.points)
        after_stop = (
            np.flatnonzero(np.isin(alphabet, list(_STOPS)).take(self.points)) + 1
        )
        after_stop += np.isin(self.points[after_stop], list(map(ord, _CLOSERS)))
        is_break[after_stop[is_space[after_stop]]] = True

        is_sentence_start = np.zeros(len(self.starts) + 1, bool)
        is_sentence_start[np.searchsorted(self.starts, np.flatnonzero(is_break))] = True
        is_sentence_start[0] = True
        word_offsets = np.flatnonzero(is_sentence_start)
        sentence_offsets = np.searchsorted(word_offsets, self.bounds)
        text_idx, sentence_idx = explode_indices(np.diff(sentence_offsets))

        # Keep opening quotes and bullets with the word they directly precede.
        splits = np.concatenate([[0], np.flatnonzero(is_space | is_break) + 1])
        starts = splits[
            np.searchsorted(splits, self.starts[word_offsets[:-1]], "right") - 1
        ]
        starts = np.where(sentence_idx == 0, 0, starts - self.point_bounds[text_idx])
        is_last = np.roll(sentence_idx, -1) == 0
        ends = np.where(
            is_last, np.diff(self.point_bounds)[text_idx] - 1, np.roll(starts, -1)
        )
        return Sentences(text_idx, starts, ends, word_offsets, sentence_offsets)


@dataclass(frozen=True)
class Sentences:
    """Sentence spans, including trailing whitespace, that fully cover each text containing words.

    ``starts`` and ``ends`` are code point offsets within the source text, whose index is ``text``.
    """

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_bounds: np.ndarray
    bounds: np.ndarray


def deduplicate_lists(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the flattened values and their new offsets."""
    lists = [np.sort(part) for part in np.split(values, offsets[1:-1])]
    lists = [np.append(part[:1], part[1:][part[1:] != part[:-1]]) for part in lists]
    return np.concatenate(lists), lengths_to_offsets([len(part) for part in lists])


def _alphabet(code_points: np.ndarray) -> np.ndarray:
    return np.arange(code_points.max(initial=0) + 1, dtype=np.uint32).view("U1")
