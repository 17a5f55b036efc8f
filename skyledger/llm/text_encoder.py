"""Batch tokenization with the ``tokenizers`` library, encoding each distinct word only once."""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skyledger.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    to_binary_array,
    flatten_utf8,
    text_slices,
)

# Pre-tokenizer pattern for word-level vocabularies: contractions, letters, digits and punctuation.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_ASCII_FOLD_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.whitespace).encode(),
    (string.ascii_lowercase + " " * len(string.whitespace)).encode(),
)
_WORD_END = "</w>"
_WORDS_PER_CALL = 1024
_SLICE_BYTES = 1 << 19


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer normalises case and whitespace and marks each word's end."""
    config = json.loads(tokenizer.to_str())
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers", [None])[0]
        == _WORD_SPLIT
        and config["model"].get("end_of_word_suffix") == _WORD_END
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return them with each text's word offsets.

    ASCII case and whitespace are normalised first. Splits occur before spaces and wherever an ASCII
    letter is followed by an ASCII non-letter.
    """
    data, offsets = flatten_utf8(texts)
    data = np.frombuffer(data.tobytes().translate(_ASCII_FOLD_TABLE) + b" ", np.uint8)
    is_boundary = data == ord(" ")
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_boundary[1:] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).cast(pa.binary()), np.searchsorted(
        boundaries, offsets
    )


@dataclass(frozen=True)
class TextEncoder:
    """Batch encoder that exactly matches ``tokenizer.encode(text, add_special_tokens=False)``."""

    tokenizer: Tokenizer
    by_word: bool
    ends_word: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> TextEncoder:
        """Load a tokenizer, disabling any truncation or padding configured in its file."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        ends_word[list(vocabulary.values())] = [
            token.endswith(_WORD_END) for token in vocabulary
        ]
        return cls(tokenizer, _supports_per_word_encoding(tokenizer), ends_word)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        """Encode non-null texts in size-bounded slices, yielding each slice and its token ids."""
        slices = list(text_slices(texts, _SLICE_BYTES))
        if not (self.by_word and slices):
            yield from (
                (row_slice, self._encode_whole(texts[row_slice].to_pylist()))
                for row_slice in slices
            )
            return
        words, offsets = zip(*(_split_words(texts[row_slice]) for row_slice in slices))
        slice_offsets = lengths_to_offsets([len(chunk) for chunk in words])
        words = pc.dictionary_encode(pa.chunked_array(words)).combine_chunks()
        token_lookup = self._encode_words(words.dictionary.cast(pa.string()))
        for row_slice, text_offsets, start in zip(slices, offsets, slice_offsets):
            word_tokens = token_lookup.take(
                words.indices[start : start + text_offsets[-1]]
            )
            ids = to_list_array(
                word_tokens.offsets.to_numpy()[text_offsets], word_tokens.values
            )
            yield row_slice, self._with_added_tokens(texts[row_slice], ids)

    def _encode_whole(self, texts: list[str]) -> pa.ListArray:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encoded], pa.list_(pa.uint32()))

    def _encode_runs(self, words: list[str]) -> pa.ListArray:
        """Encode alphabetic words as one text, which is much cheaper than one call per word."""
        ids = self._encode_whole([" ".join(words)]).values
        ends = np.flatnonzero(self.ends_word[ids.to_numpy()]) + 1
        # Normalisation can split a word in two, which makes the word boundaries ambiguous.
        is_aligned = len(ends) == len(words)
        return (
            to_list_array(np.append(0, ends), ids)
            if is_aligned
            else self._encode_whole(words)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        words = pc.ascii_ltrim(words, " ")
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        index_groups = [np.flatnonzero(is_alpha), np.flatnonzero(~is_alpha)]
        encoded_batches = [
            encode(words.take(indices[start : start + _WORDS_PER_CALL]).to_pylist())
            for encode, indices in zip(
                [self._encode_runs, self._encode_whole], index_groups
            )
            for start in range(0, len(indices), _WORDS_PER_CALL)
        ]
        grouped_ids = pa.concat_arrays([self._encode_whole([]), *encoded_batches])
        return grouped_ids.take(np.argsort(np.concatenate(index_groups)))

    def _with_added_tokens(self, texts: pa.Array, ids: pa.ListArray) -> pa.ListArray:
        """Fully re-encode texts that contain added tokens, which match before case folding."""
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if not added_tokens:
            return ids
        pattern = "|".join(rf"\Q{token.content}\E" for token in added_tokens)
        has_added_token = pc.match_substring_regex(texts, pattern, ignore_case=True)
        if not has_added_token.true_count:
            return ids
        full_text_ids = self._encode_whole(
            pc.if_else(has_added_token, texts, "").to_pylist()
        )
        return pc.if_else(has_added_token, full_text_ids, ids)
