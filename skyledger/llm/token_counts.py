"""Token counts per field or section, computed by tokenizing each full document once.

Tokenizing sections separately yields different tokens from those a model sees, and counts that do
not sum to the document total. Instead, the document's tokens are joined to sections by character
span.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    flatten_utf8,
    explode_indices,
    make_text_udf,
)
from skyledger.llm.words import Words

# Pre-tokenizer pattern for GPT-2-style byte-level BPE vocabularies. Whitespace is matched
# 4,096 characters at a time, because a much longer run would overflow the regex engine's stack.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,4096}(?!\S)|\s+"
)
ALLOCATION_RULES = ("largest", "first", "last")

_SECTIONS_SCHEMA = "array<struct<name string, start long, end long>>"
_COUNTS_SCHEMA = (
    "struct<n_tokens long, crossing_tokens long, outside_tokens long,"
    " sections array<struct<name string, start long, end long, n_tokens long>>>"
)


@dataclass(frozen=True)
class _Encoder:
    encoding: tiktoken.Encoding
    token_bytes: np.ndarray

    @classmethod
    def from_file(cls, path: str, pattern: str) -> _Encoder:
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        token_bytes[list(ranks.values())] = list(map(len, ranks))
        name = Path(path).name
        encoding = tiktoken.Encoding(
            name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return cls(encoding, token_bytes)

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token starts and ends in the concatenated texts, and each text's token offsets.

        A token containing only some bytes of a character spans the whole character.
        """
        ids = [
            self.encoding.encode_to_numpy(t, disallowed_special=())
            for t in texts.to_pylist()
        ]
        byte_offsets = lengths_to_offsets(self.token_bytes.take(np.concatenate(ids)))
        char_ends = np.cumsum((flatten_utf8(texts)[0] & 0xC0) != 0x80)
        return (
            char_ends[byte_offsets[:-1]] - 1,
            char_ends[byte_offsets[1:] - 1],
            lengths_to_offsets(list(map(len, ids))),
        )


def _allocate_tokens(
    tokens: tuple[np.ndarray, np.ndarray],
    sections: tuple[np.ndarray, np.ndarray],
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Count the tokens allocated to each section and the sections that each token overlaps."""
    (token_starts, token_ends), (starts, ends) = tokens, sections
    first_token = np.searchsorted(token_ends, starts, "right")
    tokens_per_section = np.where(
        ends > starts, np.searchsorted(token_starts, ends) - first_token, 0
    )
    section_idx, positions = explode_indices(tokens_per_section)
    token_idx = first_token[section_idx] + positions
    sections_per_token = np.bincount(token_idx, minlength=len(token_starts))

    is_crossing = sections_per_token[token_idx] > 1
    section_idx = section_idx[is_crossing]
    token_idx = token_idx[is_crossing]
    overlap_starts = np.maximum(starts[section_idx], token_starts[token_idx])
    overlap_ends = np.minimum(ends[section_idx], token_ends[token_idx])
    precedence = {
        "largest": overlap_starts - overlap_ends,
        "first": overlap_starts,
        "last": -overlap_ends,
    }[rule]
    order = np.lexsort((section_idx, precedence, token_idx))
    rejected_sections = section_idx[order][np.diff(token_idx[order], prepend=-1) == 0]
    return (
        tokens_per_section - np.bincount(rejected_sections, minlength=len(starts)),
        sections_per_token,
    )


def _sentence_sections(texts: pa.Array) -> pa.ListArray:
    sentences = Words.of(texts).sentences()
    names = pa.repeat("sentence", len(sentences.starts))
    return to_list_array(
        sentences.bounds,
        to_struct_array(name=names, start=sentences.starts, end=sentences.ends),
    )


def _count_batch_tokens(
    texts: pa.Array,
    sections: pa.ListArray | None = None,
    *,
    encoder: _Encoder,
    rule: str,
) -> pa.Array:
    sections = _sentence_sections(texts) if sections is None else sections
    names, starts, ends = sections.flatten().flatten()
    section_counts = sections.value_lengths().fill_null(0).to_numpy()
    text_idx, _ = explode_indices(section_counts)
    lengths = pc.utf8_length(texts).to_numpy()
    intervals = tuple(
        lengths_to_offsets(lengths)[text_idx]
        + boundary.to_numpy().clip(0, lengths[text_idx])
        for boundary in (starts.fill_null(0), ends.fill_null(np.iinfo(np.int64).max))
    )
    token_starts, token_ends, token_offsets = encoder.spans(texts)
    allocated_counts, sections_per_token = _allocate_tokens(
        (token_starts, token_ends), intervals, rule
    )

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), token_offsets))

    section_structs = to_struct_array(
        name=names, start=starts, end=ends, n_tokens=allocated_counts
    )
    return to_struct_array(
        n_tokens=np.diff(token_offsets),
        crossing_tokens=count_per_text(sections_per_token > 1),
        outside_tokens=count_per_text(sections_per_token == 0),
        sections=to_list_array(lengths_to_offsets(section_counts), section_structs),
    )


def count_tokens(
    documents: DataFrame,
    ranks_path: str,
    sections: Column | None = None,
    rule: str = "largest",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Count tokens per document and per section.

    Returns ``doc_id``, ``n_tokens``, ``crossing_tokens``, ``outside_tokens`` and ``sections``.

    ``ranks_path`` is a tiktoken rank file. ``sections`` is an array of (name, start, end) with
    zero-based, end-exclusive code point offsets, and defaults to the text's sentences. Sections may
    overlap or leave gaps, and are returned with their ``n_tokens``.

    A token that overlaps several sections is a crossing token. ``rule`` assigns it to the section
    containing its ``largest``, ``first`` or ``last`` part, with ties broken by section order. A
    token that overlaps no section is an outside token, so the section counts and ``outside_tokens``
    sum to ``n_tokens``.

    Null texts and null section arrays are treated as empty. A null or out-of-range start or end is
    set to the text boundary. Duplicate rows and null ids are counted like any other row, and other
    columns are ignored. No shuffle is required.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}, not {rule!r}")
    encoder = _Encoder.from_file(ranks_path, pattern)
    count_udf = make_text_udf(
        partial(_count_batch_tokens, encoder=encoder, rule=rule), _COUNTS_SCHEMA
    )
    counts = (
        count_udf("text")
        if sections is None
        else count_udf("text", sections.cast(_SECTIONS_SCHEMA))
    )
    return documents.select("doc_id", counts.alias("counts")).select(
        "doc_id", "counts.*"
    )


def count_field_tokens(
    records: DataFrame,
    ranks_path: str,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "largest",
) -> DataFrame:
    """Concatenate ``fields`` with ``separator`` and apply ``count_tokens`` to the result.

    Each field becomes a section of the same name. Null fields are treated as empty.
    """
    texts = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields]
    sections, start = [], F.lit(0)
    for name, text in zip(fields, texts):
        end = start + F.length(text)
        sections.append(
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    documents = records.select(
        "doc_id",
        F.concat_ws(separator, *texts).alias("text"),
        F.array(*sections).alias("sections"),
    )
    return count_tokens(documents, ranks_path, F.col("sections"), rule)
