"""Exact round-trip tests for Simple-8b frames, the per-word encoder and token files."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries, simple8b
from skyledger.llm.inputs import tokenizer_file
from skyledger.llm.text_encoder import TextEncoder
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.session import session_settings
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text, read_rows
from tests.support import assert_rows_equal, collect_tuples

TEXT_FRAGMENTS = [
    *"aBé\u0301 \n\x00\x1c\u00a0.,;!?'9Σİ岚<",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder.from_file(tokenizer_file(queries.WORD_TOKENIZER))


def _reference_token_ids(encoder: TextEncoder, text: str | None) -> list[int]:
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def _encode_texts(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    encoded_slices = encoder.encode(pa.array(texts, pa.string()))
    return [ids for _, id_lists in encoded_slices for ids in id_lists.to_pylist()]


@given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8),
    st.sampled_from([1, 15, 30]),
    st.data(),
)
@settings(deadline=None)
def test_any_frame_range_decodes_to_original_values(runs, slot_bits, data):
    rng = np.random.default_rng(0)
    parts = [rng.integers(0, 2**bits, count, np.uint64) for bits, count in runs]
    values = np.concatenate([np.zeros(0, np.uint64), *parts])
    frame = simple8b.encode(values, slot_bits)
    assert np.array_equal(simple8b.decode(frame), values)
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert np.array_equal(simple8b.decode(frame, start, stop), values[start:stop])


def test_outlier_is_escaped_without_widening_other_slots():
    frame = simple8b.encode(np.array([6] * 19 + [40_000], np.uint32))
    twenty_slots_of_three_bits = 4 << 60 | (1 << 57) - 1
    assert frame[32:] == twenty_slots_of_three_bits.to_bytes(8, "little") + b"\x40\x9c"
    with pytest.raises(ValueError):
        simple8b.decode(b"?" + frame[1:])


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=5
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.by_word
    assert _encode_texts(encoder, texts) == [
        _reference_token_ids(encoder, text) for text in texts
    ]


def test_encodes_words_shared_across_large_batch_slices(encoder):
    texts = [f"{generate_text(n % 3, 50)}, {n}" + " " * 700_000 for n in range(4)]
    assert _encode_texts(encoder, texts) == [
        _reference_token_ids(encoder, text.strip()) for text in texts
    ]


def test_whitespace_preserving_tokenizer_uses_full_text_encoding():
    bpe_encoder = TextEncoder.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert not bpe_encoder.by_word
    assert _encode_texts(bpe_encoder, ["Two  spaces.\n", ""]) == [
        _reference_token_ids(bpe_encoder, "Two  spaces.\n"),
        [],
    ]


def test_token_files_contain_all_documents_sorted_by_id(spark, encoder, tmp_path):
    rows = EDGE_CASE_DOCUMENTS + [
        (1000 - 3 * n, generate_text(n, 4 * n)) for n in range(100)
    ]
    output_path = str(tmp_path / "tokens")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, rows),
            output_path,
            tokenizer_file(queries.WORD_TOKENIZER),
            2,
        )
    assert len(list(tmp_path.glob("tokens/*.parquet"))) > 1

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    token_ids = [[*_reference_token_ids(encoder, text), 2] for _, text in rows]
    expected = list(
        zip(
            [row[0] for row in rows],
            accumulate(map(len, token_ids), initial=0),
            token_ids,
        )
    )
    assert_rows_equal(read_token_files(spark, output_path), expected)
    expected_in_range = [
        row for row in expected if row[0] is not None and 8 <= row[0] <= 800
    ]
    assert_rows_equal(
        read_token_files(spark, output_path, id_range=(8, 800)), expected_in_range
    )


def test_empty_input_writes_empty_files(spark, tmp_path):
    output_path = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, []), output_path, tokenizer_file(queries.WORD_TOKENIZER), 2
    )
    assert not collect_tuples(read_token_files(spark, output_path))


def test_sample_digests_match_reference_tokenizer(spark, encoder, small_dir):
    expected, offset = [], 0
    for doc_id, text in sorted(read_rows(small_dir, "documents", "doc_id", "text")):
        token_ids = np.array([*_reference_token_ids(encoder, text), 2], "<u4")
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(token_ids.tobytes()))
        )
        offset += len(token_ids)
    assert_rows_equal(queries.token_file_digests(spark, small_dir), expected)
