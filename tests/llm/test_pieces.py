"""Tests for subword sampling: exact distribution, reproducibility and lossless decoding."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyledger.llm.batches import flatten_utf8
from skyledger.llm.inputs import tokenizer_file
from skyledger.llm.piece_lattice import MAX_CHUNK_LENGTH, Vocabulary
from skyledger.llm.pieces import decode_pieces, encode_pieces
from skyledger.llm.queries import PIECE_MODEL
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    read_rows,
    table,
)
from tests.support import assert_rows_equal, collect_tuples


@pytest.fixture(scope="module")
def model_path() -> str:
    return tokenizer_file(PIECE_MODEL)


def _enumerate_segmentations(
    model: SentencePieceProcessor, text: str
) -> list[tuple[int, ...]]:
    splits = [(model.piece_to_id(text[:i]), text[i:]) for i in range(1, len(text) + 1)]
    valid_splits = [
        (piece, suffix) for piece, suffix in splits if not model.is_unknown(piece)
    ]
    segmentations = [
        (piece, *tail)
        for piece, suffix in valid_splits
        for tail in _enumerate_segmentations(model, suffix)
    ]
    return segmentations if text else [()]


@pytest.mark.parametrize("alpha", [0.0, 0.15])
def test_samples_segmentations_in_proportion_to_weight(spark, model_path, alpha):
    num_samples = 20_000
    docs_df = spark.range(num_samples).select(
        F.col("id").alias("doc_id"), F.lit("rain on").alias("text")
    )
    observed_counts = Counter(
        tuple(row[1])
        for row in collect_tuples(encode_pieces(docs_df.coalesce(1), model_path, alpha))
    )
    log_weights = Vocabulary.from_file(model_path, alpha).log_weights
    segmentations = _enumerate_segmentations(
        SentencePieceProcessor(model_file=model_path), "▁rain▁on"
    )
    weights = {ids: math.exp(log_weights[list(ids)].sum()) for ids in segmentations}
    assert set(observed_counts) <= set(weights) and len(observed_counts) > 20
    for ids, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(observed_counts[ids] - expected) <= 4.5 * math.sqrt(expected) + 1


def test_texts_round_trip_through_decode_pieces_and_sentencepiece(
    spark, model_path, small_dir
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (9, "  two  spaces "),
        *read_rows(small_dir, "documents", "doc_id", "text"),
    ]
    encoded_df = encode_pieces(documents(spark, rows), model_path)
    assert (
        "Exchange" not in get_executed_plan(encoded_df)
        and get_executed_plan(encoded_df).count("ArrowEvalPython") == 1
    )
    decoded_rows = collect_tuples(
        encoded_df.withColumn("decoded", decode_pieces(F.col("piece_ids"), model_path))
    )
    model = SentencePieceProcessor(model_file=model_path)
    for (doc_id, text), row in zip(rows, decoded_rows, strict=True):
        assert row == (doc_id, row[1], len(row[1]), True, text or "")
        assert model.decode(row[1]) == (text or "")


def test_sampling_depends_on_key_and_seed_but_not_batching(
    spark, model_path, small_dir
):
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    baseline = collect_tuples(encode_pieces(documents(spark, rows), model_path))
    assert_rows_equal(
        encode_pieces(documents(spark, rows[::-1]).repartition(3), model_path), baseline
    )
    reseeded = collect_tuples(encode_pieces(documents(spark, rows), model_path, seed=1))
    assert sum(a != b for a, b in zip(baseline, reseeded)) > 0.9 * len(rows)


def test_long_runs_are_chunked_losslessly_at_character_boundaries(spark, model_path):
    texts = ["x" * 10**6, " " * 10**6, "─" * 10**5, "-" * MAX_CHUNK_LENGTH, "-" * 8193]
    data, text_offsets = flatten_utf8(pa.array(texts))
    chunk_offsets = Vocabulary.from_file(model_path).cuts(data, text_offsets)
    assert (
        0 < np.diff(chunk_offsets).min()
        and np.diff(chunk_offsets).max() < MAX_CHUNK_LENGTH + 4
    )

    rows = list(enumerate(texts))
    encoded_rows = collect_tuples(encode_pieces(documents(spark, rows), model_path))
    model = SentencePieceProcessor(model_file=model_path)
    assert [model.decode(row[1]) for row in encoded_rows] == texts
    assert not any(
        model.is_byte(piece) for row in encoded_rows for piece in set(row[1])
    )
    single_batch_df = documents(spark, rows[::-1]).coalesce(1)
    assert (
        collect_tuples(encode_pieces(single_batch_df, model_path)) == encoded_rows[::-1]
    )


def test_decoding_skips_control_pieces_and_replaces_invalid_utf8(spark, model_path):
    ids_df = table(
        spark, "ids array<int>", [([1, 264, 2],), ([3 + 0xE2],), ([],), (None,)]
    )
    decoded_df = ids_df.select(decode_pieces(F.col("ids"), model_path))
    assert collect_tuples(decoded_df) == [("a",), ("\ufffd",), ("",), (None,)]


def test_handles_empty_input_and_null_text(spark, model_path):
    assert not collect_tuples(encode_pieces(documents(spark, []), model_path))
    assert collect_tuples(encode_pieces(documents(spark, [(1, None)]), model_path)) == [
        (1, [], 0, True)
    ]
