"""Tests for toxicity models: probability normalization, held-out accuracy and edge cases."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from skyledger.llm import queries
from skyledger.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    generate_text,
    read_rows,
    table,
)
from tests.support import assert_rows_equal, collect_tuples

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic insults: "zorg" is a toxic unigram; "go soak" is a toxic bigram of two harmless words.
VOCABULARY = [word[:4] for word in generate_text(1, 150).split()] + [
    "go far",
    "to soak",
]
INSULTS = ["zorg", "go soak"]


def _generate_text(rng: random.Random, insult: str | None) -> str:
    words = rng.choices(VOCABULARY, k=60)
    for _ in range(2 if insult else 0):
        words.insert(rng.randrange(60), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, _generate_text(rng, INSULTS[n % 2] if n < 160 else None), int(n < 160))
        for n in range(600)
    ]
    duplicate_text = _generate_text(rng, None)
    rows += [(n, duplicate_text, 0) for n in range(600, 900)]
    labels = [(n, toxic) for n, _, toxic in rows] + [
        (0, 0),
        (200, None),
        (None, 1),
        (10**6, 1),
    ]
    return fit_toxicity(
        documents(spark, [row[:2] for row in rows]), table(spark, LABEL_SCHEMA, labels)
    )


def test_probabilities_sum_to_one_for_each_class_and_context(model):
    assert np.allclose(model.token_chance.sum(axis=1), 1)
    assert (model.token_chance > 0).all() and (model.backoff > 0).all()
    previous_tokens = (model.bigrams.to_numpy() + 2**31) >> 32
    context_indices = model.tokens.get_indexer(previous_tokens.astype(np.int32))
    assert len(context_indices)
    for bigram_probs, backoff in zip(model.bigram_chance, model.backoff):
        assert np.allclose(
            np.bincount(context_indices, bigram_probs[:-1], len(backoff)) + backoff, 1
        )


def test_detects_toxic_words_phrases_and_unseen_word_forms(spark, model):
    rng = random.Random(2)
    insults = [None] * 100 + [*INSULTS, "ZORGISH"] * 10
    held_out_df = documents(
        spark, [(n, _generate_text(rng, insult)) for n, insult in enumerate(insults)]
    )
    non_toxic_df = drop_toxic(held_out_df, model)
    assert non_toxic_df.columns == held_out_df.columns
    assert sorted(row[0] for row in collect_tuples(non_toxic_df)) == list(range(100))
    assert "Exchange" not in get_executed_plan(non_toxic_df)


def test_long_text_scores_are_length_normalized(spark, model):
    text = _generate_text(random.Random(3), None) + " "
    docs_df = documents(
        spark, [(1, text * 10), (2, text * 1000), (3, text * 1000 + "zorg")]
    )
    scores = [row[1] for row in collect_tuples(score_toxicity(docs_df, model))]
    assert max(scores) < 0.5 and np.allclose(scores, scores[0], atol=0.01)


def test_scores_all_edge_case_rows(spark, model):
    rows = collect_tuples(score_toxicity(documents(spark, EDGE_CASE_DOCUMENTS), model))
    assert [row[0] for row in rows] == [row[0] for row in EDGE_CASE_DOCUMENTS]
    assert all(0 <= row[1] < 0.5 for row in rows)
    assert np.allclose([row[1] for row in rows[:4]], 161 / 903)
    assert not collect_tuples(score_toxicity(documents(spark, []), model))


@pytest.mark.parametrize("labels, score", [([], 1 / 3), ([(5, 0), (7, 0)], 1 / 5)])
def test_scores_are_constant_when_training_data_lacks_a_class(spark, labels, score):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    settings = ToxicitySettings(rows_per_class=1, model_size=10)
    fitted_model = fit_toxicity(docs_df, table(spark, LABEL_SCHEMA, labels), settings)
    assert_rows_equal(
        score_toxicity(docs_df, fitted_model).select("score"),
        [(score,)] * len(EDGE_CASE_DOCUMENTS),
        1e-9,
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "toxic"))
    rows = collect_tuples(queries.toxicity_scores(spark, sample_dir))
    assert len(rows) == len(read_rows(sample_dir, "documents", "doc_id"))
    assert all(row[1] == (zlib.crc32(str(row[0]).encode()) % 5 == 0) for row in rows)
    labeled_predictions = [
        (labels[row[0]], row[3]) for row in rows if row[1] and row[0] in labels
    ]
    assert (
        np.mean([predicted for toxic, predicted in labeled_predictions if toxic]) >= 0.7
    )
    assert (
        np.mean([predicted for toxic, predicted in labeled_predictions if not toxic])
        <= 0.03
    )
