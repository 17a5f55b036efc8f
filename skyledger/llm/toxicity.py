"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic and one for ordinary text.

For a class c, with absolute discount D::

    P_c(w | v) = max(N_c(. v w) - D, 0) / N_c(. v .) + backoff_c(v) * P_c(w)
    P_c(w)     = max(N_c(. w) - D, 0) / N_c(. .)     + backoff_c    * P_shared(w)

N is a continuation count: the number of distinct tokens seen in place of the dots. Both n-gram
orders use it, so a passage duplicated across documents is counted only once.

An n-gram keeps its per-class counts only if they differ significantly between the classes. Rare and
non-discriminative n-grams pass their whole count to the backoff distribution, which pools both
classes, so sampling noise in their counts cannot affect the classification.

Tokens are subword pieces of a few characters, so inflected forms of a word share statistics.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    explode_indices,
    make_text_udf,
)
from skyledger.llm.words import Words, hash_ranges
from skyledger.sources.scratch import materialize

_CLASSES = ("ordinary", "toxic")
_CONTEXT_COLUMNS = tuple(f"{name}_contexts" for name in _CLASSES)
_BOUNDARY_TOKEN = 0
_SCORE_SCHEMA = (
    "struct<score double, toxic_log_likelihood double, ordinary_log_likelihood double>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for training and scoring.

    * ``rows_per_class``: maximum number of labelled training documents per class.
    * ``model_size``: maximum number of tokens, and of bigrams, in the vocabulary. Out-of-vocabulary
      n-grams are scored through the shared backoff.
    * ``min_evidence``, ``min_ratio``: minimum G statistic and minimum ratio between the class rates
      for an n-gram to keep its per-class counts.
    * ``horizon``: cap on the token count that scales a text's mean log-likelihood ratio.
    """

    rows_per_class: int = 10_000
    model_size: int = 100_000
    piece_letters: int = 4
    discount: float = 0.75
    min_evidence: float = 15.0
    min_ratio: float = 6.0
    horizon: int = 200


@dataclass(frozen=True)
class ToxicityModel:
    """Probability tables with one row per class and a final out-of-vocabulary column."""

    settings: ToxicitySettings
    prior_log_odds: float
    tokens: pd.Index
    token_chance: np.ndarray
    backoff: np.ndarray
    bigrams: pd.Index
    bigram_chance: np.ndarray

    def judge(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (0 to 1) and each class's mean log-likelihood per token."""
        return make_text_udf(self._judge, _SCORE_SCHEMA)(text)

    def _judge(self, texts: pa.Array) -> pa.Array:
        tokens, offsets = _tokenize(texts, self.settings.piece_letters)
        token_idx = self.tokens.get_indexer(tokens)
        bigram_idx = self.bigrams.get_indexer(_bigram_keys(np.roll(tokens, 1), tokens))
        probs = self.backoff.take(np.roll(token_idx, 1), 1) * self.token_chance.take(
            token_idx, 1
        )
        probs += self.bigram_chance.take(bigram_idx, 1)
        lengths = np.diff(offsets)
        ordinary_ll, toxic_ll = (
            np.add.reduceat(np.log(probs), offsets[:-1], axis=1) / lengths
        )
        log_ratio = np.minimum(lengths - 1, self.settings.horizon) * (
            toxic_ll - ordinary_ll
        )
        score = np.exp(-np.logaddexp(0, -(self.prior_log_odds + log_ratio)))
        return to_struct_array(
            score=score,
            toxic_log_likelihood=toxic_ll,
            ordinary_log_likelihood=ordinary_ll,
        )


def _tokenize(texts: pa.Array, letters: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit subword hashes, with a boundary token after each text, and per-text offsets."""
    words = Words.of(texts)
    piece_counts = (words.ends - words.starts + letters - 1) // letters
    word_idx, piece_idx = explode_indices(piece_counts)
    starts = words.starts[word_idx] + piece_idx * letters
    hashes = hash_ranges(
        words.points, starts, np.minimum(starts + letters, words.ends[word_idx])
    )
    tokens = (hashes.astype(np.int32) << 2) | np.where(
        piece_idx == 0, np.int32(1), np.int32(2)
    )
    offsets = lengths_to_offsets(piece_counts)[words.bounds]
    return np.insert(tokens, offsets[1:], _BOUNDARY_TOKEN), offsets + np.arange(
        len(offsets)
    )


def _bigram_keys(previous: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return (previous.astype(np.int64) << 32) + tokens


def _trigrams(texts: pa.Array, letters: int) -> pa.Array:
    tokens, offsets = _tokenize(texts, letters)
    previous = np.roll(tokens, 1)
    before = np.where(previous == _BOUNDARY_TOKEN, previous, np.roll(tokens, 2))
    return to_list_array(
        offsets, to_struct_array(before=before, previous=previous, token=tokens)
    )


def _count_bigrams(training: DataFrame, letters: int) -> DataFrame:
    """Compute each bigram's continuation count per class."""
    trigrams_udf = make_text_udf(
        partial(_trigrams, letters=letters),
        "array<struct<before int, previous int, token int>>",
    )
    return (
        training.select("is_toxic", F.inline(trigrams_udf("text")))
        .distinct()
        .groupBy("previous", "token")
        .agg(
            F.count_if(~F.col("is_toxic")).alias("ordinary"),
            F.count_if("is_toxic").alias("toxic"),
        )
    )


def _count_tokens(bigrams: DataFrame) -> DataFrame:
    """Compute each token's total count as a bigram prefix and its continuation count, per class."""
    prefixes = bigrams.select(F.col("previous").alias("token"), *_CLASSES)
    suffixes = bigrams.select(
        "token",
        *[
            (F.col(name) > 0).cast("long").alias(f"{name}_contexts")
            for name in _CLASSES
        ],
    )
    return (
        prefixes.unionByName(suffixes, allowMissingColumns=True)
        .groupBy("token")
        .agg(*_count_aggregates())
    )


def _count_aggregates() -> list[Column]:
    return [
        F.zeroifnull(F.sum(name)).alias(name) for name in (*_CLASSES, *_CONTEXT_COLUMNS)
    ]


def _g_statistic(
    columns: tuple[str, str], totals: dict, settings: ToxicitySettings
) -> Column:
    """Return the G statistic of two counts, or null if ``min_evidence`` or ``min_ratio`` is unmet."""
    first_count, second_count = (F.col(name) for name in columns)
    class_totals = [totals[name] for name in columns]
    if not all(class_totals):
        return F.lit(None).cast("double")
    rates = [first_count / class_totals[0], second_count / class_totals[1]]
    pooled_rate = (first_count + second_count) / sum(class_totals)
    statistic = 2 * sum(
        F.when(count > 0, count * F.log(rate / pooled_rate)).otherwise(0.0)
        for count, rate in zip((first_count, second_count), rates)
    )
    meets_min_ratio = F.greatest(*rates) >= settings.min_ratio * F.least(*rates)
    return F.when(meets_min_ratio & (statistic >= settings.min_evidence), statistic)


def _smooth_counts(
    tokens: pd.DataFrame, bigrams: pd.DataFrame, totals: dict, discount: float
) -> dict[str, pd.Index | np.ndarray]:
    """Build the model's smoothed probability tables from the vocabulary counts."""

    def to_class_matrix(counts: pd.DataFrame, columns: tuple[str, str]) -> np.ndarray:
        return np.pad(counts[list(columns)].to_numpy(float).T, [(0, 0), (0, 1)])

    vocab = pd.Index(tokens["token"].to_numpy(np.int32))
    context_counts = to_class_matrix(tokens, _CONTEXT_COLUMNS)
    context_totals = np.array([[totals[name]] for name in _CONTEXT_COLUMNS], float)
    class_mass = np.maximum(context_counts - discount, 0) * np.append(
        tokens["evidence"].notna(), False
    )
    shared_mass = (context_counts - class_mass).sum(axis=0)
    # Split the remaining mass evenly among pruned tokens and one placeholder for all unseen tokens.
    shared_mass[-1] = context_totals.sum() - context_counts.sum() + 1
    shared_mass /= shared_mass.sum()
    shared_mass[-1] /= totals["tokens"] - len(vocab) + 1
    class_mass /= np.maximum(context_totals, 1)

    bigrams = bigrams[bigrams["previous"].isin(vocab)]
    previous, token = (
        bigrams[name].to_numpy(np.int32) for name in ("previous", "token")
    )
    prefix_idx = np.append(vocab.get_indexer(previous), len(vocab))
    prefix_totals = np.maximum(to_class_matrix(tokens, _CLASSES)[:, prefix_idx], 1)
    bigram_probs = (
        np.maximum(to_class_matrix(bigrams, _CLASSES) - discount, 0) / prefix_totals
    )
    return {
        "tokens": vocab,
        "token_chance": class_mass
        + (1 - class_mass.sum(axis=1, keepdims=True)) * shared_mass,
        "backoff": np.array(
            [1 - np.bincount(prefix_idx, probs) for probs in bigram_probs]
        ),
        "bigrams": pd.Index(_bigram_keys(previous, token)),
        "bigram_chance": bigram_probs,
    }


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit both models to the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Counting runs in Spark; only the size-capped model is collected to the driver. Null and
    unmatched labels are ignored, and a document with conflicting labels is treated as toxic. Unless
    both classes have labelled documents, every text gets the same score (1/3 if neither has any).
    """
    matched_labels = materialize(
        labels.groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("is_toxic"))
        .dropna()
        .join(documents.select("doc_id").distinct(), "doc_id")
    )
    labels_by_class = [
        matched_labels.where(~F.col("is_toxic")),
        matched_labels.where("is_toxic"),
    ]
    ordinary_count, toxic_count = (df.count() for df in labels_by_class)
    ordinary, toxic = (
        df.orderBy(F.xxhash64("doc_id")).limit(settings.rows_per_class)
        for df in labels_by_class
    )
    training = documents.select("doc_id", "text").join(
        F.broadcast(ordinary.union(toxic)), "doc_id"
    )

    bigrams = materialize(_count_bigrams(training, settings.piece_letters))
    tokens = materialize(_count_tokens(bigrams))
    totals = (
        tokens.agg(F.count("*").alias("tokens"), *_count_aggregates()).first().asDict()
    )

    ranked_tokens = tokens.withColumn(
        "evidence", _g_statistic(_CONTEXT_COLUMNS, totals, settings)
    ).orderBy(
        F.desc_nulls_last("evidence"),
        F.desc(F.col("ordinary") + F.col("toxic")),
        "token",
    )
    ranked_bigrams = (
        bigrams.withColumn("evidence", _g_statistic(_CLASSES, totals, settings))
        .where(F.col("evidence").isNotNull())
        .orderBy(F.desc("evidence"), "previous", "token")
    )
    vocab_counts = [
        df.limit(settings.model_size).toArrow().to_pandas()
        for df in (ranked_tokens, ranked_bigrams)
    ]
    prior_log_odds = math.log((toxic_count + 1) / (ordinary_count + 2))
    return ToxicityModel(
        settings,
        prior_log_odds,
        **_smooth_counts(*vocab_counts, totals, settings.discount),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and both log-likelihoods, using only its full text.

    Texts that are null or have no words score the toxic class prior. Duplicate rows and null ids
    are scored normally, and other columns are ignored. No shuffle is required.
    """
    scored = documents.select("doc_id", model.judge("text").alias("verdict"))
    return scored.select("doc_id", "verdict.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return documents.where(model.judge("text")["score"] < threshold)
