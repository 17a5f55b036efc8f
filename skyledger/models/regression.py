"""Regressions on small feature sets, fitted by aggregation and returned as column expressions.

A least-squares fit needs only the sums of products of its columns, so it takes one pass in
generated code, and a logistic fit takes a few reweighted passes. MLlib would build a vector per row
and take several times as many passes. Coefficients are rounded so that predictions do not depend
on task completion order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.models.settling import passes

# Just enough regularisation for a unique solution with constant, collinear or separating features.
_RIDGE_PENALTY = 1e-2
_DECIMALS = 6
_CONVERGENCE_TOLERANCE = 1e-2


def _linear_predictor(features: Sequence[str], coefficients: np.ndarray) -> Column:
    intercept, *weights = coefficients.round(_DECIMALS).tolist()
    return sum(
        (F.col(name) * weight for name, weight in zip(features, weights)),
        F.lit(intercept),
    )


def _newton_step(
    df: DataFrame, features: Sequence[str], coefficients: np.ndarray
) -> np.ndarray:
    """Compute the Newton update to the coefficients from ``_residual`` and ``_weight``."""
    terms = [F.lit(1.0), *map(F.col, features)]
    upper = np.triu_indices(len(terms))
    gradient_terms = [F.col("_residual") * term for term in terms]
    hessian_terms = [F.col("_weight") * terms[i] * terms[j] for i, j in zip(*upper)]
    sums = [
        total or 0.0
        for total in df.agg(*map(F.sum, gradient_terms + hessian_terms)).collect()[0]
    ]
    hessian = np.zeros((len(terms), len(terms)))
    hessian[upper] = hessian.T[upper] = sums[len(terms) :]
    penalised = hessian + _RIDGE_PENALTY * np.eye(len(terms))
    return np.linalg.lstsq(
        penalised, sums[: len(terms)] - _RIDGE_PENALTY * coefficients
    )[0]


def fit_linear(
    training_df: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit a linear regression and return its prediction of ``label`` (0 with no training rows)."""
    weighted_df = training_df.withColumns({"_residual": label, "_weight": F.lit(1.0)})
    return _linear_predictor(
        features, _newton_step(weighted_df, features, np.zeros(len(features) + 1))
    )


def fit_probability(
    training_df: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit a logistic regression and return P(``label``), which is 0.5 with no training rows."""

    def predict_probability(coefficients: np.ndarray) -> Column:
        return 1 / (1 + F.exp(-_linear_predictor(features, coefficients)))

    fitted = F.col("_chance")
    newton_columns = {
        "_residual": label.cast("double") - fitted,
        "_weight": fitted * (1 - fitted),
    }
    coefficients = np.zeros(len(features) + 1)
    for _ in passes("the logistic fit"):
        weighted_df = training_df.withColumn(
            "_chance", predict_probability(coefficients)
        ).withColumns(newton_columns)
        step = _newton_step(weighted_df, features, coefficients)
        coefficients += step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    return predict_probability(coefficients)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to a range so that sentinel readings do not distort a fit."""
    return F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))
