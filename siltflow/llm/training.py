"""Classifier training utilities: bounded sampling of labelled texts, and calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

# Oversample to compensate for rows removed by deduplication.
_OVERSAMPLING_FACTOR = 2.0
_NEWTON_STEPS = 100


def balanced_sample(df: DataFrame, budget: int, cost: Column) -> DataFrame:
    """Return a stratified sample of distinct (``label``, ``text``) rows with total ``cost`` at most ``budget``.

    The budget is split evenly across labels, and any row that costs more than its label's budget is skipped.
    Sampling is based on a hash of the text, so it is independent of partitioning. ``draw`` is the one-based
    row number within each label.
    """
    df = df.filter(col("label").isNotNull() & col("text").isNotNull())
    label_costs = dict(df.groupBy("label").agg(F.sum(cost)).take(budget + 1))
    if len(label_costs) > budget:
        raise ValueError(f"a sample of {budget} cannot hold an example of every label")
    label_budget = budget // max(len(label_costs), 1)
    rates = [
        _OVERSAMPLING_FACTOR * label_budget / max(total, 1)
        for total in label_costs.values()
    ]
    rate = (
        map_from_arrays(lit(list(label_costs)), lit(rates))[col("label")]
        if label_costs
        else lit(0.0)
    )

    uniform_hash = shiftrightunsigned(xxhash64("text"), 11) / float(1 << 53)
    window = Window.partitionBy("label").orderBy(uniform_hash, "text")
    return (
        df.filter((uniform_hash < rate) & (cost <= label_budget))
        .select("label", "text")
        .distinct()
        .withColumns(
            {"draw": row_number().over(window), "spent": F.sum(cost).over(window)}
        )
        .filter(col("spent") <= label_budget)
        .drop("spent")
    )


def sigmoid(logit: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(0.5 * logit)


def smoothed_targets(is_positive: np.ndarray) -> np.ndarray:
    """Apply Platt's label smoothing (rule of succession), so that separable classes yield finite weights."""
    n_positive = np.count_nonzero(is_positive)
    return np.where(
        is_positive,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(is_positive) - n_positive + 2),
    )


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray | float = 1.0,
    ridge: float = 1e-3,
) -> np.ndarray:
    """Fit logistic regression weights to ``targets`` in [0, 1] using Newton's method with step halving."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.sum(counts * (np.logaddexp(0, logits) - targets * logits))
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + ridge * weights
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights
