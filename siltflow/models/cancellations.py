"""Predict the cancellation risk of new orders using logistic regression on order attributes."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from siltflow.operators.joins import join_lookup
from siltflow.operators.skew import HotKeys
from siltflow.runtime.scratch import IterationCheckpointer, staged
from siltflow.shop.orders import is_reportable
from siltflow.shop.statuses import CANCELLED, DELIVERED, get_current_statuses
from siltflow.storage.tables import Table

# SQL expressions for the features shared by all countries. Infinite amounts are clamped to a finite maximum.
_FEATURES = (
    "1D",
    "ln(least(greatest(amount, 1e-300), 1e300))",
    "double(notifications <=> 'Y')",
)
# Ridge penalty, expressed as the precision of a normal prior on each weight.
_PRIOR_PRECISION = 4.0
_TOLERANCE = 1e-3
_MAX_LOG_ODDS = 20.0


def labelled_orders(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the first reportable record per order id with a ``cancelled`` label, null until cancelled or delivered."""
    first_record = F.min(
        struct("batch_no", "amount", "country_code", "notifications")
    ).alias("first")
    deduplicated = (
        orders.filter(is_reportable() & col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(first_record)
    )
    cancelled = when(
        col("status").isin(CANCELLED, DELIVERED), col("status") == CANCELLED
    )
    labels = get_current_statuses(statuses).select(
        "order_id", cancelled.alias("cancelled")
    )
    return deduplicated.select("order_id", "first.*").join(labels, "order_id", "left")


def fit_cancellation_model(labelled: DataFrame, model: Table) -> None:
    """Fit on all orders with a known outcome using Newton's method, and store a ``country_weight`` per country code.

    Countries are coupled only through the few shared weights. Each step therefore eliminates the country weights on
    the executors, using one row per country, and collects only the small reduced system (the Schur complement).
    """
    completed_orders = labelled.dropna(subset="cancelled").select(
        "country_code", "amount", "notifications", "cancelled"
    )
    observation = Observation()
    with staged(
        completed_orders.observe(
            observation, expr("(count_if(cancelled) + 1) / (count(*) + 2) AS rate")
        )
    ) as training_df:
        initial_weights = np.zeros(len(_FEATURES))
        initial_weights[0] = math.log(
            observation.get["rate"] / (1 - observation.get["rate"])
        )
        shared_weights, country_weights = initial_weights, training_df.select(
            "country_code", lit(0.0).alias("country_weight")
        ).limit(0)
        hot_keys, checkpointer, max_change = (
            HotKeys(training_df, ["country_code"]),
            IterationCheckpointer(),
            math.inf,
        )
        while max_change > _TOLERANCE:
            scored_df = join_lookup(
                training_df, country_weights, ["country_code"], hot=hot_keys
            ).withColumn("risk", _cancellation_probability(shared_weights))
            shared_step, country_weights, max_change = _newton_step(
                scored_df, shared_weights - initial_weights, checkpointer
            )
            shared_weights = shared_weights - shared_step
        model.replace(
            country_weights, notes=lambda: {"shared_weights": shared_weights.tolist()}
        )


def with_risk(orders: DataFrame, model: Table) -> DataFrame:
    """Add ``risk``, strictly between 0 and 1, to a batch or a stream. Null and unseen countries get zero weight."""
    joined = join_lookup(orders, model.read(), ["country_code"])
    return joined.withColumn(
        "risk", _cancellation_probability(model.last_note("shared_weights"))
    ).drop("country_weight")


def _cancellation_probability(shared_weights: Sequence[float]) -> Column:
    terms = [
        "coalesce(country_weight, 0D)",
        *(f"{float(w)!r}D * {x}" for w, x in zip(shared_weights, _FEATURES)),
    ]
    return expr(
        f"1 / (1 + exp(-least(greatest({' + '.join(terms)}, -{_MAX_LOG_ODDS}D), {_MAX_LOG_ODDS}D)))"
    )


def _newton_step(
    scored_df: DataFrame,
    offset_from_prior: np.ndarray,
    checkpointer: IterationCheckpointer,
) -> tuple[np.ndarray, DataFrame, float]:
    """Return the step to subtract from the shared weights, the new country weights, and a bound on any weight change."""
    indices = range(len(_FEATURES))
    index_pairs = [(j, k) for j in indices for k in indices]
    agg_exprs = [
        f"sum((risk - double(cancelled)) * {x}) AS slope_{j}"
        for j, x in enumerate(_FEATURES)
    ]
    agg_exprs += [
        f"sum(risk * (1 - risk) * {_FEATURES[j]} * {_FEATURES[k]}) AS bend_{j}_{k}"
        for j, k in index_pairs
    ]
    country_stats = (
        scored_df.groupBy("country_code")
        .agg(expr("coalesce(max(country_weight), 0D) AS weight"), *map(expr, agg_exprs))
        .withColumn(
            "give",
            expr(
                f"double(country_code IS NOT NULL) / (bend_0_0 + {_PRIOR_PRECISION}D)"
            ),
        )
        .withColumn("pull", expr(f"give * (slope_0 + {_PRIOR_PRECISION}D * weight)"))
    )
    gradient_exprs = [f"sum(slope_{j} - bend_0_{j} * pull)" for j in indices]
    hessian_exprs = [
        f"sum(bend_{j}_{k} - bend_0_{j} * bend_0_{k} * give)" for j, k in index_pairs
    ]
    totals_sql = ", ".join(["max(abs(pull))", *gradient_exprs, *hessian_exprs])
    observation = Observation()
    country_stats = checkpointer.advance(
        country_stats.observe(observation, expr(f"array({totals_sql}) AS totals"))
    )

    max_country_step, *reduced_system = (
        total or 0.0 for total in observation.get["totals"]
    )
    hessian = np.reshape(
        reduced_system[len(indices) :], (len(indices), -1)
    ) + _PRIOR_PRECISION * np.eye(len(indices))
    shared_step = np.linalg.solve(
        hessian, reduced_system[: len(indices)] + _PRIOR_PRECISION * offset_from_prior
    )
    max_change = max_country_step + np.abs(shared_step).sum()
    # A full step can overshoot far from the optimum, so apply the damping of Bach (2010) for the logistic loss.
    damping = math.log1p(max_change) / max_change if max_change else 1.0
    country_step = col("pull") - col("give") * sum(
        col(f"bend_0_{j}") * float(shared_step[j]) for j in indices
    )
    country_weights = country_stats.select(
        "country_code", (col("weight") - damping * country_step).alias("country_weight")
    )
    return damping * shared_step, country_weights.dropna(), max_change
