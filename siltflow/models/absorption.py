"""Absorption probabilities of a Markov chain built from observed transitions, solved by state elimination.

Eliminating a state joins its incoming transitions with its outgoing ones. This is exact even with cycles, and
non-adjacent states can be eliminated in the same join. States are free text, so there may be any number of rare
ones. These are eliminated on the cluster, and the few remaining states are solved as a small matrix on the driver.
Back-substitution then gives the probabilities of the eliminated states.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    log2,
    struct,
    xxhash64,
)

from siltflow.operators.joins import join_lookup
from siltflow.runtime.scratch import (
    IterationCheckpointer,
    staged,
    checkpoint_to_parquet,
)


def compute_absorption_probabilities(
    observed_transitions: DataFrame,
    absorbing_states: Mapping[str, str],
    max_driver_states: int = 1000,
) -> DataFrame:
    """Compute each state's probability of being absorbed in each of ``absorbing_states``.

    Args:
        observed_transitions: one row per transition, with ``source`` and ``target``. A null target only declares that
            the state exists. A walk that reaches a non-absorbing state with no outgoing transitions is never absorbed.
        absorbing_states: maps each absorbing state to the name of its output column.
        max_driver_states: the maximum number of states to collect to the driver. Does not affect the result.

    Returns:
        ``state``, ``moves`` (its number of observed outgoing transitions), and one probability per absorbing state.
    """
    counts = checkpoint_to_parquet(
        observed_transitions.groupBy("source", "target").agg(
            count("target").alias("weight")
        )
    )
    states = counts.groupBy(col("source").alias("state")).agg(
        F.sum("weight").alias("moves")
    )
    with ExitStack() as stack:
        transitions, eliminated = (
            stack.enter_context(
                staged(
                    _to_transition_probabilities(
                        counts.filter(~col("source").isin(*absorbing_states))
                    )
                )
            ),
            [],
        )
        while transitions.select("source").distinct().count() > max_driver_states:
            states_to_eliminate = _select_states_to_eliminate(
                transitions, seed=len(eliminated)
            )
            eliminated.append(
                stack.enter_context(
                    staged(
                        join_lookup(
                            transitions, states_to_eliminate, ["source"], "left_semi"
                        )
                    )
                )
            )
            transitions = stack.enter_context(
                staged(_bypassing(transitions, eliminated[-1]))
            )

        probabilities, checkpointer = (
            _solve_absorption(transitions, absorbing_states),
            IterationCheckpointer(),
        )
        for eliminated_transitions in reversed(eliminated):
            weighted_sums = [
                F.sum(col("weight") * col(name)) for name in absorbing_states.values()
            ]
            new_probabilities = (
                join_lookup(eliminated_transitions, probabilities, ["target"], "inner")
                .groupBy("source")
                .agg(*weighted_sums)
            )
            probabilities = checkpointer.advance(probabilities.union(new_probabilities))
    return join_lookup(
        states, probabilities.withColumnRenamed("target", "state"), ["state"]
    ).fillna(0.0, list(absorbing_states.values()))


def _to_transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Normalise each state's outgoing weights to sum to 1. Self-loops are dropped, as they only delay absorption."""
    weights = (
        transitions.filter("source != target")
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("sum"))
    )
    totals = weights.groupBy("source").agg(F.sum("sum").alias("total"))
    return weights.join(totals, "source").select(
        "source", "target", (col("sum") / col("total")).alias("weight")
    )


def _select_states_to_eliminate(transitions: DataFrame, seed: int) -> DataFrame:
    """Select the ``source`` states whose elimination causes less fill-in than any neighbour's. A hash breaks ties."""
    endpoints = transitions.selectExpr("source", "1 AS out").union(
        transitions.selectExpr("target", "0")
    )
    fill_in = F.sum("out") * F.sum(1 - col("out"))
    rank = struct(floor(log2(1 + fill_in)), xxhash64("source", lit(seed)), "source")
    ranks = (
        endpoints.groupBy("source")
        .agg(rank.alias("rank"), F.max("out").alias("out"))
        .filter("out = 1")
        .drop("out")
    )
    ranked_transitions = transitions.join(ranks, "source").join(
        ranks.toDF("target", "rival"), "target"
    )
    return ranks.select("source").subtract(
        ranked_transitions.select(greatest("rank", "rival")["source"])
    )


def _bypassing(transitions: DataFrame, eliminated_transitions: DataFrame) -> DataFrame:
    """Return the remaining states' transitions, redirecting those into an eliminated state to its successors."""
    remaining = join_lookup(
        transitions,
        eliminated_transitions.select("source").distinct(),
        ["source"],
        "left_anti",
    )
    joined = remaining.join(
        eliminated_transitions.toDF("target", "onward", "share"), "target", "left"
    )
    return _to_transition_probabilities(
        joined.selectExpr(
            "source",
            "coalesce(onward, target) AS target",
            "weight * coalesce(share, 1) AS weight",
        )
    )


def _solve_absorption(
    transitions: DataFrame, absorbing_states: Mapping[str, str]
) -> DataFrame:
    """Solve on the driver for the absorption probabilities of all absorbing and source states, keyed by ``target``."""
    states = [
        *absorbing_states,
        *(state for (state,) in transitions.select("source").distinct().collect()),
    ]
    state_index = {state: i for i, state in enumerate(states)}
    transition_matrix = np.zeros((len(states), len(states)))
    for source, target, weight in transitions.filter(
        col("target").isin(states)
    ).collect():
        transition_matrix[state_index[source], state_index[target]] = weight

    # States that cannot reach an absorbing state would make the system singular. Their probabilities are zero.
    reaches_absorbing = np.arange(len(states)) < len(absorbing_states)
    while (
        expanded := reaches_absorbing | (transition_matrix @ reaches_absorbing > 0)
    ).sum() > reaches_absorbing.sum():
        reaches_absorbing = expanded
    probabilities = np.linalg.solve(
        np.eye(len(states)) - transition_matrix * reaches_absorbing[:, None],
        np.eye(len(states), len(absorbing_states)),
    ).clip(0, 1)
    return transitions.sparkSession.createDataFrame(
        pa.table(
            {"target": states, **dict(zip(absorbing_states.values(), probabilities.T))}
        )
    )
