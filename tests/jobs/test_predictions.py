"""Evaluate models on held-out orders or against a reference implementation."""

import random
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count_distinct

from siltflow.jobs import predictions, predictions_sql
from siltflow.models import absorption
from siltflow.models.absorption import compute_absorption_probabilities
from siltflow.models.cancellations import fit_cancellation_model, with_risk
from tests.archives import generate_edge_case_tables, write_archive
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    utc_time,
    create_df,
    run_sql,
    collect_tuples,
)

TERMINAL_STATUSES = ("DELIVERED", "CANCELLED")


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.1")


def reference_absorption_probabilities(transitions):
    """Map each source state to its transition count and absorption probabilities.

    The probabilities come from raising the transition matrix to the power 2 ** 20.
    """
    states = sorted({*TERMINAL_STATUSES, *(source for source, _ in transitions)})
    counts = np.zeros((len(states), len(states)))
    for source, target in transitions:
        if target is not None:
            counts[states.index(source), states.index(target)] += 1
    totals = counts.sum(axis=1)
    transition_matrix = counts / np.maximum(totals, 1)[:, None]
    terminal_indices = [states.index(status) for status in TERMINAL_STATUSES]
    transition_matrix[terminal_indices] = np.eye(len(states))[terminal_indices]
    probabilities = np.linalg.matrix_power(transition_matrix, 2**20)[
        :, terminal_indices
    ]
    return {
        source: [totals[states.index(source)], *probabilities[states.index(source)]]
        for source, _ in transitions
    }


def assert_absorption_probabilities(actual, transitions):
    expected = {
        state: pytest.approx(values, abs=1e-8)
        for state, values in reference_absorption_probabilities(transitions).items()
    }
    assert {state: values for state, *values in collect_tuples(actual)} == expected


def test_outcome_probabilities_match_matrix_power_reference(
    spark, data_root, awkward_archive
):
    for archive in (str(data_root / "sf0.01"), awkward_archive):
        transitions = collect_tuples(
            run_sql(archive, predictions_sql.STATUS_TRANSITION_PAIRS_SQL)
        )
        assert_absorption_probabilities(
            predictions.status_outcome_odds(spark, archive), transitions
        )


@pytest.mark.parametrize("matrix_size", [500, 3])
def test_absorption_handles_closed_cycles_dead_ends_and_more_states_than_matrix_size(
    spark, matrix_size
):
    rare_states = [f"note {i}" for i in range(30)]
    transitions = [
        ("A", "B"),
        ("B", "A"),
        ("A", "A"),
        ("A", "DELIVERED"),
        ("B", "CANCELLED"),
        ("DELIVERED", "A"),
    ] * 200
    transitions += [("A", state) for state in rare_states] + list(
        zip(
            rare_states,
            random.Random(0).choices([*TERMINAL_STATUSES, "B", rare_states[0]], k=30),
        )
    )
    transitions += [
        ("B", "trap"),
        ("trap", "pit"),
        ("pit", "trap"),
        ("A", "dead end"),
        ("dead end", None),
        (TERMINAL_STATUSES[1], None),
    ]
    transitions_df = create_df(spark, "source string, target string", transitions)
    assert_absorption_probabilities(
        compute_absorption_probabilities(
            transitions_df,
            {status: status.lower() for status in TERMINAL_STATUSES},
            matrix_size,
        ),
        transitions,
    )


def test_cycles_through_many_rare_states_need_one_elimination_round(spark, monkeypatch):
    rare_states = [f"note {i}" for i in range(5000)]
    transitions = [
        transition
        for state in rare_states
        for transition in (("HELD", state), (state, "HELD"))
    ]
    transitions += [("HELD", "DELIVERED")] * 3 + [("HELD", "CANCELLED")]
    monkeypatch.setattr(absorption, "_bypassing", Mock(wraps=absorption._bypassing))
    probabilities = compute_absorption_probabilities(
        create_df(spark, "source string, target string", transitions),
        {status: status.lower() for status in TERMINAL_STATUSES},
    )
    assert_same_rows(
        probabilities.drop("moves"),
        [(state, 0.75, 0.25) for state in ("HELD", *rare_states)],
    )
    assert absorption._bypassing.call_count == 1


def test_country_weights_minimise_regularised_loss(spark, warehouse):
    rng = random.Random(0)
    orders = [
        (f"C{n % 90}", rng.uniform(1, 50), rng.choice("YN"), rng.random() < n % 90 / 90)
        for n in range(3000)
    ]
    labelled = create_df(
        spark,
        "country_code string, amount double, notifications string, cancelled boolean",
        orders,
    )
    model = warehouse.table("model")
    fit_cancellation_model(labelled, model)

    scored = with_risk(labelled, model).toArrow().to_pandas()
    weights = dict(collect_tuples(model.read()))
    residuals = scored.cancelled - scored.risk
    assert weights == pytest.approx(
        (residuals.groupby(scored.country_code).sum() / 4).to_dict(), abs=1e-3
    )
    assert model.notes()["shared_weights"][1] == pytest.approx(
        (residuals * np.log(scored.amount)).sum() / 4, abs=1e-2
    )


def get_train_and_scored_orders(archive, statement, scored):
    """Check the job's order IDs and labels against the SQL, then return the training and scored held-out orders."""
    label_col = scored.columns[1]
    assert_matches_sql(
        scored.select("order_id", label_col),
        archive,
        f"SELECT order_id, {label_col} FROM ({statement}) WHERE batch_no > 6",
    )
    labelled = run_sql(archive, statement).to_pandas().dropna(subset=label_col)
    return labelled[labelled.batch_no <= 6], labelled.merge(
        scored.drop(label_col).toArrow().to_pandas()
    )


def test_cancellation_risk_beats_base_rate_and_amount_baselines(spark, sample):
    scored = predictions.cancellation_risk(spark, sample)
    training, held_out = get_train_and_scored_orders(
        sample, predictions_sql.LABELLED_ORDERS_SQL, scored
    )
    cancelled = held_out.cancelled.astype(bool)

    def log_loss(risk):
        return -np.log(np.where(cancelled, risk, 1 - risk)).mean()

    def roc_auc(score):
        return (score.rank()[cancelled].mean() - (cancelled.sum() + 1) / 2) / (
            ~cancelled
        ).sum()

    assert log_loss(held_out.risk) < log_loss(training.cancelled.astype(bool).mean())
    assert roc_auc(held_out.risk) > roc_auc(held_out.amount)


def test_delivery_estimates_beat_country_median_baseline(spark, sample):
    scored = predictions.delivery_time_estimate(spark, sample)
    training, held_out = get_train_and_scored_orders(
        sample, predictions_sql.DELIVERY_HOURS_SQL, scored
    )
    medians = training.groupby("country_code").actual_hours.median()
    baseline = held_out.country_code.map(medians).fillna(training.actual_hours.median())
    assert (held_out.predicted_hours - held_out.actual_hours).abs().mean() < (
        baseline - held_out.actual_hours
    ).abs().mean()


@pytest.mark.parametrize(
    ("job", "statement", "valid"),
    [
        (
            predictions.cancellation_risk,
            predictions_sql.LABELLED_ORDERS_SQL,
            "risk > 0 AND risk < 1",
        ),
        (
            predictions.delivery_time_estimate,
            predictions_sql.DELIVERY_HOURS_SQL,
            "predicted_hours BETWEEN 0 AND 1e6",
        ),
    ],
    ids=["cancellation", "delivery"],
)
def test_edge_case_orders_get_valid_scores_without_label_leakage(
    spark, tmp_path_factory, job, statement, valid
):
    tables = generate_edge_case_tables(seed=3)

    def score_orders(statuses):
        archive = write_archive(
            tmp_path_factory.mktemp("archive"), **tables | {"raw_status": statuses}
        )
        scored = job(spark, archive)
        get_train_and_scored_orders(archive, statement, scored)
        assert scored.where(valid).count() == scored.count() > 0
        return scored.drop(scored.columns[1])

    full_history_scores = score_orders(tables["raw_status"])
    held_out_ids = {order_id for order_id, _ in collect_tuples(full_history_scores)}
    assert_same_rows(
        score_orders(
            [row for row in tables["raw_status"] if row[0] not in held_out_ids]
        ),
        full_history_scores,
    )
    assert score_orders([]).drop("order_id").distinct().count() == 1


def test_segments_are_compact_and_customers_are_assigned_to_nearest_centroid(
    spark, data_root, awkward_archive
):
    for archive in (str(data_root / "sf0.01"), awkward_archive):
        segmented = predictions.customer_segments(spark, archive)
        assert_matches_sql(
            segmented.drop("segment"), archive, predictions_sql.CUSTOMER_TOTALS_SQL
        )

        customers = segmented.toArrow().to_pandas()
        features = pd.concat(
            [
                customers.recency_days,
                np.log(customers[["total_orders", "total_amount"]]),
            ],
            axis=1,
        )
        scaled = (features - features.mean()) / features.std(ddof=0)
        centroids = scaled.groupby(customers.segment).mean()
        squared_distances = (
            (scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2
        ).sum(axis=2)
        assert list(centroids.index) == [0, 1, 2, 3]
        assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.98
        assert (
            squared_distances[customers.index, customers.segment].sum()
            <= 0.55 * (scaled**2).to_numpy().sum()
        )


@pytest.mark.parametrize("amounts", [[5.0], [5.0, 6.0, 7.0, 8.0]])
def test_many_identical_customers_do_not_collapse_segments(spark, tmp_path, amounts):
    orders = [
        (1, "2025-03-08", n, "XA", amount, "Y", 1, "file", utc_time())
        for n, amount in enumerate([5.0] * 99 + amounts)
    ]
    segmented = predictions.customer_segments(
        spark, write_archive(tmp_path, raw_orders=orders)
    )
    assert segmented.agg(count_distinct("segment")).first()[0] == len(amounts)


@pytest.mark.parametrize(
    "job",
    [
        "status_outcome_odds",
        "cancellation_risk",
        "delivery_time_estimate",
        "customer_segments",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_archive, job):
    assert getattr(predictions, job)(spark, empty_archive).collect() == []
