"""Jobs that train models on order history. The ``train`` and ``score`` commands do the same on a live warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siltflow.jobs.archive import Archive, is_history
from siltflow.models.absorption import compute_absorption_probabilities
from siltflow.models.segments import FEATURES
from siltflow.models.stored import (
    CANCELLATION_MODEL,
    DELIVERY_MODEL,
    SEGMENT_MODEL,
    Model,
)
from siltflow.runtime.scratch import checkpoint_to_parquet
from siltflow.shop.statuses import CANCELLED, DELIVERED, get_status_transitions

_logger = logging.getLogger(__name__)


def status_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of eventual delivery or cancellation for each status from observed transitions."""
    transitions_df = get_status_transitions(Archive(spark, data_dir).statuses())
    edges_df = transitions_df.select(
        col("from_status").alias("source"), col("to_status").alias("target")
    )
    probabilities_df = compute_absorption_probabilities(
        edges_df, {DELIVERED: "p_delivered", CANCELLED: "p_cancelled"}
    )
    return probabilities_df.withColumnRenamed("state", "status")


def _score_new_orders(archive: Archive, model: Model) -> DataFrame:
    orders_df = checkpoint_to_parquet(model.examples(archive.warehouse))
    _logger.info(
        "The model is stored in %s",
        model.train(archive.warehouse, orders_df.filter(is_history())),
    )
    return model.score(archive.warehouse, orders_df.filter(~is_history()))


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a cancellation model on historical orders, save it, and score new orders."""
    return _score_new_orders(Archive(spark, data_dir), CANCELLATION_MODEL).select(
        "order_id", "cancelled", "risk"
    )


def delivery_time_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a delivery time model on historical orders, save it, and predict delivery times for new orders."""
    predictions_df = _score_new_orders(Archive(spark, data_dir), DELIVERY_MODEL)
    return predictions_df.select("order_id", "actual_hours", "predicted_hours")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and monetary value (RFM), and save the centroids."""
    warehouse = Archive(spark, data_dir).warehouse
    customers_df = SEGMENT_MODEL.examples(warehouse)
    _logger.info(
        "The model is stored in %s", SEGMENT_MODEL.train(warehouse, customers_df)
    )
    return SEGMENT_MODEL.score(warehouse, customers_df).drop(*FEATURES)
