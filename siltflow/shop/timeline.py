"""Order timeline: orders and their status events projected onto a common schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from siltflow.shop.feeds import ORDERS, STATUS

TIMELINE_SCHEMA = "flow_name string, order_id bigint, event_name string, event_time timestamp, customer_id bigint, amount double"


def order_events(silver_orders: DataFrame) -> DataFrame:
    """Map each order to an ORDERED timeline event."""
    return silver_orders.select(
        lit(ORDERS).alias("flow_name"),
        "order_id",
        lit("ORDERED").alias("event_name"),
        col("order_timestamp").alias("event_time"),
        "customer_id",
        "amount",
    )


def status_events(silver_statuses: DataFrame) -> DataFrame:
    """Map each status record to a timeline event, using the status as the event name."""
    return silver_statuses.select(
        lit(STATUS).alias("flow_name"),
        "order_id",
        col("status").alias("event_name"),
        col("status_timestamp").alias("event_time"),
    )
