"""Order status transformations: silver cleansing, latest status, status history and joins with orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, when, window

from siltflow.functions.times import interval_between, micros_between
from siltflow.operators.casts import select_and_cast
from siltflow.operators.changes import ChangeFeed
from siltflow.operators.expectations import DROP, WARN, Expectation, enforce
from siltflow.operators.intervals import Interval, interval_join
from siltflow.operators.latest import latest_per_key
from siltflow.operators.ordering import NEXT_COL, distinct_with_next
from siltflow.shop.feeds import FEED_FIELDS, PROVENANCE_FIELDS, STATUS

CREATED, SHIPPED, DELIVERED, CANCELLED = KNOWN_STATUSES = (
    "CREATED",
    "SHIPPED",
    "DELIVERED",
    "CANCELLED",
)

VALID_ORDER_ID = Expectation("valid_order_id", "order_id IS NOT NULL", DROP)
KNOWN_STATUS = Expectation("known_status", f"status IN {KNOWN_STATUSES}", WARN)
STATUS_RULES = (VALID_ORDER_ID, KNOWN_STATUS)

EVENT_ORDER = ("status_timestamp", "status")

# Match status events within one day of the order. Either side may arrive up to two days late.
FIRST_DAY_INTERVAL = Interval(
    "order_id", "order_timestamp", "status_timestamp", within=timedelta(days=1)
)
ALLOWED_LATENESS = timedelta(days=2)
FIRST_DAY_COLUMNS = (
    "order_id",
    "order_timestamp",
    "status_timestamp",
    "status",
    "customer_id",
    "country_code",
    "amount",
)

# Keep the latest event for each order and status.
MILESTONE_FEED = ChangeFeed(
    ("order_id", "status"),
    "status_timestamp",
    except_columns=("processing_time", "batch_no"),
)


def typed_statuses(bronze: DataFrame) -> DataFrame:
    """Cast bronze status events and parse their timestamps. String values are left unchanged."""
    return select_and_cast(
        bronze,
        {**FEED_FIELDS[STATUS], "status_timestamp": "timestamp", **PROVENANCE_FIELDS},
    )


def silver_statuses(bronze: DataFrame) -> DataFrame:
    """Build silver rows by casting bronze events and enforcing the status expectations."""
    return enforce(typed_statuses(bronze), STATUS_RULES)


def latest_statuses(silver: DataFrame) -> DataFrame:
    """Return the latest event per order, breaking ties by greatest status, then by latest arrival."""
    return latest_per_key(silver.drop("batch_no"), ["order_id"], EVENT_ORDER)


def get_current_statuses(silver: DataFrame) -> DataFrame:
    """Return :func:`latest_statuses` without provenance columns, which are dropped before the shuffle."""
    return latest_statuses(silver.select(*FEED_FIELDS[STATUS]))


def count_hourly_statuses(silver: DataFrame) -> DataFrame:
    """Count events per UTC hour and status, grouping unknown statuses as OTHER. Supports batch and streaming."""
    status_group = (
        when(KNOWN_STATUS.violated, "OTHER")
        .otherwise(col("status"))
        .alias("status_group")
    )
    counts = silver.groupBy(window("status_timestamp", "1 hour"), status_group).agg(
        count("*").alias("event_count")
    )
    return counts.select(
        col("window.start").alias("hour_start"), "status_group", "event_count"
    )


def first_day_statuses(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Join orders to their silver status events within one day, adding the elapsed time as ``status_delay``."""
    delay = interval_between("order_timestamp", "status_timestamp").alias(
        "status_delay"
    )
    return interval_join(orders, statuses, FIRST_DAY_INTERVAL).select(
        *FIRST_DAY_COLUMNS, delay
    )


def status_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order's status, sequenced by event time."""
    event_time = col("status_timestamp")
    next_event_time = col(NEXT_COL)["status_timestamp"]
    # For events with the same timestamp, keep the last in sort order, which has the greatest status.
    return (
        distinct_with_next(silver, ["order_id"], EVENT_ORDER)
        .filter(event_time.isNotNull() & ~next_event_time.eqNullSafe(event_time))
        .select(
            "order_id",
            "status",
            event_time.alias("valid_from"),
            next_event_time.alias("valid_to"),
        )
    )


def get_status_transitions(silver: DataFrame) -> DataFrame:
    """Pair each distinct event with the order's next event: order_id, from_status, to_status, seconds.

    ``to_status`` and ``seconds`` are null for an order's last event.
    """
    with_next_df = distinct_with_next(
        silver.filter(col("status").isNotNull()), ["order_id"], EVENT_ORDER
    )
    # Null timestamps sort first, so those events are never the successor of a retained row.
    return with_next_df.filter(col("status_timestamp").isNotNull()).select(
        "order_id",
        col("status").alias("from_status"),
        col(NEXT_COL)["status"].alias("to_status"),
        (
            micros_between("status_timestamp", col(NEXT_COL)["status_timestamp"]) / 1e6
        ).alias("seconds"),
    )


def transition_summary(silver: DataFrame) -> DataFrame:
    """Aggregate the count, distinct orders, and average and maximum duration of each status transition."""
    return (
        get_status_transitions(silver)
        .filter(col("to_status").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("transitions"),
            count_distinct("order_id").alias("order_count"),
            avg("seconds").alias("avg_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def get_first_milestones(
    silver: DataFrame, statuses: tuple[str, ...] = KNOWN_STATUSES
) -> DataFrame:
    """Return the earliest timestamp per order for each of ``statuses``: created_at, shipped_at and so on."""
    first_timestamps = [
        F.min(when(col("status") == status, col("status_timestamp"))).alias(
            f"{status.lower()}_at"
        )
        for status in statuses
    ]
    return (
        silver.filter(col("status").isin(*statuses))
        .groupBy("order_id")
        .agg(*first_timestamps)
    )
