"""Data quality audits for dropped, duplicate, late and out-of-order rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    struct,
    try_divide,
    try_subtract,
    when,
)

from siltflow.functions.times import to_micros, micros_between, shift_timestamp
from siltflow.operators.intervals import find_unmatched_right
from siltflow.operators.joins import join_lookup
from siltflow.operators.latest import with_max_as_of_step
from siltflow.operators.ordering import NEXT_COL, distinct_with_next
from siltflow.operators.profiles import union_with_source_tag
from siltflow.operators.sizes import materialize_if_small
from siltflow.operators.skew import HotKeys
from siltflow.shop.customers import CUSTOMER_FEED, CUSTOMER_VALUES
from siltflow.shop.feeds import FEED_FIELDS, ORDERS, STATUS
from siltflow.shop.orders import (
    VALID_CUSTOMER_ID,
    VALID_NOTIFICATIONS,
    has_positive_amount,
)
from siltflow.shop.statuses import FIRST_DAY_INTERVAL, ALLOWED_LATENESS


def reconcile_layers(bronze_orders: DataFrame) -> DataFrame:
    """Reconcile bronze, silver and gold order counts per batch, counting excluded orders by first failed check."""
    outcome = (
        when(VALID_CUSTOMER_ID.violated, "no_customer")
        .when(~has_positive_amount().eqNullSafe(True), "bad_amount")
        .when(VALID_NOTIFICATIONS.violated, "bad_flag")
        .otherwise("gold")
    )

    def count_outcome(name: str) -> Column:
        return count_if(col("fate") == name).alias(f"{name}_rows")

    def sum_positive_amounts(condition: Column) -> Column:
        return F.sum(
            when(condition & has_positive_amount(), col("amount")).otherwise(0.0)
        )

    return (
        bronze_orders.withColumn("fate", outcome)
        .groupBy("batch_no")
        .agg(
            count("*").alias("bronze_rows"),
            count_outcome("no_customer"),
            count_if(col("fate") != "no_customer").alias("silver_rows"),
            count_outcome("bad_amount"),
            count_outcome("bad_flag"),
            count_outcome("gold"),
            sum_positive_amounts(col("fate") == "gold").alias("gold_amount"),
            sum_positive_amounts(col("fate") != "gold").alias("lost_amount"),
        )
    )


def _union_with_event_time_progress(
    orders: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Union both silver feeds into ``feed``, ``batch_no``, ``time`` and ``frontier`` columns.

    ``frontier`` is the earlier of the two feeds' maximum event times over all previous batches.
    """
    events = union_with_source_tag(
        {
            ORDERS: orders.select("batch_no", col("order_timestamp").alias("time")),
            STATUS: statuses.select("batch_no", col("status_timestamp").alias("time")),
        },
        "feed",
    )
    max_times = events.groupBy("batch_no").agg(
        *[
            F.max(when(col("feed") == feed, col("time"))).alias(feed)
            for feed in (ORDERS, STATUS)
        ]
    )
    # An unpartitioned window is safe here because the input has only one row per batch.
    prior_batches = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_order_ts = F.max(ORDERS).over(prior_batches)
    max_status_ts = F.max(STATUS).over(prior_batches)
    progress = when(
        max_order_ts.isNotNull() & max_status_ts.isNotNull(),
        least(max_order_ts, max_status_ts),
    )
    return join_lookup(
        events,
        materialize_if_small(max_times.select("batch_no", progress.alias("frontier"))),
        ["batch_no"],
    )


def lateness_by_batch(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count the silver rows at or behind the watermark set by previous batches, per feed and batch."""
    lateness_us = micros_between("time", "frontier") - to_micros(ALLOWED_LATENESS)
    return (
        _union_with_event_time_progress(orders, statuses)
        .groupBy("feed", "batch_no")
        .agg(
            shift_timestamp(F.max("frontier"), -ALLOWED_LATENESS).alias("watermark_at"),
            count("*").alias("row_count"),
            count_if(col("time").isNull()).alias("untimed_rows"),
            count_if(lateness_us >= 0).alias("late_rows"),
            F.max(when(lateness_us >= 0, lateness_us)).alias("max_lateness_us"),
        )
    )


def count_late_rows_by_threshold(
    orders: DataFrame, statuses: DataFrame, hours: Sequence[int]
) -> DataFrame:
    """Count the timestamped silver rows per feed that would be late under each watermark delay in ``hours``."""
    lag_us = micros_between("time", "frontier")
    threshold_counts = [
        struct(
            lit(allowed_hours).alias("allowed_hours"),
            count("time").alias("timed_rows"),
            count_if(lag_us >= to_micros(timedelta(hours=allowed_hours))).alias(
                "late_rows"
            ),
        )
        for allowed_hours in hours
    ]
    return (
        _union_with_event_time_progress(orders, statuses)
        .groupBy("feed")
        .agg(array(*threshold_counts).alias("outcomes"))
        .select("feed", inline("outcomes"))
        .withColumn("late_share", try_divide("late_rows", "timed_rows"))
    )


def repeated_orders(bronze_orders: DataFrame) -> DataFrame:
    """Find duplicate order ids. ``variants`` is 1 for exact duplicates and greater for conflicting versions.

    Distinct counts are expensive, so a plain count first narrows the input to duplicate ids.
    """
    orders = bronze_orders.filter(col("order_id").isNotNull())
    duplicate_ids = (
        orders.groupBy("order_id").count().filter(col("count") > 1).drop("count")
    )
    return (
        join_lookup(orders, duplicate_ids, ["order_id"], "left_semi")
        .groupBy("order_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct(struct(*FEED_FIELDS[ORDERS])).alias("variants"),
            count_distinct("source_file").alias("file_count"),
            F.min("batch_no").alias("first_batch_no"),
            F.max("batch_no").alias("last_batch_no"),
        )
    )


def find_missing_references(
    df: DataFrame, column: str, target: DataFrame, target_column: str
) -> DataFrame:
    """Find values of ``column`` missing from the target. Returns missing_value (string), row_count and first_batch_no.

    Both sides are unioned into one aggregation, so each is reduced to its distinct values before the shuffle.
    """
    references = df.select(
        col(column).alias("value"), "batch_no", lit(False).alias("found")
    )
    target_keys = target.select(
        col(target_column).alias("value"), lit(True).alias("found")
    )
    return (
        references.unionByName(target_keys, allowMissingColumns=True)
        .filter(col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.max("found").alias("found"),
            count("*").alias("row_count"),
            F.min("batch_no").alias("first_batch_no"),
        )
        .filter(~col("found"))
        .select(
            col("value").cast("string").alias("missing_value"),
            "row_count",
            "first_batch_no",
        )
    )


def first_day_misses(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the silver statuses unmatched by the first-day interval join, each with a ``reason``."""
    statuses = statuses.select(*FEED_FIELDS[STATUS])
    hot = HotKeys(statuses, ["order_id"])
    order_times = orders.groupBy("order_id").agg(
        F.min("order_timestamp").alias("earliest"), lit(True).alias("ordered")
    )
    reason = (
        when(col("ordered").isNull(), "no_order")
        .when(col("status_timestamp").isNull() | col("earliest").isNull(), "no_time")
        .when(col("status_timestamp") < col("earliest"), "before_order")
        .otherwise("after_window")
    )
    unmatched = join_lookup(
        find_unmatched_right(orders, statuses, FIRST_DAY_INTERVAL, hot),
        order_times,
        ["order_id"],
        hot=hot,
    )
    return unmatched.select(*statuses.columns, reason.alias("reason"))


def overtaken_changes(changes: DataFrame) -> DataFrame:
    """Find out-of-order changes: those arriving in a later batch than a higher sequence for the same customer.

    ``behind_delete`` flags changes that would restore a deleted customer if applied in arrival order.
    """
    valid_changes = changes.filter(CUSTOMER_FEED.usable)
    arrivals = valid_changes.select("customer_id", "sequence", "batch_no")
    shifted_changes = valid_changes.withColumn(
        "batch_no", col("batch_no").cast("bigint") + 1
    )
    change = struct(
        col("sequence").alias("highest_seen"),
        CUSTOMER_FEED.is_delete.alias("behind_delete"),
    )
    return (
        with_max_as_of_step(
            arrivals, shifted_changes, ["customer_id"], "batch_no", change, "seen"
        )
        .filter(col("seen.highest_seen") > col("sequence"))
        .select(*arrivals.columns, "seen.*")
        .distinct()
    )


def change_feed_health(changes: DataFrame) -> DataFrame:
    """Report duplicates, conflicts, sequence gaps and whether the first change is an insert, per customer."""
    sequence_stats = distinct_with_next(
        changes,
        ["customer_id"],
        ["sequence"],
        count("*").alias("rows"),
        count_distinct(struct("operation", *CUSTOMER_VALUES)).alias("variants"),
        bool_or(col("operation").eqNullSafe("INSERT")).alias("inserts"),
    )
    sequence = col("sequence")
    first_insert = F.min(when(col("inserts"), sequence))
    return sequence_stats.groupBy("customer_id").agg(
        F.sum("rows").alias("changes"),
        F.sum(when(sequence.isNull(), col("rows")).otherwise(0)).alias("unsequenced"),
        F.sum(
            when(sequence.isNotNull(), col("rows") - col("variants")).otherwise(0)
        ).alias("repeats"),
        count_if(sequence.isNotNull() & (col("variants") > 1)).alias("conflicts"),
        count_if(try_subtract(col(NEXT_COL)["sequence"], lit(1)) > sequence).alias(
            "gaps"
        ),
        (first_insert == F.min(sequence)).eqNullSafe(True).alias("starts_with_insert"),
    )
