"""Stream-stream joins and other stateful streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siltflow.functions.times import micros_between
from siltflow.jobs.archive import WAVES, Archive
from siltflow.operators.joins import join_lookup
from siltflow.plans.medallion import CORRELATION_TABLE
from siltflow.shop.feeds import FEED_FIELDS, ORDERS, STATUS
from siltflow.shop.statuses import first_day_statuses


def _with_delay_micros(pairs: DataFrame) -> DataFrame:
    delay = micros_between("order_timestamp", "status_timestamp")
    return pairs.drop("status_delay").withColumn("status_delay_us", delay)


def _select_feed_columns(rows: DataFrame, feed: str) -> DataFrame:
    return rows.select(*FEED_FIELDS[feed], "batch_no")


def order_status_events_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order and status streams, matching each order to its status events within one day."""
    return _with_delay_micros(Archive(spark, data_dir).refreshed(CORRELATION_TABLE))


def order_status_events_state_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order-status join as a native watermarked stream-stream join, preferred for frequent, small runs."""
    archive = Archive(spark, data_dir)
    archive.alter(CORRELATION_TABLE, in_state_store=True)
    return _with_delay_micros(archive.refreshed(CORRELATION_TABLE))


def order_status_events_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders and statuses over two incremental runs. Buffered rows still match; late rows are excluded."""
    archive = Archive(spark, data_dir)
    orders = _select_feed_columns(archive.orders(), ORDERS)
    statuses = _select_feed_columns(archive.statuses(), STATUS)
    return _with_delay_micros(
        archive.refreshed_in_waves(
            CORRELATION_TABLE, orders_silver=orders, status_silver=statuses
        )
    )


def stream_join_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the joined pairs into gold delay metrics over two runs. Return final metrics and first-run counts."""
    with Archive(spark, data_dir) as archive:
        orders = archive.replay(
            "orders_silver", _select_feed_columns(archive.orders(), ORDERS)
        )
        statuses = archive.replay(
            "status_silver", _select_feed_columns(archive.statuses(), STATUS)
        )

        def refresh_metrics(wave: int) -> DataFrame:
            orders.release(wave)
            statuses.release(wave)
            return archive.refreshed(CORRELATION_TABLE, "status_delays_gold")

        first_run_df, final_df = map(refresh_metrics, WAVES)
    join_keys = ["order_date", "country_code", "status"]
    first_run_counts = first_run_df.select(
        *join_keys, col("pair_count").alias("first_run_pairs")
    )
    joined_df = join_lookup(
        final_df, first_run_counts, join_keys, nulls_match=True
    ).fillna(0, ["first_run_pairs"])
    return joined_df.select(
        *join_keys,
        "country_name",
        "pair_count",
        "first_run_pairs",
        "avg_delay_us",
        "max_delay_us",
    )


def order_status_interval_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the order-status pairs from history in one batch, including those that streaming drops as late."""
    archive = Archive(spark, data_dir)
    table = archive.warehouse.table(CORRELATION_TABLE)
    table.replace(first_day_statuses(archive.orders(), archive.statuses()))
    return _with_delay_micros(table.read())


def stream_unconfirmed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each order with no status within one day, once the watermark passes that deadline."""
    return Archive(spark, data_dir).refreshed("unconfirmed_orders")


def stream_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each day's order metrics once, after the two-day watermark passes, so reported totals never change."""
    return Archive(spark, data_dir).refreshed("closed_days")


def append_flows_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to one order timeline from two flows that run and checkpoint independently."""
    return Archive(spark, data_dir).refreshed("order_timeline")


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders into a table over two incremental runs, dropping duplicate records."""
    archive = Archive(spark, data_dir)
    return archive.refreshed_in_waves(
        "orders_deduplicated",
        orders_bronze=_select_feed_columns(archive.bronze(ORDERS), ORDERS),
    )


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each order's latest status and event count over two incremental runs."""
    archive = Archive(spark, data_dir)
    return archive.refreshed_in_waves(
        "latest_status_live",
        status_silver=_select_feed_columns(archive.statuses(), STATUS),
    )


def stream_hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly status event counts over two incremental runs, correcting hours that receive late events."""
    archive = Archive(spark, data_dir)
    return archive.refreshed_in_waves(
        "hourly_status_counts",
        status_silver=_select_feed_columns(archive.statuses(), STATUS),
    )


def stream_orders_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed orders with a snapshot of the customer as of each order's batch."""
    return Archive(spark, data_dir).refreshed("orders_with_customer").drop("name")
