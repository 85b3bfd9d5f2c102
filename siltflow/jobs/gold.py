"""Jobs that build gold views and tables by full recomputation or incremental merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from siltflow.jobs.archive import WAVES, Archive, in_wave
from siltflow.shop.incremental import (
    read_daily_metrics_with_previous_count,
    merge_daily_metrics,
    merge_order_info,
    read_order_info_changes,
)
from siltflow.shop.orders import get_reportable_orders
from siltflow.storage.tables import FlowStep


def _register_as_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    archive = Archive(spark, data_dir)
    df = archive.pipeline.datasets[name].rows(archive.warehouse)
    df.createOrReplaceTempView(name)
    return df


def orders_gold_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register orders with a positive amount and a valid notifications flag as the view ``orders_gold_input``."""
    return _register_as_view(spark, data_dir, "orders_gold_input")


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each order's most recent status event as the view ``latest_status``."""
    return _register_as_view(spark, data_dir, "latest_status")


def gold_orders_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily count and the total, average and maximum amount of reportable orders."""
    return (
        Archive(spark, data_dir).refreshed("gold_orders_by_date").orderBy("order_date")
    )


def full_order_info_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every order enriched with its latest status and its country's name and capital."""
    return Archive(spark, data_dir).refreshed("full_order_info_gold")


def delivered_orders_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders from ``full_order_info_gold`` whose latest status is DELIVERED."""
    return Archive(spark, data_dir).refreshed(
        "full_order_info_gold", "delivered_orders_gold"
    )


def cancelled_orders_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders from ``full_order_info_gold`` whose latest status is CANCELLED."""
    return Archive(spark, data_dir).refreshed(
        "full_order_info_gold", "cancelled_orders_gold"
    )


def gold_orders_by_date_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new orders into the daily metrics table and return all days, marked new, restated or unchanged."""
    archive = Archive(spark, data_dir)
    table = archive.warehouse.table("gold_orders_by_date")
    for wave in WAVES:
        merge_daily_metrics(
            table,
            get_reportable_orders(archive.orders().filter(in_wave(wave))),
            FlowStep("orders", wave),
        )

    prev_count = col("orders_before")
    change_type = (
        when(prev_count == 0, "new")
        .when(prev_count == col("total_orders"), "unchanged")
        .otherwise("restated")
    )
    return read_daily_metrics_with_previous_count(table).withColumn(
        "change_type", change_type
    )


def replay_quarantined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the notifications flags of quarantined orders and add the now-valid orders to the daily metrics.

    Quarantined orders are streamed into a table that the gold layer reads, so each recovered order is counted exactly
    once across reruns and later refreshes. Return all days, each with its previous order count.
    """
    archive = Archive(spark, data_dir)
    archive.refreshed("orders_quarantine", "gold_orders_by_date")
    archive.refreshed("orders_mended", "gold_orders_by_date")
    return read_daily_metrics_with_previous_count(
        archive.warehouse.table("gold_orders_by_date")
    )


def full_order_info_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new orders and statuses into ``full_order_info_gold`` and return the inserted or updated rows."""
    archive = Archive(spark, data_dir)
    table = archive.warehouse.table("full_order_info_gold")
    for wave in WAVES:
        orders_df = archive.orders().filter(in_wave(wave))
        statuses_df = archive.statuses().filter(in_wave(wave))
        merge_order_info(
            table, orders_df, statuses_df, archive.countries(), FlowStep("silver", wave)
        )
    change_cols = ["previous_status", "status", "status_timestamp", "change_type"]
    return read_order_info_changes(table).select(
        "order_id", "customer_id", "country_name", "amount", *change_cols
    )
