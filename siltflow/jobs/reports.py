"""Reporting jobs for orders, order statuses and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siltflow.jobs.archive import Archive
from siltflow.operators.changes import scd1
from siltflow.shop import reports
from siltflow.shop.customers import (
    CUSTOMER_FEED,
    identity_clusters,
    with_current_customer,
    with_customer_as_of_order_time,
)
from siltflow.shop.statuses import transition_summary


def orders_with_current_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its current customer record, keeping orders of deleted and unknown customers."""
    archive = Archive(spark, data_dir)
    orders = archive.orders().select(
        "order_id", "customer_id", "country_code", "amount"
    )
    return with_current_customer(orders, archive.changes()).drop("customer_sequence")


def orders_point_in_time_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer record as of the order timestamp."""
    archive = Archive(spark, data_dir)
    orders = archive.orders().select(
        "order_id", "order_timestamp", "customer_id", "amount"
    )
    return with_customer_as_of_order_time(orders, archive.changes())


def country_daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per day and country by latest status: delivered, cancelled or other."""
    archive = Archive(spark, data_dir)
    return reports.outcomes_by_day_and_country(
        archive.orders(), archive.statuses(), archive.countries()
    )


def order_fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's milestone timestamps and its shipping and delivery lead times."""
    archive = Archive(spark, data_dir)
    return reports.fulfilment_times(archive.orders(), archive.statuses())


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status transition counts and durations, including self-transitions and invalid transitions."""
    return transition_summary(Archive(spark, data_dir).statuses())


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of opened, closed and outstanding orders."""
    archive = Archive(spark, data_dir)
    return reports.backlog(archive.orders(), archive.statuses())


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, order value, deliveries and cancellations for each current customer."""
    archive = Archive(spark, data_dir)
    customers = scd1(archive.changes(), CUSTOMER_FEED).select("customer_id", "country")
    return reports.customer_summary(customers, archive.orders(), archive.statuses())


def top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total order value in each country."""
    archive = Archive(spark, data_dir)
    return reports.top_customers(archive.orders(), archive.countries())


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked directly or transitively by a current or past email address."""
    return identity_clusters(Archive(spark, data_dir).changes())


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers with orders per day and over the trailing week."""
    return reports.active_customers(Archive(spark, data_dir).orders())


def approx_status_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of time to shipping, delivery and cancellation per country."""
    archive = Archive(spark, data_dir)
    return reports.delay_quantiles(archive.orders(), archive.statuses())
