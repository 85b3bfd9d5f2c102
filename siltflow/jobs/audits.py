"""Data quality audits of the feeds, and reports on the refresh log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siltflow.jobs.archive import Archive
from siltflow.operators.profiles import heavy_hitters, union_with_source_tag
from siltflow.plans import run_log
from siltflow.runtime.session import run_concurrently
from siltflow.shop import audits
from siltflow.shop.feeds import CUSTOMERS, ORDERS, STATUS


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order counts from bronze to gold for each batch, with dropped rows broken down by reason."""
    return audits.reconcile_layers(Archive(spark, data_dir).bronze(ORDERS))


def late_rows_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that arrive behind the join's watermark, to check whether a two-day delay is sufficient."""
    archive = Archive(spark, data_dir)
    return audits.lateness_by_batch(archive.orders(), archive.statuses())


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of rows the join would drop at watermark delays from one hour to four weeks, for tuning."""
    archive = Archive(spark, data_dir)
    return audits.count_late_rows_by_threshold(
        archive.orders(), archive.statuses(), hours=(1, 6, 24, 48, 96, 168, 336, 672)
    )


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order ids that inflate gold totals, distinguishing exact duplicates from conflicting versions."""
    return audits.repeated_orders(Archive(spark, data_dir).bronze(ORDERS))


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity: list country codes, customer ids and order ids missing from referenced tables."""
    archive = Archive(spark, data_dir)
    orders = archive.bronze(ORDERS)
    changes = archive.changes()
    countries = archive.countries()
    checks = {
        "order_country": audits.find_missing_references(
            orders, "country_code", countries, "country_code"
        ),
        "customer_country": audits.find_missing_references(
            changes, "country", countries, "country_code"
        ),
        "order_customer": audits.find_missing_references(
            orders, "customer_id", changes, "customer_id"
        ),
        "status_order": audits.find_missing_references(
            archive.bronze(STATUS), "order_id", orders, "order_id"
        ),
    }
    return union_with_source_tag(checks, "check_name")


def interval_join_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each unmatched status event is excluded from the one-day order-status interval join."""
    archive = Archive(spark, data_dir)
    return audits.first_day_misses(archive.orders(), archive.statuses())


def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customer CDC events that arrived after a newer event, flagging those superseded by a delete."""
    return audits.overtaken_changes(Archive(spark, data_dir).changes())


def cdc_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each customer's CDC events for duplicates, conflicts, gaps and a missing insert."""
    return audits.change_feed_health(Archive(spark, data_dir).changes())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot keys: order and customer ids that account for an estimated 1% or more of a feed's rows."""
    archive = Archive(spark, data_dir)
    key_by_feed = {STATUS: "order_id", ORDERS: "customer_id", CUSTOMERS: "customer_id"}
    tasks = [
        partial(heavy_hitters, archive.bronze(feed), key, share=0.01)
        for feed, key in key_by_feed.items()
    ]
    hot_key_dfs = run_concurrently(spark, *tasks)
    return union_with_source_tag(dict(zip(key_by_feed, hot_key_dfs)), "feed").toDF(
        "feed", "key_value", "estimated_rows", "feed_rows"
    )


def run_log_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 events in the archived refresh log."""
    return run_log.get_latest_events(
        Archive(spark, data_dir).read("refresh_events").drop("expectations")
    )


def run_log_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily failure rate of each data quality rule from the archived refresh log."""
    return run_log.compute_quality_trend(
        Archive(spark, data_dir).read("refresh_events")
    )


def run_log_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged refresh: final status, duration, rows written and point of failure."""
    return run_log.summarize_runs(Archive(spark, data_dir).read("refresh_events"))
