"""Change data capture (CDC) jobs that maintain current-state and history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siltflow.jobs.archive import WAVES, Archive, in_wave, is_history
from siltflow.operators.changes import (
    build_column_history,
    compute_net_changes,
    classify_version_changes,
)
from siltflow.shop.customers import CUSTOMER_FEED
from siltflow.shop.feeds import STATUS
from siltflow.shop.statuses import status_history, typed_statuses
from siltflow.streaming.changes import merge_history, merge_partial_updates
from siltflow.streaming.merges import KeyedTable


def customers_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream two waves of customer changes into the SCD Type 1 table."""
    archive = Archive(spark, data_dir)
    return archive.refreshed_in_waves(
        "customers_scd1", customers_cdc_bronze=archive.changes()
    )


def customers_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream two waves of customer changes into the SCD Type 2 table. Late changes split existing versions."""
    archive = Archive(spark, data_dir)
    return archive.refreshed_in_waves(
        "customers_scd2", customers_cdc_bronze=archive.changes()
    )


def customers_scd1_partial_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge partial updates into the SCD Type 1 customer table, treating null fields as unchanged."""
    archive = Archive(spark, data_dir)
    archive.alter("customers_scd1", merge=merge_partial_updates)
    return archive.refreshed_in_waves(
        "customers_scd1", customers_cdc_bronze=archive.changes()
    )


def customers_scd1_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inserts, updates and deletes that the second wave applies to the current customers."""
    return compute_net_changes(
        Archive(spark, data_dir).changes(), CUSTOMER_FEED, known_before=is_history()
    )


def customers_scd2_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the customer history, merge later changes, and return the added, changed or removed versions."""
    archive = Archive(spark, data_dir)
    history_table = archive.warehouse.table("customers_scd2")
    for wave in WAVES:
        merge_history(
            history_table, archive.changes().filter(in_wave(wave)), CUSTOMER_FEED
        )
    return classify_version_changes(
        KeyedTable(history_table, CUSTOMER_FEED.keys).touched(), CUSTOMER_FEED.keys
    )


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's country history. Name and email changes do not create a new version."""
    return build_column_history(
        Archive(spark, data_dir).changes(), CUSTOMER_FEED, "country"
    )


def order_milestones_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two waves of status events, keeping the latest event per order and status."""
    archive = Archive(spark, data_dir)
    return archive.refreshed_in_waves(
        "order_milestones", status_bronze=typed_statuses(archive.bronze(STATUS))
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each order's status history with validity intervals."""
    archive = Archive(spark, data_dir)
    table = archive.warehouse.table("order_status_history")
    table.replace(status_history(archive.statuses()))
    return table.read()
