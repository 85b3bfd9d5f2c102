"""Table maintenance and export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from siltflow.jobs.archive import Archive
from siltflow.operators.ordering import sort_with_row_number
from siltflow.runtime.session import WRITE_SETTINGS, default_settings
from siltflow.shop.countries import (
    apply_capital_updates,
    repair_capitals,
    with_capital_as_of_batch,
    with_country,
)
from siltflow.shop.customers import erase_deleted_customer_ids


def update_ref_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply capital updates to the country lookup table and return it with each country's update count."""
    archive = Archive(spark, data_dir)
    countries_table = archive.store_countries()
    updates_df = archive.read("country_updates")
    apply_capital_updates(countries_table, updates_df)
    update_counts_df = updates_df.groupBy("country_code").agg(
        count("*").alias("updates_applied")
    )
    return with_country(countries_table.read(), update_counts_df).fillna(
        0, ["updates_applied"]
    )


def repair_stale_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct enriched orders whose capital was superseded by a later update, and return the corrected rows."""
    archive = Archive(spark, data_dir)
    countries_table = archive.store_countries()
    updates_df = archive.read("country_updates")
    orders_df = archive.orders().select(
        "order_id", "customer_id", "country_code", "amount", "batch_no"
    )
    enriched_table = archive.warehouse.table("orders_enriched")
    enriched_table.replace(
        with_capital_as_of_batch(orders_df, countries_table.read(), updates_df)
    )
    apply_capital_updates(countries_table, updates_df)
    repaired_df = repair_capitals(enriched_table, countries_table.read())
    return repaired_df.select(
        "order_id", "country_code", "batch_no", "stale_capital", "capital"
    )


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set ``customer_id`` to null on the orders of currently deleted customers and return the full table."""
    archive = Archive(spark, data_dir)
    orders_table = archive.warehouse.table("orders")
    orders_table.replace(
        archive.orders().select("order_id", "customer_id", "country_code", "amount")
    )
    erase_deleted_customer_ids(orders_table, archive.changes())
    return orders_table.read()


def sorted_status_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all status events with row numbers, sorted by order ID and time. File names follow the sort order."""
    archive = Archive(spark, data_dir)
    sort_cols = ["order_id", "status_timestamp", "status"]
    df = sort_with_row_number(archive.statuses().select(sort_cols), sort_cols, "row_no")
    export_dir = archive.workspace / "export"
    with default_settings(spark, WRITE_SETTINGS):
        df.write.parquet(export_dir.path)
    return spark.read.schema(df.schema).parquet(export_dir.path)
