"""Jobs that load the silver tables and apply their data quality rules."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from siltflow.jobs.archive import Archive
from siltflow.operators.expectations import ExpectationFailed
from siltflow.operators.profiles import union_with_source_tag
from siltflow.shop.feeds import ORDERS
from siltflow.shop.orders import STRICT_RULE
from siltflow.sources.replay import ReplaySource
from siltflow.storage.tables import Table
from siltflow.streaming.flows import run_append_flow, read_rule_counts

_logger = logging.getLogger(__name__)


def orders_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze orders to silver: parse timestamps, warn on invalid notification flags, drop null customer IDs."""
    return Archive(spark, data_dir).refreshed("orders_silver").drop("batch_no")


def status_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze statuses to silver: parse timestamps, warn on unknown statuses, drop null order IDs."""
    return Archive(spark, data_dir).refreshed("status_silver").drop("batch_no")


def orders_enriched_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver orders into a table enriched with country name and capital."""
    return Archive(spark, data_dir).refreshed("orders_enriched_silver").drop("batch_no")


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both silver tables and return the stored pass and fail counts per rule and batch."""
    archive = Archive(spark, data_dir)
    datasets = ("orders_silver", "status_silver")
    archive.refreshed(*datasets)
    counts = {
        name: read_rule_counts(archive.warehouse.table(name)) for name in datasets
    }
    return (
        union_with_source_tag(counts, "dataset")
        .groupBy("dataset", "expectation", "batch_no", "rule_action")
        .agg(F.sum("passed").alias("passed"), F.sum("failed").alias("failed"))
    )


def quarantine_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the full record of each invalid order and status, along with the rules it violated."""
    archive = Archive(spark, data_dir)
    archive.refreshed("orders_quarantine", "status_quarantine")

    def read_violations(table_name: str, checked_column: str) -> DataFrame:
        df = archive.warehouse.read(table_name).withColumnRenamed(
            checked_column, "checked_value"
        )
        return df.select(
            "order_id",
            "batch_no",
            "source_file",
            "checked_value",
            "violated",
            "dropped",
        )

    orders = read_violations("orders_quarantine", "notifications")
    statuses = read_violations("status_quarantine", "status")
    return union_with_source_tag(
        {"orders_silver": orders, "status_silver": statuses}, "dataset"
    )


def orders_strict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy batches of bronze orders until one fails strict validation. Return each batch's counts and outcome."""
    with Archive(spark, data_dir) as archive:
        bronze = archive.bronze(ORDERS)
        table = archive.warehouse.table("orders_strict_validation")
        table.create(bronze.schema)
        batch_col = col("batch_no")
        failed_batch = _load_until_rejected(
            archive.replay("orders_bronze", bronze, delivery=batch_col), table
        )

    outcome = (
        when(batch_col == failed_batch, "failed")
        .when(batch_col > failed_batch, "not_run")
        .otherwise("stored")
    )
    input_counts = bronze.groupBy("batch_no").agg(
        count("*").alias("input_rows"),
        count_if(STRICT_RULE.violated).alias("violations"),
    )
    stored_counts = (
        table.read().groupBy("batch_no").agg(count("*").alias("stored_rows"))
    )
    return (
        input_counts.withColumn("outcome", outcome)
        .join(stored_counts, "batch_no", "left")
        .fillna(0, ["stored_rows"])
    )


def _load_until_rejected(source: ReplaySource, table: Table) -> int | None:
    """Run the append flow once per batch. Return the first batch number that fails the strict rule, or ``None``."""
    for batch_no in source.pending():
        source.release(batch_no)
        try:
            run_append_flow(source.read_stream(), table, "orders", [STRICT_RULE])
        except ExpectationFailed as exc:
            _logger.warning("Batch %s was refused. %s", batch_no, exc)
            return batch_no
    return None
