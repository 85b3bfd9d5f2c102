"""End-to-end pipeline refresh jobs: initial loads, incremental loads, restarts and rebuilds."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, to_json

from siltflow.jobs.archive import (
    HISTORY,
    LAST_HISTORICAL_BATCH,
    NEW_ARRIVALS,
    WAVES,
    Archive,
    is_history,
)
from siltflow.operators.changes import ChangeFeed
from siltflow.operators.expectations import FAIL, Expectation
from siltflow.operators.joins import join_lookup
from siltflow.operators.profiles import diff_tables, union_with_source_tag
from siltflow.plans.medallion import CORRELATION_TABLE, medallion
from siltflow.plans.purging import purge
from siltflow.plans.refresh import Pipeline, RefreshFailed
from siltflow.plans.run_log import get_latest_events, read_events
from siltflow.plans.sql_definitions import read_definitions, sql_pipeline
from siltflow.runtime.scratch import checkpoint_to_parquet
from siltflow.shop.countries import (
    COUNTRIES_TABLE,
    apply_capital_updates,
    with_latest_capital,
    with_country,
)
from siltflow.shop.customers import get_deleted_customers
from siltflow.shop.feeds import CUSTOMERS, FEED_FIELDS, ORDERS
from siltflow.shop.orders import ORDER_RULES, STRICT_RULE
from siltflow.sources.base import CatalogTable, DerivedSource
from siltflow.sources.landing import LandingZone
from siltflow.storage.tables import FlowStep, Table
from siltflow.storage.warehouse import Warehouse
from siltflow.streaming.changes import merge_history

_logger = logging.getLogger(__name__)


@contextmanager
def _open_landed_archive(spark: SparkSession, data_dir: str) -> Iterator[Archive]:
    with Archive(spark, data_dir) as archive:
        archive.store_countries()
        archive.land_records()
        yield archive


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all three feeds, refresh once, and return each stored dataset's layer, kind and row count."""
    with _open_landed_archive(spark, data_dir) as archive:
        archive.pipeline.refresh(archive.warehouse)
    return archive.warehouse.overview().drop("comment")


def medallion_second_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load, an incremental load and a refresh with no new data. Return row counts after each.

    The order-status join is refreshed but not reported, because its count depends on which rows arrived late.
    """
    waves_by_label = {
        "rows_first": HISTORY,
        "rows_second": NEW_ARRIVALS,
        "rows_idle": None,
    }
    with Archive(spark, data_dir) as archive:
        archive.store_countries()
        row_counts = {}
        for label, wave in waves_by_label.items():
            if wave is not None:
                archive.land_records(wave=wave)
            archive.pipeline.refresh(archive.warehouse, skip_unchanged=True)
            row_counts[label] = _sizes(archive.warehouse)
    return _compare_row_counts(row_counts)


def _sizes(warehouse: Warehouse) -> DataFrame:
    return checkpoint_to_parquet(warehouse.overview().select("dataset", "row_count"))


def _compare_row_counts(sizes: dict[str, DataFrame]) -> DataFrame:
    """Pivot ``(dataset, row_count)`` snapshots into one column each, excluding the order-status join."""
    counts_df = union_with_source_tag(sizes, "moment").filter(
        col("dataset") != CORRELATION_TABLE
    )
    return counts_df.groupBy("dataset").pivot("moment", list(sizes)).sum("row_count")


def medallion_purge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, purge deleted customers from every table, and refresh again. Return row counts after each step."""
    with Archive(spark, data_dir) as archive:
        pipeline = archive.pipeline
        warehouse = archive.warehouse
        archive.store_countries()
        archive.land_records(wave=HISTORY)
        pipeline.refresh(warehouse)
        before = _sizes(warehouse)

        purge(
            pipeline,
            warehouse,
            get_deleted_customers(warehouse.read("customers_cdc_bronze")),
        )
        after_purge = _sizes(warehouse)

        archive.land_records(wave=NEW_ARRIVALS)
        pipeline.refresh(warehouse)
    return _compare_row_counts(
        {
            "rows_before": before,
            "rows_after_purge": after_purge,
            "rows_final": _sizes(warehouse),
        }
    )


def medallion_catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh twice using a catalog lookup table, publish to the Spark catalog, and return published row counts.

    The lookup table is updated externally between refreshes. ``new_capital_rows`` counts rows with an updated capital.
    """
    schema_prefix = f"{spark.catalog.currentCatalog()}.siltflow_{uuid.uuid4().hex}"
    lookup_table = f"{schema_prefix}_lookups.{COUNTRIES_TABLE}"
    target_schema = f"{schema_prefix}_shop"
    with Archive(spark, data_dir) as archive:
        warehouse = archive.warehouse
        countries = archive.countries()
        spark.sql(
            f"CREATE SCHEMA {schema_prefix}_lookups LOCATION '{(archive.workspace / 'lookups').path}'"
        )
        warehouse.attach(COUNTRIES_TABLE, CatalogTable(spark, lookup_table))
        warehouse.publish_to(target_schema)

        def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
            row_counts = {
                name: df.agg(count("*").alias("row_count"))
                for name, df in tables.items()
            }
            return checkpoint_to_parquet(union_with_source_tag(row_counts, "dataset"))

        def load_and_publish(
            wave: int, current_countries: DataFrame
        ) -> dict[str, DataFrame]:
            current_countries.write.saveAsTable(lookup_table, mode="overwrite")
            archive.land_records(wave=wave)
            return {
                name: spark.table(f"{target_schema}.{name}")
                for name in archive.pipeline.refresh(warehouse)
            }

        initial_counts = count_rows(load_and_publish(HISTORY, countries))
        final_tables = load_and_publish(
            NEW_ARRIVALS,
            with_latest_capital(countries, archive.read("country_updates")),
        )

    original_capitals = countries.select(
        "country_code", col("capital").alias("original")
    )
    capital_tables = {
        name: df for name, df in final_tables.items() if "capital" in df.columns
    }
    capital_changed = ~col("capital").eqNullSafe(col("original"))
    updated = {
        name: with_country(df, original_capitals).filter(capital_changed)
        for name, df in capital_tables.items()
    }
    return _compare_row_counts(
        {
            "rows_first": initial_counts,
            "rows_second": count_rows(final_tables),
            "new_capital_rows": count_rows(updated),
        }
    )


def medallion_sql_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the SQL definitions and return each stored dataset's row count.

    Only orders are landed. Silver statuses and customer CDC records are read from existing tables.
    """
    with Archive(spark, data_dir) as archive:
        archive.land_records([ORDERS])
        excluded = (
            "status_bronze",
            "status_silver",
            "customers_cdc_bronze",
            "orders_strict_validation",
        )
        definitions = {
            name: sql
            for name, sql in read_definitions().items()
            if name not in excluded
        }
        sql_pipeline(definitions, archive.landing).refresh(archive.warehouse)
    return archive.warehouse.overview().select("dataset", "row_count")


def medallion_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders, update the lookup table, and rebuild from source files. Return counts by country and capital."""
    with Archive(spark, data_dir) as archive:
        countries = archive.store_countries()
        archive.land_records([ORDERS])
        orders_pipeline = archive.pipeline.only(
            "orders_bronze", "orders_silver", "orders_enriched_silver"
        )
        orders_pipeline.refresh(archive.warehouse)
        apply_capital_updates(countries, archive.read("country_updates"))
        orders_pipeline.refresh(archive.warehouse, rebuild=["orders_bronze"])
    enriched = archive.warehouse.read("orders_enriched_silver")
    return enriched.groupBy("country_code", "country_name", "capital").agg(
        count("*").alias("row_count")
    )


def _try_refresh(pipeline: Pipeline, archive: Archive) -> None:
    """Refresh the pipeline, logging ``RefreshFailed`` instead of raising it."""
    try:
        pipeline.refresh(archive.warehouse)
    except RefreshFailed as exc:
        _logger.warning("The refresh stopped in %s", exc)


def _merge_and_interrupt(
    table: Table, changes: DataFrame, feed: ChangeFeed, step: FlowStep | None
) -> int:
    merge_history(table, changes, feed, step)
    raise InterruptedError("stopped by the recovery drill")


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject failures into a refresh, rerun it to exercise recovery, and return the stored row counts.

    The silver orders load fails after a partial write. The customer SCD2 load fails after its merge, but
    before the flow records its progress. Append tables are counted per landing batch, the others in total.
    """
    with _open_landed_archive(spark, data_dir) as archive:
        warehouse = archive.warehouse
        failing_rule = Expectation(
            "recovery_drill", f"batch_no <= {LAST_HISTORICAL_BATCH}", FAIL
        )
        failing_pipeline = archive.pipeline.altered(
            "orders_silver", rules=(*ORDER_RULES, failing_rule)
        )
        _try_refresh(
            failing_pipeline.altered("customers_scd2", merge=_merge_and_interrupt),
            archive,
        )
        archive.pipeline.refresh(warehouse)

    append_tables = [
        *("orders_bronze", "status_bronze", "customers_cdc_bronze"),
        *("orders_silver", "status_silver", "orders_enriched_silver"),
    ]
    non_append_tables = [
        "customers_scd1",
        "customers_scd2",
        "gold_orders_by_date",
        "full_order_info_gold",
    ]
    count_expr = count("*").alias("row_count")
    null_batch_no = lit(None).cast("int").alias("batch_no")
    row_counts = {
        name: warehouse.read(name).groupBy("batch_no").agg(count_expr)
        for name in append_tables
    }
    row_counts |= {
        name: warehouse.read(name).agg(null_batch_no, count_expr)
        for name in non_append_tables
    }
    return union_with_source_tag(row_counts, "dataset")


def recover_failed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a load on strict validation, overwrite the bad batch folders, and rebuild. Return counts per batch."""
    datasets = ("orders_bronze", "orders_strict_validation")
    fields = [*FEED_FIELDS[ORDERS], "batch_no"]
    archive = Archive(spark, data_dir)
    archive.land_records([ORDERS])
    _try_refresh(medallion(archive.landing, strict=True).only(*datasets), archive)

    # Recovery uses only the failed run's storage paths, not its in-memory state.
    landing = LandingZone(spark, archive.landing.root.path)
    warehouse = Warehouse(spark, archive.warehouse.root.path)
    bronze = warehouse.read("orders_bronze").select(fields)
    bad_batches = [
        batch
        for (batch,) in bronze.filter(STRICT_RULE.violated)
        .select("batch_no")
        .distinct()
        .collect()
    ]
    in_bad_batch = col("batch_no").isin(bad_batches)
    landing.take_back(landing.batch_folder(ORDERS, batch) for batch in bad_batches)
    landing.land_records(ORDERS, bronze.filter(in_bad_batch & ~STRICT_RULE.violated))
    medallion(landing, strict=True).only(*datasets).refresh(
        warehouse, rebuild=["orders_bronze"]
    )

    stages = {
        "bronze_rows_before": bronze,
        "landed_rows": landing.read_records(ORDERS, bronze.drop("batch_no").schema),
        "strict_rows": warehouse.read("orders_strict_validation"),
    }
    tagged_df = union_with_source_tag(
        {stage: df.select("batch_no") for stage, df in stages.items()}, "place"
    )
    count_exprs = [count_if(col("place") == stage).alias(stage) for stage in stages]
    return tagged_df.groupBy("batch_no", in_bad_batch.alias("replaced")).agg(
        *count_exprs
    )


def refresh_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh with the strict rule enabled, then load its table with it disabled. Return the latest 100 log events."""
    with _open_landed_archive(spark, data_dir) as archive:
        _try_refresh(medallion(archive.landing, strict=True), archive)
        archive.refreshed("orders_strict_validation")
    return get_latest_events(read_events(archive.warehouse)).withColumn(
        "expectations", to_json("expectations")
    )


def files_to_daily_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load dirty order files through bronze, silver and gold, and return the stored daily metrics."""
    with Archive(spark, data_dir) as archive:
        archive.land_lines(ORDERS)
        return archive.refreshed(
            "orders_bronze", "orders_silver", "gold_orders_by_date"
        )


def files_to_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two waves of dirty CDC files into both customer dimensions and return the SCD2 history."""
    with Archive(spark, data_dir) as archive:
        for wave in WAVES:
            archive.land_lines(CUSTOMERS, wave)
            history = archive.refreshed(
                "customers_cdc_bronze", "customers_scd1", "customers_scd2"
            )
    return history


def _get_capitals_across_lookup_update(archive: Archive) -> dict[str, DataFrame]:
    """Load historical data, update the lookup table, then load new data. Return order capitals by dataset kind."""
    warehouse = archive.warehouse
    datasets = {
        "STREAMING_TABLE": "orders_enriched_silver",
        "MATERIALIZED_VIEW": "full_order_info_gold",
    }
    countries = archive.store_countries()
    order_source = archive.replay("orders_silver", archive.orders())
    status_source = warehouse.source("status_silver")

    order_source.release(HISTORY)
    warehouse.attach(
        "status_silver",
        DerivedSource(status_source, lambda statuses: statuses.filter(is_history())),
    )
    archive.refreshed(*datasets.values())

    apply_capital_updates(countries, archive.read("country_updates"))
    order_source.release(NEW_ARRIVALS)
    warehouse.attach("status_silver", status_source)
    archive.refreshed(*datasets.values())
    return {
        kind: warehouse.read(name).select("order_id", "country_code", "capital")
        for kind, name in datasets.items()
    }


def stale_vs_fresh_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the lookup table between two refreshes and return each affected order from both dataset kinds.

    The streaming table retains the capital as of ingestion; the materialized view has the updated value.
    """
    with Archive(spark, data_dir) as archive:
        tagged_df = union_with_source_tag(
            _get_capitals_across_lookup_update(archive), "dataset"
        )
    updated_keys = archive.read("country_updates").select("country_code")
    return join_lookup(tagged_df, updated_keys, ["country_code"], "left_semi").orderBy(
        "order_id", "dataset"
    )


def capital_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts by country and capital where the streaming table and materialized view differ.

    This measures the streaming table's drift after a lookup update, to help decide if it needs a repair or rebuild.
    """
    with Archive(spark, data_dir) as archive:
        capitals_by_kind = _get_capitals_across_lookup_update(archive)
    return diff_tables(
        {
            f"{kind.lower()}_rows": df.drop("order_id")
            for kind, df in capitals_by_kind.items()
        }
    )
