"""Jobs that land raw files, profile them, and ingest them into bronze tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    lit,
    try_variant_get,
    when,
)

from siltflow.functions.json_lines import VARIANT_SETTINGS, kind_of, with_field_map
from siltflow.jobs.archive import WAVES, Archive
from siltflow.operators.profiles import (
    profile_columns,
    profile_leaf_fields,
    find_duplicate_groups,
    union_with_source_tag,
)
from siltflow.operators.sizes import rebalance_for_write, repartition_if_small
from siltflow.runtime.session import default_settings, run_concurrently
from siltflow.shop.feeds import (
    CUSTOMERS,
    FEED_FIELDS,
    ORDERS,
    PROVENANCE_FIELDS,
    STATUS,
)
from siltflow.sources.schemas import (
    RESCUED_LINE_COL,
    summarize_fields,
    profile_fields,
    find_invalid_lines,
)
from siltflow.streaming.ingest import ingest_json, get_feed_schema


def land_json_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the three feeds, save the country lookup, and return counts per feed and batch from the landed files."""
    archive = Archive(spark, data_dir)
    archive.store_countries()
    archive.land_records()

    def summarize_batches(feed: str) -> DataFrame:
        fields = list(FEED_FIELDS[feed])
        landed_df = archive.landing.read_records(
            feed, archive.bronze(feed).select(fields).schema
        )
        return landed_df.groupBy("batch_no").agg(
            count("*").alias("row_count"),
            count_distinct("customer_id" if feed == CUSTOMERS else "order_id").alias(
                "distinct_ids"
            ),
            F.sum(sum(col(name).isNull().cast("int") for name in fields)).alias(
                "absent_fields"
            ),
        )

    return union_with_source_tag(
        {feed: summarize_batches(feed) for feed in FEED_FIELDS}, "feed"
    )


def landed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every archived line, then count the files, lines and bytes in each batch directory."""
    archive = Archive(spark, data_dir)
    archive.landing.land_lines(archive.read("landed_lines"))
    return archive.landing.inventory()


def _ingest_in_waves(archive: Archive, feed: str) -> DataFrame:
    with archive:
        for wave in WAVES:
            archive.land_lines(feed, wave)
            bronze_df = archive.refreshed(f"{feed}_bronze")
    return bronze_df


def orders_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest two waves of dirty order files and return the bronze records with their batch numbers."""
    return _ingest_in_waves(Archive(spark, data_dir), ORDERS).select(
        *FEED_FIELDS[ORDERS], "batch_no"
    )


def status_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest two waves of dirty status files and return the bronze records with their batch numbers."""
    return _ingest_in_waves(Archive(spark, data_dir), STATUS).select(
        *FEED_FIELDS[STATUS], "batch_no"
    )


def customers_cdc_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest two waves of dirty customer CDC files and return the bronze records with their batch numbers."""
    return _ingest_in_waves(Archive(spark, data_dir), CUSTOMERS).select(
        *FEED_FIELDS[CUSTOMERS], "batch_no"
    )


def orders_bronze_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order files with schema evolution and return the added fields for every order.

    New fields are detected automatically. Missing values and values of an unexpected type are returned as null.
    """
    archive = Archive(spark, data_dir)
    bronze_df = _ingest_in_waves(archive, ORDERS)
    get_field = get_feed_schema(
        archive.warehouse.table("orders_bronze"), ORDERS, FEED_FIELDS[ORDERS]
    ).value_of

    def safe_cast(value: Column, target_type: str, *allowed_types: str) -> Column:
        return when(kind_of(value).isin(*allowed_types), value.try_cast(target_type))

    return bronze_df.select(
        "order_id",
        "batch_no",
        safe_cast(get_field("channel"), "string", "string").alias("channel"),
        safe_cast(get_field("discount"), "double", "bigint", "double").alias(
            "discount"
        ),
        safe_cast(get_field("gift"), "boolean", "boolean").alias("gift"),
        safe_cast(
            try_variant_get(get_field("shipping"), "$.speed", "variant"),
            "string",
            "string",
        ).alias("shipping_speed"),
        array_size(safe_cast(get_field("tags"), "array<variant>", "array")).alias(
            "tag_count"
        ),
    )


def infer_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's schema from all of its lines and save it for later ingestion runs."""
    archive = Archive(spark, data_dir)
    profile_table = archive.warehouse.table("feed_fields")
    parsed_df = with_field_map(
        repartition_if_small(archive.read("landed_lines")), "line_text"
    )
    with default_settings(spark, VARIANT_SETTINGS):
        profile_table.replace(profile_fields(parsed_df, by=["feed"]))
    profile_df = profile_table.read()
    for feed, fields in FEED_FIELDS.items():
        get_feed_schema(archive.warehouse.table(f"{feed}_bronze"), feed, fields).learn(
            profile_df.filter(col("feed") == feed)
        )
    return summarize_fields(profile_df, by=["feed"])


def ingest_undeclared_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the three feeds and the run log using schema inference. Return each stored field's type and counts."""
    with Archive(spark, data_dir) as archive:
        run_log_df = archive.read("refresh_events").withColumn("batch_no", lit(1))
        run_concurrently(
            spark,
            archive.land_records,
            partial(archive.landing.land_records, "run_log", run_log_df),
        )
        tables = {
            feed: archive.warehouse.table(f"{feed}_bronze")
            for feed in (*FEED_FIELDS, "run_log")
        }
        run_concurrently(
            spark,
            *(
                partial(ingest_json, archive.landing, feed, table)
                for feed, table in tables.items()
            ),
        )
    profiles = {
        feed: profile_leaf_fields(
            table.read().drop(*PROVENANCE_FIELDS, RESCUED_LINE_COL)
        )
        for feed, table in tables.items()
    }
    return union_with_source_tag(profiles, "feed")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines with malformed JSON or unparseable numbers, keeping the raw text and rejection reason."""
    archive = Archive(spark, data_dir)
    quarantine = archive.warehouse.table("rejected_lines")
    quarantine.append(
        rebalance_for_write(
            find_invalid_lines(
                repartition_if_small(archive.read("landed_lines")), FEED_FIELDS
            )
        )
    )
    return quarantine.read().select(
        "file_name", "line_no", "feed", "batch_no", "reason", "bad_fields", "line_text"
    )


def describe_orders_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the bronze orders, returning each column's name, stored type, null count and distinct count."""
    return profile_columns(
        spark.read.parquet(Archive(spark, data_dir).source("raw_orders").location.path)
    )


def relanded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file's records under a different file name."""
    archive = Archive(spark, data_dir)

    def find_duplicate_files(feed: str) -> DataFrame:
        return find_duplicate_groups(
            archive.bronze(feed),
            "source_file",
            list(FEED_FIELDS[feed]),
            "processing_time",
        )

    duplicate_dfs = run_concurrently(
        spark, *[lambda feed=feed: find_duplicate_files(feed) for feed in FEED_FIELDS]
    )
    return union_with_source_tag(
        dict(zip(FEED_FIELDS, duplicate_dfs)), "feed"
    ).withColumnRenamed("original", "original_file")
