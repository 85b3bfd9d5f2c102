"""Compare every job that has a SQL equivalent with its reference query on sample, edge-case and empty archives."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from siltflow.jobs import (
    audits,
    audits_sql,
    changes,
    changes_sql,
    gold,
    gold_sql,
    ingestion,
    ingestion_sql,
    maintenance,
    maintenance_sql,
    refreshes,
    refreshes_sql,
    reports,
    reports_sql,
    silver,
    silver_sql,
    streams,
    streams_sql,
)
from tests.support import LARGE_TABLE_SETTINGS, NON_UTC_SETTINGS, assert_matches_sql

SQL_BY_JOB = {
    refreshes.medallion_refresh: refreshes_sql.DATASET_OVERVIEW_SQL,
    refreshes.medallion_second_wave: refreshes_sql.SIZES_BY_WAVE_SQL,
    refreshes.medallion_catalog_refresh: refreshes_sql.PUBLISHED_SIZES_SQL,
    refreshes.medallion_purge_customers: refreshes_sql.SIZES_BEFORE_AND_AFTER_PURGE_SQL,
    refreshes.medallion_restart: refreshes_sql.SIZES_BY_BATCH_SQL,
    refreshes.medallion_full_rebuild: refreshes_sql.REBUILT_ORDERS_BY_COUNTRY_SQL,
    refreshes.medallion_sql_refresh: refreshes_sql.SQL_DATASET_SIZES_SQL,
    refreshes.recover_failed_load: refreshes_sql.RECOVERED_BATCHES_SQL,
    refreshes.files_to_daily_gold: refreshes_sql.DAILY_METRICS_FROM_LINES_SQL,
    refreshes.files_to_customer_history: refreshes_sql.CUSTOMER_HISTORY_FROM_LINES_SQL,
    refreshes.stale_vs_fresh_capital: refreshes_sql.STALE_AND_FRESH_CAPITALS_SQL,
    refreshes.capital_drift: refreshes_sql.DRIFTED_CAPITALS_SQL,
    ingestion.land_json_batches: ingestion_sql.LANDED_RECORD_COUNTS_SQL,
    ingestion.orders_bronze: ingestion_sql.ORDER_RECORDS_SQL,
    ingestion.status_bronze: ingestion_sql.STATUS_RECORDS_SQL,
    ingestion.customers_cdc_bronze: ingestion_sql.CHANGE_RECORDS_SQL,
    ingestion.orders_bronze_new_fields: ingestion_sql.ADDED_ORDER_FIELDS_SQL,
    ingestion.infer_feed_schemas: ingestion_sql.FEED_FIELD_TYPES_SQL,
    ingestion.ingest_undeclared_feeds: ingestion_sql.STORED_FIELD_COUNTS_SQL,
    ingestion.rejected_lines: ingestion_sql.REJECTED_LINES_SQL,
    ingestion.describe_orders_bronze: ingestion_sql.ORDER_COLUMN_PROFILE_SQL,
    ingestion.relanded_files: ingestion_sql.RELANDED_FILES_SQL,
    silver.orders_silver: silver_sql.SILVER_ORDERS_SQL,
    silver.status_silver: silver_sql.SILVER_STATUSES_SQL,
    silver.orders_enriched_silver: silver_sql.ENRICHED_ORDERS_SQL,
    silver.orders_strict_validation: silver_sql.STRICT_LOAD_OUTCOMES_SQL,
    silver.expectation_metrics: silver_sql.RULE_COUNTS_SQL,
    silver.quarantine_violations: silver_sql.VIOLATING_ROWS_SQL,
    gold.orders_gold_input: gold_sql.REPORTABLE_ORDERS_SQL,
    gold.latest_status: gold_sql.LATEST_STATUS_SQL,
    gold.gold_orders_by_date: gold_sql.DAILY_METRICS_SQL,
    gold.full_order_info_gold: gold_sql.ORDER_INFO_SQL,
    gold.delivered_orders_gold: gold_sql.DELIVERED_ORDERS_SQL,
    gold.cancelled_orders_gold: gold_sql.CANCELLED_ORDERS_SQL,
    gold.gold_orders_by_date_incremental: gold_sql.RESTATED_DAILY_METRICS_SQL,
    gold.replay_quarantined_orders: gold_sql.REPAIRED_DAILY_METRICS_SQL,
    gold.full_order_info_incremental: gold_sql.CHANGED_ORDER_INFO_SQL,
    changes.customers_scd1: changes_sql.CURRENT_CUSTOMERS_SQL,
    changes.customers_scd2: changes_sql.CUSTOMER_HISTORY_SQL,
    changes.customers_scd1_partial_updates: changes_sql.FILLED_CUSTOMERS_SQL,
    changes.customers_scd1_changes: changes_sql.NET_CUSTOMER_CHANGES_SQL,
    changes.customers_scd2_late_repair: changes_sql.REVISED_VERSIONS_SQL,
    changes.customer_country_history: changes_sql.COUNTRY_HISTORY_SQL,
    changes.order_milestones_upsert: changes_sql.LATEST_MILESTONES_SQL,
    changes.order_status_history: changes_sql.STATUS_HISTORY_SQL,
    streams.order_status_events_streaming: streams_sql.FIRST_DAY_PAIRS_SQL,
    streams.order_status_events_state_store: streams_sql.FIRST_DAY_PAIRS_SQL,
    streams.order_status_events_late_rows: streams_sql.PAIRS_WITHIN_WATERMARK_SQL,
    streams.order_status_interval_backfill: streams_sql.FIRST_DAY_PAIRS_SQL,
    streams.stream_unconfirmed_orders: streams_sql.UNCONFIRMED_ORDERS_SQL,
    streams.stream_join_to_gold: streams_sql.STATUS_DELAYS_SQL,
    streams.stream_closed_days: streams_sql.CLOSED_DAYS_SQL,
    streams.append_flows_timeline: streams_sql.ORDER_TIMELINE_SQL,
    streams.stream_dedup_orders: streams_sql.DISTINCT_ORDERS_SQL,
    streams.stream_latest_status: streams_sql.COUNTED_LATEST_STATUS_SQL,
    streams.stream_hourly_status_counts: streams_sql.HOURLY_STATUS_COUNTS_SQL,
    streams.stream_orders_with_customer: streams_sql.ORDERS_WITH_KNOWN_CUSTOMER_SQL,
    maintenance.update_ref_countries: maintenance_sql.UPDATED_COUNTRIES_SQL,
    maintenance.repair_stale_enrichment: maintenance_sql.STALE_CAPITALS_SQL,
    maintenance.erase_deleted_customers: maintenance_sql.ERASED_ORDERS_SQL,
    maintenance.sorted_status_export: maintenance_sql.NUMBERED_STATUSES_SQL,
    audits.layer_reconciliation: audits_sql.DROPPED_ROWS_BY_LAYER_SQL,
    audits.late_rows_by_batch: audits_sql.LATE_ROW_COUNTS_SQL,
    audits.lateness_tradeoff: audits_sql.DROPPED_ROWS_BY_WATERMARK_DELAY_SQL,
    audits.repeated_order_ids: audits_sql.DUPLICATE_ORDERS_SQL,
    audits.unmatched_references: audits_sql.MISSING_REFERENCES_SQL,
    audits.interval_join_misses: audits_sql.UNMATCHED_STATUSES_SQL,
    audits.out_of_order_changes: audits_sql.OUT_OF_ORDER_CHANGES_SQL,
    audits.cdc_feed_audit: audits_sql.CHANGE_FEED_HEALTH_SQL,
    audits.approx_hot_keys: audits_sql.HOT_KEYS_SQL,
    audits.run_log_latest: audits_sql.LATEST_EVENTS_SQL,
    audits.run_log_quality_trend: audits_sql.QUALITY_TREND_SQL,
    audits.run_log_outcomes: audits_sql.RUN_OUTCOMES_SQL,
    reports.orders_with_current_customer: reports_sql.ORDERS_WITH_CURRENT_CUSTOMER_SQL,
    reports.orders_point_in_time_customer: reports_sql.ORDERS_WITH_POINT_IN_TIME_CUSTOMER_SQL,
    reports.country_daily_outcomes: reports_sql.DAILY_OUTCOMES_SQL,
    reports.order_fulfilment_times: reports_sql.FULFILMENT_TIMES_SQL,
    reports.status_transitions: reports_sql.STATUS_TRANSITIONS_SQL,
    reports.open_order_backlog: reports_sql.BACKLOG_SQL,
    reports.customer_order_summary: reports_sql.CUSTOMER_SUMMARY_SQL,
    reports.top_customers_by_country: reports_sql.TOP_CUSTOMERS_SQL,
    reports.customer_identity_clusters: reports_sql.IDENTITY_CLUSTERS_SQL,
}


@pytest.fixture(scope="module")
def trials(spark, data_root, awkward_archive, empty_archive):
    """Map each test scenario to its Spark session and archive path."""
    edge_case_session = spark.newSession()
    for key, value in (LARGE_TABLE_SETTINGS | NON_UTC_SETTINGS).items():
        edge_case_session.conf.set(key, value)
    return {
        "sample": (spark, str(data_root / "sf0.001")),
        "awkward": (edge_case_session, awkward_archive),
        "empty": (spark, empty_archive),
    }


@pytest.fixture(scope="module")
def comparisons(request, trials):
    """Run the selected comparisons concurrently, since a single job on such small tables leaves most cores idle."""

    def compare(job, trial):
        session, archive = trials[trial]
        assert_matches_sql(job(session, archive), archive, SQL_BY_JOB[job])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["job"], case["trial"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
@pytest.mark.parametrize("trial", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(comparisons, job, trial):
    comparisons[job, trial].result()
