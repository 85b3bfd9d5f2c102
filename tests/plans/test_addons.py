"""Tests for the optional datasets, refreshed with the pipeline after each of two incremental file loads."""

import pytest

from siltflow.jobs import audits_sql, changes_sql, gold_sql, reports_sql, streams_sql
from siltflow.jobs.archive import WAVES, Archive
from siltflow.plans.addons import AUDITS, LIVE_TABLES, QUARANTINE_TABLES, REPORTS
from tests.support import assert_matches_sql

SQL_BY_DATASET = {
    "orders_deduplicated": streams_sql.DISTINCT_ORDERS_SQL,
    "order_timeline": streams_sql.ORDER_TIMELINE_SQL,
    "latest_status_live": streams_sql.COUNTED_LATEST_STATUS_SQL,
    "hourly_status_counts": streams_sql.HOURLY_STATUS_COUNTS_SQL,
    "orders_by_date_live": gold_sql.DAILY_METRICS_SQL,
    "order_info_live": gold_sql.ORDER_INFO_SQL,
    "country_daily_outcomes": reports_sql.DAILY_OUTCOMES_SQL,
    "order_status_history": changes_sql.STATUS_HISTORY_SQL,
    "late_rows_by_batch": audits_sql.LATE_ROW_COUNTS_SQL,
    "out_of_order_changes": audits_sql.OUT_OF_ORDER_CHANGES_SQL,
}


@pytest.fixture(scope="module")
def refreshed(spark, awkward_archive):
    with Archive(spark, awkward_archive) as archive:
        archive.store_countries()
        for wave, full_refresh_datasets in zip(WAVES, [(), REPORTS + AUDITS]):
            archive.land_records(wave=wave)
            archive.pipeline.extended(
                *LIVE_TABLES, *QUARANTINE_TABLES, *full_refresh_datasets
            ).refresh(archive.warehouse)
    assert not archive.landing.root.exists()
    return archive.warehouse


@pytest.mark.parametrize("dataset", SQL_BY_DATASET)
def test_refreshed_dataset_matches_full_recompute(refreshed, awkward_archive, dataset):
    assert_matches_sql(
        refreshed.read(dataset), awkward_archive, SQL_BY_DATASET[dataset]
    )


def test_later_customer_changes_do_not_update_stored_orders(refreshed, awkward_archive):
    stored_orders = refreshed.read("orders_with_customer").drop("name")
    assert_matches_sql(
        stored_orders, awkward_archive, streams_sql.ORDERS_WITH_KNOWN_CUSTOMER_SQL
    )


def test_dropped_and_silver_row_counts_reconcile_with_bronze(refreshed):
    for feed in ("orders", "status"):
        dropped_count = refreshed.read(f"{feed}_quarantine").filter("dropped").count()
        assert (
            dropped_count + refreshed.read(f"{feed}_silver").count()
            == refreshed.read(f"{feed}_bronze").count()
        )


def test_every_dataset_is_stored_with_table_comment(refreshed):
    documented_datasets = {
        row.dataset for row in refreshed.overview().collect() if row.comment
    }
    assert documented_datasets >= {
        dataset.name for dataset in LIVE_TABLES + QUARANTINE_TABLES + REPORTS + AUDITS
    }
