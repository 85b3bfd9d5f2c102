"""Test jobs and flows on small sets of orders against hand-computed results."""

from datetime import date, datetime

import pytest

from siltflow.jobs import audits, refreshes, reports
from siltflow.jobs.archive import Archive
from siltflow.shop.incremental import closed_days_flow
from siltflow.storage.tables import REJECTED_TABLE
from siltflow.streaming.flows import get_checkpoint_location
from tests.archives import write_archive
from tests.support import (
    FakeUpstreamTable,
    assert_same_rows,
    utc_time,
    delete_last_checkpoint_commit,
)

COUNTRIES = [("XA", "Aland", "Old Town"), ("XB", "Bland", "Bville")]


def make_order(
    order_id, hours=0, code="XA", amount=10.0, flag="Y", customer=1, batch=1
):
    return (
        order_id,
        utc_time(hours).isoformat(),
        customer,
        code,
        amount,
        flag,
        batch,
        "file",
        utc_time(hours),
    )


@pytest.fixture
def close_days(folder, warehouse):
    order_schema = "order_timestamp timestamp, order_date date, amount double, notifications string"
    source = FakeUpstreamTable(
        folder / "inbox", f"{order_schema}, processing_time timestamp"
    )
    table = warehouse.table("closed")

    def run_flow(processing_time, *orders):
        rows = [
            (event_time, event_time and event_time.date(), amount, "Y", processing_time)
            for event_time, amount in orders
        ]
        closed_days_flow(source.send(*rows), table)
        delete_last_checkpoint_commit(get_checkpoint_location(table, "orders"))
        return table

    return run_flow


def test_future_dated_order_closes_no_days_and_late_orders_are_rejected(close_days):
    table = close_days(
        utc_time(80),
        (datetime(1969, 7, 20), 1.0),
        (utc_time(1), 2.0),
        (utc_time(72), 4.0),
        (datetime(2052, 1, 1), 8.0),
    )
    expected = [(date(1969, 7, 20), 1, 1.0, 1.0), (date(2025, 3, 8), 1, 2.0, 2.0)]
    assert_same_rows(table.read(), expected)

    close_days(
        utc_time(150),
        (utc_time(23), 16.0),
        (utc_time(24), 32.0),
        (utc_time(73), 64.0),
        (utc_time(144), 128.0),
        (None, 256.0),
    )
    expected += [(date(2025, 3, 9), 1, 32.0, 32.0), (date(2025, 3, 11), 2, 68.0, 64.0)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(
        table.side_table(REJECTED_TABLE).read().select("amount"), [(16.0,), (256.0,)]
    )

    close_days(datetime(2052, 2, 1), (datetime(2052, 2, 1), 1.0))
    assert_same_rows(
        table.read(),
        [
            *expected,
            (date(2025, 3, 14), 1, 128.0, 128.0),
            (date(2052, 1, 1), 1, 8.0, 8.0),
        ],
    )


def test_repaired_orders_are_counted_once_across_replays_and_regular_refreshes(
    spark, tmp_path
):
    orders = [
        make_order(1),
        make_order(2, flag="yes "),
        make_order(3, flag="maybe"),
        make_order(4, flag="y", customer=None),
    ]
    archive = Archive(spark, write_archive(tmp_path, raw_orders=orders))
    replay_datasets = ("orders_quarantine", "orders_mended")
    for datasets, expected_total in [
        ((), 1),
        (replay_datasets, 2),
        ((), 2),
        (replay_datasets, 2),
    ]:
        assert_same_rows(
            archive.refreshed(*datasets, "gold_orders_by_date").select("total_orders"),
            [(expected_total,)],
        )


def test_capital_drift_counts_orders_with_stale_capital(spark, tmp_path):
    orders = [
        make_order(1),
        make_order(2),
        make_order(3, batch=7),
        make_order(4, code="XB"),
    ]
    updates = [(1, "XA", "New Town", 7)]
    archive = write_archive(
        tmp_path, raw_orders=orders, ref_countries=COUNTRIES, country_updates=updates
    )
    assert_same_rows(
        refreshes.capital_drift(spark, archive),
        [("XA", "Old Town", 2, 0), ("XA", "New Town", 1, 3)],
    )


def test_longer_allowed_lateness_drops_fewer_rows(spark, tmp_path):
    orders = [
        make_order(1, 100),
        make_order(2, 99.5, batch=2),
        make_order(3, 94, batch=2),
        make_order(4, 60, batch=2),
    ]
    statuses = [(1, "CREATED", utc_time(200).isoformat(), 1, "file", utc_time(200))]
    tradeoff_df = audits.lateness_tradeoff(
        spark, write_archive(tmp_path, raw_orders=orders, raw_status=statuses)
    )
    orders_tradeoff_df = tradeoff_df.filter(
        "feed = 'orders' AND allowed_hours <= 48"
    ).drop("feed", "timed_rows")
    assert_same_rows(
        orders_tradeoff_df, [(1, 2, 0.5), (6, 2, 0.5), (24, 1, 0.25), (48, 0, 0.0)]
    )


def test_ranking_tolerates_huge_amount_with_unknown_country_code(spark, tmp_path):
    orders = [make_order(1), make_order(2, code="ZZ", amount=1e17)]
    archive = write_archive(tmp_path, raw_orders=orders, ref_countries=COUNTRIES)
    assert_same_rows(
        reports.top_customers_by_country(spark, archive),
        [("XA", "Aland", 1, 1, 1, 1000)],
    )


def test_point_in_time_join_uses_highest_sequence_received_by_order_time(
    spark, tmp_path
):
    changes = [
        ("One", "INSERT", 1, 10),
        ("Three", "UPDATE", 3, 20),
        ("Two", "UPDATE", 2, 30),
        ("", "DELETE", 4, 40),
    ]
    archive = write_archive(
        tmp_path,
        raw_orders=[make_order(hours, hours) for hours in (9, 10, 35, 40)],
        raw_customers_cdc=[
            (1, name, "XA", None, operation, sequence, 1, "file", utc_time(hours))
            for name, operation, sequence, hours in changes
        ],
    )
    actual_df = reports.orders_point_in_time_customer(spark, archive).select(
        "order_id", "customer_state", "name"
    )
    expected = [
        (9, "unknown", None),
        (10, "active", "One"),
        (35, "active", "Three"),
        (40, "deleted", None),
    ]
    assert_same_rows(actual_df, expected)
