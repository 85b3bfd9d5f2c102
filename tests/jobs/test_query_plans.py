"""Check that the physical plans of the core queries keep the optimisations they need on a large cluster."""

import re

import pytest

from siltflow.jobs.archive import Archive
from siltflow.operators.changes import scd1, scd2
from siltflow.operators.sizes import SMALL_TABLE_SETTING
from siltflow.plans.run_log import get_latest_events
from siltflow.shop import orders, reports, statuses
from siltflow.shop.customers import CUSTOMER_FEED
from siltflow.sources.records import ParsedLines
from siltflow.sources.schemas import FeedSchema
from tests.support import get_executed_plan, session_settings


@pytest.fixture
def archive(spark, data_root):
    """Yield the sample archive in a session where only the lookup tables are small enough to broadcast."""
    with session_settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", SMALL_TABLE_SETTING: "8192"},
    ):
        yield Archive(spark, str(data_root / "sf0.01"))


def count_shuffles(df):
    return get_executed_plan(df).count("Exchange hashpartitioning")


def test_daily_metrics_use_predicate_pushdown_and_column_pruning(archive):
    metrics = orders.daily_metrics(orders.get_reportable_orders(archive.orders()))
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]", get_executed_plan(metrics)
    )
    assert re.findall(r"(\w+)#", scanned_columns) == [
        "order_timestamp",
        "customer_id",
        "amount",
        "notifications",
    ]
    assert "GreaterThan(amount,0.0)" in get_executed_plan(metrics)
    assert count_shuffles(metrics) == 1


def test_enrichment_broadcasts_lookup_without_shuffle(archive):
    enriched = orders.enriched_orders(archive.orders(), archive.countries())
    assert "BroadcastHashJoin" in get_executed_plan(enriched)
    assert count_shuffles(enriched) == 0


def test_latest_row_queries_use_partial_aggregation_and_one_shuffle(archive):
    for latest in (
        statuses.latest_statuses(archive.statuses()),
        scd1(archive.changes(), CUSTOMER_FEED),
    ):
        assert "partial_max" in get_executed_plan(latest)
        assert count_shuffles(latest) == 1


def test_scd2_uses_one_shuffle(archive):
    assert count_shuffles(scd2(archive.changes(), CUSTOMER_FEED)) == 1


def test_full_order_info_shuffles_each_feed_once(archive):
    assert (
        count_shuffles(
            orders.full_order_info(
                archive.orders(), archive.statuses(), archive.countries()
            )
        )
        == 2
    )


def test_full_order_info_joins_countries_after_shuffle(archive):
    plan = get_executed_plan(
        orders.full_order_info(
            archive.orders(), archive.statuses(), archive.countries()
        )
    )
    assert plan.index("BroadcastHashJoin") < plan.index("Exchange hashpartitioning")


def test_interval_join_key_includes_day_bucket(archive):
    pairs = statuses.first_day_statuses(archive.orders(), archive.statuses())
    assert re.search(
        r"SortMergeJoin \[order_id#\w+, _period#", get_executed_plan(pairs)
    )
    assert count_shuffles(pairs) == 2


def test_top_n_queries_apply_limit_within_each_partition(archive):
    top_customers = reports.top_customers(archive.orders(), archive.countries())
    assert re.search("WindowGroupLimit .* Partial", get_executed_plan(top_customers))
    assert "TakeOrderedAndProject" in get_executed_plan(
        get_latest_events(archive.read("refresh_events"))
    )


def test_filter_on_parsed_fields_does_not_reparse_json(archive, folder):
    lines = archive.read("landed_lines").select("line_text")
    columns = FeedSchema(
        folder, "orders", {"order_id": "bigint", "amount": "double"}
    ).columns()
    with ParsedLines(lines, columns) as parsed:
        records = parsed.records(columns)
        filtered = records.filter("order_id > 0 AND amount > 0")
        assert get_executed_plan(filtered).count("from_json") == get_executed_plan(
            records
        ).count("from_json")
