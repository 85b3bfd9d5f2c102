"""Check approximate aggregations against exact results."""

import math

import pytest

from siltflow.jobs import reports, reports_sql
from siltflow.jobs.archive import Archive
from siltflow.shop.reports import active_customers
from tests.support import assert_same_rows, run_sql, collect_tuples


@pytest.fixture(params=["sample", "awkward", "empty"])
def archive(request, data_root, awkward_archive, empty_archive):
    return {
        "sample": str(data_root / "sf0.1"),
        "awkward": awkward_archive,
        "empty": empty_archive,
    }[request.param]


def test_approx_distinct_customers_are_within_five_percent(spark, archive):
    exact = {
        day: counts
        for day, *counts in collect_tuples(
            run_sql(archive, reports_sql.EXACT_ACTIVE_CUSTOMERS_SQL)
        )
    }
    estimated = {
        day: counts
        for day, *counts in collect_tuples(
            reports.approx_active_customers(spark, archive)
        )
    }
    assert estimated == {
        day: [
            order_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in customer_counts),
        ]
        for day, (order_count, *customer_counts) in exact.items()
    }


def test_duplicate_orders_do_not_change_estimates(spark, data_root):
    orders = Archive(spark, str(data_root / "sf0.1")).orders()
    duplicated = orders.union(orders).repartition(5)
    assert_same_rows(
        active_customers(duplicated).drop("total_orders"),
        active_customers(orders).drop("total_orders"),
    )


def test_delay_quantiles_are_within_one_percent_rank_error(spark, archive):
    exact = {
        row[:2]: row[2]
        for row in collect_tuples(run_sql(archive, reports_sql.SORTED_DELAYS_SQL))
    }
    estimated = {
        row[:2]: row[2:]
        for row in collect_tuples(reports.approx_status_delay_quantiles(spark, archive))
    }
    assert estimated.keys() == exact.keys()
    for group, (count, *quantiles) in estimated.items():
        assert count == len(exact[group])
        for percentile, quantile in zip((50, 90, 99), quantiles):
            min_rank = max((percentile - 1) * count // 100, 1)
            max_rank = math.ceil((percentile + 1) * count / 100)
            assert exact[group][min_rank - 1] <= quantile <= exact[group][max_rank - 1]
