"""Optional datasets that can be refreshed along with the shop's pipeline."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from siltflow.operators.expectations import violations
from siltflow.plans.datasets import (
    AppendedTable,
    AppendFlow,
    ChangeTable,
    CustomTable,
    FanInTable,
    MaterializedView,
)
from siltflow.plans.medallion import CORRELATION_TABLE
from siltflow.shop import (
    audits,
    customers,
    incremental,
    orders,
    reports,
    statuses,
    timeline,
)
from siltflow.shop.countries import COUNTRIES_TABLE
from siltflow.shop.feeds import ORDERS, STATUS
from siltflow.streaming.changes import merge_current

_SILVER_TABLES = ("orders_silver", "status_silver")

# Incrementally maintained tables: refresh cost scales with the rows that arrived since the last refresh.
LIVE_TABLES = (
    CustomTable(
        name="orders_deduplicated",
        comment="Each distinct order record once, however often it was sent",
        quality="bronze",
        streams=("orders_bronze",),
        maintain=incremental.distinct_orders_flow,
    ),
    FanInTable(
        name="order_timeline",
        comment="Every order and every status event, as one sequence of events",
        quality="silver",
        schema=timeline.TIMELINE_SCHEMA,
        flows=(
            AppendFlow(ORDERS, "orders_silver", timeline.order_events),
            AppendFlow(STATUS, "status_silver", timeline.status_events),
        ),
    ),
    ChangeTable(
        name="order_milestones",
        comment="The last report of each status of each order",
        quality="silver",
        streams=("status_bronze",),
        query=statuses.typed_statuses,
        feed=statuses.MILESTONE_FEED,
        merge=merge_current,
    ),
    CustomTable(
        name="latest_status_live",
        comment="Each order's latest status and number of events",
        quality="silver",
        streams=("status_silver",),
        maintain=incremental.latest_status_flow,
    ),
    CustomTable(
        name="orders_with_customer",
        comment="Orders with their customer as known in the order's own batch",
        quality="silver",
        streams=("orders_silver", "customers_cdc_bronze"),
        maintain=incremental.orders_with_customer_flow,
    ),
    CustomTable(
        name="unconfirmed_orders",
        comment="An alert for each order that had no status within a day",
        quality="silver",
        streams=_SILVER_TABLES,
        maintain=incremental.unconfirmed_orders_flow,
    ),
    CustomTable(
        name="hourly_status_counts",
        comment="Status events per hour, corrected as late ones arrive",
        quality="gold",
        streams=("status_silver",),
        maintain=incremental.hourly_counts_flow,
    ),
    CustomTable(
        name="orders_by_date_live",
        comment="The daily gold metrics, merged instead of recomputed",
        quality="gold",
        streams=("orders_silver",),
        maintain=incremental.daily_metrics_flow,
    ),
    CustomTable(
        name="status_delays_gold",
        comment="How long statuses took, per order date, country and status, merged from the join's new pairs",
        quality="gold",
        streams=(CORRELATION_TABLE,),
        tables=(COUNTRIES_TABLE,),
        maintain=incremental.status_delays_flow,
    ),
    CustomTable(
        name="closed_days",
        comment="Each day's order metrics, stored once the watermark has passed it and never restated",
        quality="gold",
        streams=("orders_silver",),
        maintain=incremental.closed_days_flow,
    ),
    CustomTable(
        name="order_info_live",
        comment="Where every order stands, merged instead of recomputed, with its country as it was on arrival",
        quality="gold",
        streams=_SILVER_TABLES,
        tables=(COUNTRIES_TABLE,),
        maintain=incremental.order_info_flow,
    ),
)

QUARANTINE_TABLES = tuple(
    AppendedTable(
        name=f"{feed}_quarantine",
        comment=f"The {feed} records that break a rule, whole, with the rules they broke",
        streams=(f"{feed}_bronze",),
        query=partial(violations, rules=rules),
    )
    for feed, rules in {
        ORDERS: orders.ORDER_RULES,
        STATUS: statuses.STATUS_RULES,
    }.items()
)

# Once this table exists, orders_gold_input includes it on every refresh.
REPAIRED_ORDERS = AppendedTable(
    name="orders_mended",
    comment="Quarantined orders that count in reports now that their notifications flag is mended",
    quality="silver",
    streams=("orders_quarantine",),
    query=orders.mended_orders,
)


def _build_gold_view(
    name: str, query: Callable[..., DataFrame], *tables: str
) -> MaterializedView:
    summary = (query.__doc__ or "").partition("\n")[0]
    return MaterializedView(
        name=name, comment=summary, quality="gold", tables=tables, query=query
    )


REPORTS = (
    _build_gold_view(
        "country_daily_outcomes",
        reports.outcomes_by_day_and_country,
        *_SILVER_TABLES,
        COUNTRIES_TABLE,
    ),
    _build_gold_view(
        "order_fulfilment_times", reports.fulfilment_times, *_SILVER_TABLES
    ),
    _build_gold_view("open_order_backlog", reports.backlog, *_SILVER_TABLES),
    _build_gold_view(
        "status_delay_quantiles", reports.delay_quantiles, *_SILVER_TABLES
    ),
    _build_gold_view(
        "status_transitions", statuses.transition_summary, "status_silver"
    ),
    _build_gold_view("order_status_history", statuses.status_history, "status_silver"),
    _build_gold_view(
        "customer_order_summary",
        reports.customer_summary,
        "customers_scd1",
        *_SILVER_TABLES,
    ),
    _build_gold_view(
        "top_customers_by_country",
        reports.top_customers,
        "orders_silver",
        COUNTRIES_TABLE,
    ),
    _build_gold_view("active_customers", reports.active_customers, "orders_silver"),
    _build_gold_view(
        "customer_identity_clusters",
        customers.identity_clusters,
        "customers_cdc_bronze",
    ),
)

AUDITS = (
    _build_gold_view("layer_reconciliation", audits.reconcile_layers, "orders_bronze"),
    _build_gold_view("repeated_order_ids", audits.repeated_orders, "orders_bronze"),
    _build_gold_view("late_rows_by_batch", audits.lateness_by_batch, *_SILVER_TABLES),
    _build_gold_view("interval_join_misses", audits.first_day_misses, *_SILVER_TABLES),
    _build_gold_view(
        "out_of_order_changes", audits.overtaken_changes, "customers_cdc_bronze"
    ),
    _build_gold_view(
        "cdc_feed_audit", audits.change_feed_health, "customers_cdc_bronze"
    ),
)

ADDONS = {
    "live": LIVE_TABLES,
    "quarantines": QUARANTINE_TABLES,
    "mended": (REPAIRED_ORDERS,),
    "reports": REPORTS,
    "audits": AUDITS,
}
