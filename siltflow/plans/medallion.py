"""The shop's medallion pipeline, which processes three JSON feeds through bronze, silver and gold layers."""

from __future__ import annotations

from functools import partial

from siltflow.plans.datasets import (
    AppendedTable,
    ChangeTable,
    CorrelatedTable,
    Dataset,
    IngestedTable,
    MaterializedView,
    View,
)
from siltflow.plans.refresh import Pipeline
from siltflow.shop import customers, orders, statuses
from siltflow.shop.countries import COUNTRIES_TABLE
from siltflow.shop.feeds import FEED_FIELDS
from siltflow.sources.landing import LandingZone
from siltflow.streaming.changes import merge_current, merge_history

CORRELATION_TABLE = "order_status_events_streaming"


def medallion(landing: LandingZone, strict: bool = False) -> Pipeline:
    """Build the full medallion pipeline. The lookup table ``ref_countries`` must exist in the warehouse.

    If ``strict`` is set, an invalid notifications flag fails the update of ``orders_strict_validation``.
    """
    validation_table = AppendedTable(
        name="orders_strict_validation",
        comment="Bronze orders, refusing any update with a bad notifications flag while the rule is on",
        streams=("orders_bronze",),
        rules=(orders.STRICT_RULE,) if strict else (),
    )
    return Pipeline(
        [*_bronze(landing), validation_table, *_silver(), *_build_gold_datasets()]
    )


def _bronze(landing: LandingZone) -> list[Dataset]:
    return [
        IngestedTable(
            name=f"{feed}_bronze",
            comment=f"Every record of the {feed} feed, with the file it came in",
            quality="bronze",
            landing=landing,
            feed=feed,
            declared=fields,
        )
        for feed, fields in FEED_FIELDS.items()
    ]


def _silver() -> list[Dataset]:
    build_customer_table = partial(
        ChangeTable,
        quality="silver",
        streams=("customers_cdc_bronze",),
        query=customers.customer_changes,
        feed=customers.CUSTOMER_FEED,
    )
    return [
        AppendedTable(
            name="orders_silver",
            comment="Orders that have a customer, with their times read",
            quality="silver",
            streams=("orders_bronze",),
            query=orders.typed_orders,
            rules=orders.ORDER_RULES,
        ),
        AppendedTable(
            name="status_silver",
            comment="Status events that name an order, with their times read",
            quality="silver",
            streams=("status_bronze",),
            query=statuses.typed_statuses,
            rules=statuses.STATUS_RULES,
        ),
        AppendedTable(
            name="orders_enriched_silver",
            comment="Orders with their country as the lookup had it when they arrived",
            quality="silver",
            streams=("orders_silver",),
            tables=(COUNTRIES_TABLE,),
            query=orders.enriched_orders,
        ),
        CorrelatedTable(
            name=CORRELATION_TABLE,
            comment="Every status within a day of its order, and how long it took",
            quality="silver",
            streams=("orders_silver", "status_silver"),
            columns=statuses.FIRST_DAY_COLUMNS,
            interval=statuses.FIRST_DAY_INTERVAL,
            lateness=statuses.ALLOWED_LATENESS,
            query=statuses.first_day_statuses,
            flow="first_day_statuses",
        ),
        build_customer_table(
            name="customers_scd1",
            comment="Each customer as they are now",
            merge=merge_current,
        ),
        build_customer_table(
            name="customers_scd2",
            comment="Every version of each customer",
            merge=merge_history,
        ),
    ]


def _build_gold_datasets() -> list[Dataset]:
    status_views = [
        MaterializedView(
            name=f"{status.lower()}_orders_gold",
            comment=f"The orders that stand {status.lower()}",
            quality="gold",
            tables=("full_order_info_gold",),
            query=partial(orders.orders_in_status, status=status),
        )
        for status in (statuses.DELIVERED, statuses.CANCELLED)
    ]
    return [
        View(
            name="orders_gold_input",
            comment="The orders that count in reports",
            tables=("orders_silver",),
            optional=("orders_mended",),
            query=orders.gold_input,
        ),
        View(
            name="latest_status",
            comment="The most recent event of each order",
            tables=("status_silver",),
            query=statuses.latest_statuses,
        ),
        MaterializedView(
            name="gold_orders_by_date",
            comment="Count, total, mean and largest amount per day",
            quality="gold",
            tables=("orders_gold_input",),
            query=orders.daily_metrics,
        ),
        MaterializedView(
            name="full_order_info_gold",
            comment="Where every order stands, with its country as the lookup has it now",
            quality="gold",
            tables=("orders_silver", "status_silver", COUNTRIES_TABLE),
            query=orders.full_order_info,
        ),
        *status_views,
    ]
