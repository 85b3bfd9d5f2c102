"""Order transformations from the bronze layer through silver to gold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, trim, upper, when

from siltflow.functions.times import utc_date
from siltflow.operators.casts import select_and_cast
from siltflow.operators.expectations import DROP, FAIL, WARN, Expectation, enforce
from siltflow.operators.joins import join_lookup
from siltflow.operators.latest import aggregate_by
from siltflow.operators.skew import HotKeys
from siltflow.shop.countries import with_country
from siltflow.shop.feeds import FEED_FIELDS, ORDERS, PROVENANCE_FIELDS
from siltflow.shop.statuses import get_current_statuses

VALID_NOTIFICATIONS = Expectation(
    "valid_notifications", "notifications IN ('Y', 'N')", WARN
)
VALID_CUSTOMER_ID = Expectation("valid_customer_id", "customer_id IS NOT NULL", DROP)
ORDER_RULES = (VALID_NOTIFICATIONS, VALID_CUSTOMER_ID)
STRICT_RULE = Expectation(
    "notifications_must_be_valid", VALID_NOTIFICATIONS.condition, FAIL
)

ORDER_WITH_COUNTRY_COLUMNS = (
    "order_id",
    "order_timestamp",
    "order_date",
    "customer_id",
    "country_code",
    "country_name",
    "capital",
    "amount",
    "notifications",
)


def typed_orders(bronze: DataFrame) -> DataFrame:
    """Cast bronze orders, parsing the timestamp and adding its UTC date. String columns are left unchanged."""
    types = {**FEED_FIELDS[ORDERS], "order_timestamp": "timestamp", **PROVENANCE_FIELDS}
    return select_and_cast(bronze, types).withColumn(
        "order_date", utc_date("order_timestamp")
    )


def silver_orders(bronze: DataFrame) -> DataFrame:
    """Build silver orders by casting the bronze rows and enforcing ``ORDER_RULES``."""
    return enforce(typed_orders(bronze), ORDER_RULES)


def enriched_orders(silver: DataFrame, countries: DataFrame) -> DataFrame:
    """Enrich silver orders with their country's name and capital."""
    return with_country(silver, countries).select(
        *ORDER_WITH_COUNTRY_COLUMNS, *PROVENANCE_FIELDS
    )


def has_positive_amount() -> Column:
    return col("amount") > 0


def is_reportable() -> Column:
    """Return the predicate for reportable silver orders: a positive amount and a valid notifications flag."""
    return has_positive_amount() & expr(VALID_NOTIFICATIONS.condition)


def get_reportable_orders(silver: DataFrame) -> DataFrame:
    """Return the reportable silver orders without their provenance columns."""
    columns = [
        "order_id",
        "order_date",
        "order_timestamp",
        "customer_id",
        "country_code",
        "amount",
        "notifications",
    ]
    return silver.filter(is_reportable()).select(columns)


def normalize_notifications_flag(orders: DataFrame) -> DataFrame:
    """Normalize unambiguous notifications flags, such as ``"yes "``, to Y or N."""
    cleaned = upper(trim("notifications"))
    normalized = when(cleaned.isin("Y", "YES", "Ｙ"), "Y").when(
        cleaned.isin("N", "NO", "Ｎ"), "N"
    )
    return orders.withColumn(
        "notifications", normalized.otherwise(col("notifications"))
    )


def mended_orders(quarantined: DataFrame) -> DataFrame:
    """Return the quarantined orders that become reportable only after their notifications flag is normalized."""
    return get_reportable_orders(
        silver_orders(
            normalize_notifications_flag(
                quarantined.filter(VALID_NOTIFICATIONS.violated)
            )
        )
    )


def gold_input(silver: DataFrame, mended: DataFrame | None = None) -> DataFrame:
    """Return :func:`get_reportable_orders`, unioned with the output of :func:`mended_orders` if provided."""
    return (
        get_reportable_orders(silver)
        if mended is None
        else get_reportable_orders(silver).unionByName(mended)
    )


def daily_metrics(orders: DataFrame) -> DataFrame:
    """Compute the order count and the total, mean and maximum amount per order date."""
    return aggregate_by(
        to_partial_daily_metrics(orders), ["order_date"], daily_aggregates()
    )


def to_partial_daily_metrics(orders: DataFrame, *extra_columns: Column) -> DataFrame:
    """Convert each order to a single-order partial aggregate of the daily metrics, followed by ``extra_columns``."""
    amounts = [
        col("amount").alias(name)
        for name in ("total_amount", "avg_order_amount", "max_order_amount")
    ]
    return orders.select(
        "order_date",
        lit(1).cast("bigint").alias("total_orders"),
        *amounts,
        *extra_columns,
    )


def daily_aggregates() -> dict[str, Column]:
    """Return the aggregates that merge a date's partial metrics. Shared by the full and incremental loads."""
    total_orders = F.sum("total_orders")
    total_amount = F.sum("total_amount")
    return {
        "total_orders": total_orders,
        "total_amount": total_amount,
        "avg_order_amount": total_amount / total_orders,
        "max_order_amount": F.max("max_order_amount"),
    }


def with_latest_status(
    orders: DataFrame, latest_statuses: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add ``status`` and ``status_timestamp`` from ``latest_statuses``, which must have one row per order id."""
    return join_lookup(
        orders,
        latest_statuses.select("order_id", "status", "status_timestamp"),
        ["order_id"],
        hot=hot,
    )


def full_order_info(
    silver: DataFrame, statuses: DataFrame, countries: DataFrame
) -> DataFrame:
    """Enrich every silver order with its country and its latest status from the silver ``statuses``."""
    # Join the country last to keep its string columns out of the shuffle and sort by order id.
    orders = silver.select(
        *[name for name in ORDER_WITH_COUNTRY_COLUMNS if name in silver.columns]
    )
    orders = with_latest_status(
        orders, get_current_statuses(statuses), HotKeys(silver, ["order_id"])
    )
    orders = with_country(orders, countries, HotKeys(silver, ["country_code"]))
    return orders.select(*ORDER_WITH_COUNTRY_COLUMNS, "status", "status_timestamp")


def orders_in_status(order_info: DataFrame, status: str) -> DataFrame:
    """Return the rows of :func:`full_order_info` whose latest status is exactly ``status``."""
    return order_info.filter(col("status") == status)
