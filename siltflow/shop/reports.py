"""Business reports over the silver tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    when,
)

from siltflow.functions.times import micros_between, utc_date
from siltflow.operators.joins import join_lookup
from siltflow.shop.countries import with_country
from siltflow.shop.orders import get_reportable_orders, with_latest_status
from siltflow.shop.statuses import (
    CANCELLED,
    DELIVERED,
    SHIPPED,
    get_current_statuses,
    get_first_milestones,
)

# 2 ** 14 registers give a standard error of 0.8%.
_SKETCH_SIZE = 14
# Quantiles have a relative rank error of at most 1 / 2000.
_QUANTILE_ACCURACY = 2000


def _outcome_counts() -> list[Column]:
    return [
        count_if(col("status") == DELIVERED).alias("delivered_orders"),
        count_if(col("status") == CANCELLED).alias("cancelled_orders"),
    ]


def outcomes_by_day_and_country(
    orders: DataFrame, statuses: DataFrame, countries: DataFrame
) -> DataFrame:
    """Count delivered, cancelled and other orders and sum the delivered amount, per order date and country."""
    delivered_amount = F.sum(when(col("status") == DELIVERED, col("amount")))
    placed_orders = orders.select("order_id", "order_date", "country_code", "amount")
    outcomes = (
        with_latest_status(placed_orders, get_current_statuses(statuses))
        .groupBy("order_date", "country_code")
        .agg(
            count("*").alias("total_orders"),
            *_outcome_counts(),
            delivered_amount.alias("delivered_amount"),
        )
    )
    return with_country(outcomes, countries).select(
        "order_date",
        "country_code",
        "country_name",
        "total_orders",
        "delivered_orders",
        "cancelled_orders",
        (col("total_orders") - col("delivered_orders") - col("cancelled_orders")).alias(
            "other_orders"
        ),
        coalesce("delivered_amount", lit(0.0)).alias("delivered_amount"),
        (col("cancelled_orders") / col("total_orders")).alias("cancellation_rate"),
    )


def fulfilment_times(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return one row per order id with the first timestamp of each milestone and the lead times."""
    order_times = (
        orders.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.min("order_timestamp").alias("ordered_at"))
    )
    milestones = order_times.join(get_first_milestones(statuses), "order_id", "left")
    return milestones.withColumns(
        {
            "to_ship_us": micros_between("ordered_at", "shipped_at"),
            "to_deliver_us": micros_between("ordered_at", "delivered_at"),
        }
    )


def backlog(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count opened, closed and still-open orders for each date on which an order opens or closes."""
    open_events = orders.filter(col("order_id").isNotNull()).select(
        "order_id", col("order_date").alias("opens")
    )
    close_events = statuses.filter(col("status").isin(DELIVERED, CANCELLED))
    close_events = close_events.select(
        "order_id", utc_date("status_timestamp").alias("closes")
    )
    order_intervals = (
        open_events.unionByName(close_events, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(F.min("opens").alias("opens"), F.min("closes").alias("closes"))
        .filter(col("opens").isNotNull())
    )
    dates = array("opens", when(col("closes").isNotNull(), greatest("opens", "closes")))
    daily_counts = (
        order_intervals.select(posexplode(dates).alias("is_close", "backlog_date"))
        .filter(col("backlog_date").isNotNull())
        .groupBy("backlog_date")
        .agg(
            F.sum(1 - col("is_close")).alias("opened"),
            F.sum("is_close").alias("closed"),
        )
    )
    # An unpartitioned window is safe here because the input has only one row per calendar day.
    cumulative_window = Window.orderBy("backlog_date")
    return daily_counts.withColumn(
        "open_orders", F.sum(col("opened") - col("closed")).over(cumulative_window)
    )


def customer_summary(
    customers: DataFrame, orders: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return every customer with the count, total amount, outcomes and time range of their reportable orders."""
    reportable = get_reportable_orders(orders).select(
        "order_id", "customer_id", "amount", "order_timestamp"
    )
    totals = (
        with_latest_status(reportable, get_current_statuses(statuses))
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_orders"),
            F.sum("amount").alias("total_amount"),
            *_outcome_counts(),
            F.min("order_timestamp").alias("first_order_at"),
            F.max("order_timestamp").alias("last_order_at"),
        )
    )
    summary = customers.join(totals, "customer_id", "left")
    return summary.fillna(
        0, ["total_orders", "total_amount", "delivered_orders", "cancelled_orders"]
    )


def top_customers(
    orders: DataFrame, countries: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top customers per known country by order value, summed in whole cents so that ties are exact.

    Spark pushes the limit on ``place`` below the shuffle, so a large country does not cause skew.
    """
    cents = F.round(col("amount") * 100).cast("bigint")
    totals = (
        join_lookup(
            get_reportable_orders(orders),
            countries.select("country_code"),
            ["country_code"],
            "left_semi",
        )
        .groupBy("country_code", "customer_id")
        .agg(count("*").alias("total_orders"), F.sum(cents).alias("total_cents"))
    )
    rank_window = Window.partitionBy("country_code").orderBy(
        desc("total_cents"), "customer_id"
    )
    ranked = totals.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    enriched = join_lookup(ranked, countries, ["country_code"], "inner")
    return enriched.select(
        "country_code",
        "country_name",
        "place",
        "customer_id",
        "total_orders",
        "total_cents",
    )


def active_customers(orders: DataFrame) -> DataFrame:
    """Estimate distinct customers per day and over the trailing week.

    Orders are scanned once to build a HyperLogLog sketch per day; weekly estimates union the daily sketches.
    """
    window_end_dates = sequence("order_date", date_add("order_date", 6))
    daily_sketches = (
        get_reportable_orders(orders)
        .groupBy("order_date")
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", _SKETCH_SIZE).alias("sketch"),
        )
        .select(posexplode(window_end_dates).alias("age", "day"), "orders", "sketch")
    )
    is_same_day = col("age") == 0

    def estimate_distinct(sketches: Column) -> Column:
        # Force a union so that the estimate depends only on the sketch's contents, not on insertion order.
        union = hll_union_agg(sketches)
        return hll_sketch_estimate(hll_union(union, union))

    return (
        daily_sketches.groupBy(col("day").alias("order_date"))
        .agg(
            F.sum(when(is_same_day, col("orders"))).alias("total_orders"),
            estimate_distinct(when(is_same_day, col("sketch"))).alias("customers_day"),
            estimate_distinct(col("sketch")).alias("customers_week"),
        )
        .filter(col("total_orders").isNotNull())
    )


def delay_quantiles(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 delay in seconds from order to shipping, delivery and cancellation, by country."""
    milestones = (SHIPPED, DELIVERED, CANCELLED)
    percentiles = (50, 90, 99)
    order_times = orders.select("order_id", "country_code", "order_timestamp")
    joined = join_lookup(
        order_times, get_first_milestones(statuses, milestones), ["order_id"], "inner"
    )
    delay_columns = [
        (micros_between("order_timestamp", f"{milestone.lower()}_at") / 1e6).alias(
            milestone
        )
        for milestone in milestones
    ]
    delays = joined.select("country_code", *delay_columns).unpivot(
        "country_code", milestones, "status", "seconds"
    )
    quantiles = percentile_approx(
        "seconds", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        delays.filter(col("seconds") >= 0)
        .groupBy("country_code", "status")
        .agg(
            count("*").alias("delay_count"),
            *[
                quantiles[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )
