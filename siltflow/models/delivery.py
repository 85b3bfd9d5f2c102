"""Predict the delivery time of new orders, in hours.

The estimate is the country's median delivery time plus the median residual of orders placed on the
same weekday. Medians minimise the absolute error and are robust to outliers from bad timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    lit,
    percentile_approx,
    struct,
    when,
)

from siltflow.functions.times import micros_between, utc_date
from siltflow.operators.joins import join_lookup
from siltflow.shop.statuses import DELIVERED, get_first_milestones
from siltflow.storage.tables import Table

_MICROS_PER_HOUR = 3_600_000_000
# A weekday's correction is shrunk by half at this many deliveries. Shrinkage becomes negligible with many more.
_SHRINKAGE_PRIOR_ORDERS = 30


def timed_deliveries(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return one row per timestamped order id: batch_no, country_code, weekday, and ``actual_hours`` once delivered."""
    valid_orders = orders.filter(
        col("order_id").isNotNull() & col("order_timestamp").isNotNull()
    )
    deduplicated = valid_orders.groupBy("order_id").agg(
        F.min(struct("order_timestamp", "batch_no", "country_code")).alias("first")
    )
    joined = deduplicated.select("order_id", "first.*").join(
        get_first_milestones(statuses, (DELIVERED,)), "order_id", "left"
    )
    hours = micros_between("order_timestamp", "delivered_at") / _MICROS_PER_HOUR
    return joined.select(
        "order_id",
        "batch_no",
        "country_code",
        F.weekday(utc_date("order_timestamp")).alias("weekday"),
        when(hours >= 0, hours).alias("actual_hours"),
    )


def _approx_median(hours: Column) -> Column:
    return percentile_approx(hours, 0.5, 1000)


def fit_delivery_model(deliveries: DataFrame, model: Table) -> None:
    """Store ``hours``, an array of per-weekday estimates, for each country. The null-country row is the fallback."""
    delivered = deliveries.filter(col("actual_hours").isNotNull())
    global_median = delivered.agg(
        coalesce(_approx_median(col("actual_hours")), lit(0.0)).alias("typical")
    )
    by_country = delivered.dropna(subset="country_code").groupBy("country_code")
    medians = model.side_table("country_medians")
    medians.replace(
        by_country.agg(
            _approx_median(col("actual_hours")).alias("typical")
        ).unionByName(global_median, True)
    )

    weekday_residuals = (
        join_lookup(delivered, medians.read(), ["country_code"], "inner")
        .groupBy("weekday")
        .agg(
            _approx_median(col("actual_hours") - col("typical")).alias("hours"),
            F.count("*").alias("orders"),
        )
    )
    corrections = {
        weekday: residual * count / (count + _SHRINKAGE_PRIOR_ORDERS)
        for weekday, residual, count in weekday_residuals.collect()
    }
    estimates = [
        greatest(col("typical") + corrections.get(weekday, 0.0), lit(0.0))
        for weekday in range(7)
    ]
    model.replace(
        medians.read().select("country_code", array(*estimates).alias("hours"))
    )


def with_predicted_hours(orders: DataFrame, model: Table) -> DataFrame:
    """Add ``predicted_hours`` to ``orders``, which must have ``country_code`` and ``weekday`` columns."""
    estimates = model.read()
    fallback = estimates.filter(col("country_code").isNull()).first().hours
    predicted_hours = coalesce("hours", lit(fallback))[col("weekday")]
    return (
        join_lookup(orders, estimates, ["country_code"])
        .withColumn("predicted_hours", predicted_hours)
        .drop("hours")
    )
