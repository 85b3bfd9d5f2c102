"""Country lookup enrichment, capital updates and repair of orders with stale capitals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from siltflow.operators.joins import join_lookup
from siltflow.operators.latest import with_max_as_of_step
from siltflow.operators.skew import HotKeys
from siltflow.operators.updates import update_where
from siltflow.storage.tables import Table

COUNTRIES_TABLE = "ref_countries"


def with_country(
    df: DataFrame, countries: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Left join the country lookup on exact ``country_code``; unknown codes get nulls. Supports streaming input."""
    return join_lookup(df, countries, ["country_code"], hot=hot)


def _update_sort_key() -> Column:
    return struct("batch_no", "update_id", "capital")


def with_latest_capital(countries: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each country with its latest capital update applied, if any."""
    latest_updates = updates.groupBy("country_code").agg(
        F.max(_update_sort_key()).alias("_update")
    )
    joined = with_country(countries, latest_updates)
    update = col("_update")
    return update_where(
        joined, update.isNotNull(), {"capital": update["capital"]}
    ).drop("_update")


def apply_capital_updates(countries: Table, updates: DataFrame) -> None:
    """Atomically overwrite the countries table with the result of :func:`with_latest_capital`."""
    countries.replace(with_latest_capital(countries.read(), updates))


def with_capital_as_of_batch(
    orders: DataFrame, countries: DataFrame, updates: DataFrame
) -> DataFrame:
    """Enrich each order with the capital as of its ``batch_no``, reproducing batch-by-batch refreshes."""
    matched_updates = join_lookup(
        updates, countries.select("country_code"), ["country_code"], "left_semi"
    )
    enriched = with_country(orders, countries)
    joined = with_max_as_of_step(
        enriched,
        matched_updates,
        ["country_code"],
        "batch_no",
        _update_sort_key(),
        "_update",
    )
    update = col("_update")
    return update_where(
        joined, update.isNotNull(), {"capital": update["capital"]}
    ).drop("_update")


def repair_capitals(enriched_table: Table, countries: DataFrame) -> DataFrame:
    """Update stored orders whose capital differs from the lookup, and return them with their ``stale_capital``."""
    current_capitals = countries.select(
        "country_code", col("capital").alias("_current")
    )
    is_stale = ~col("capital").eqNullSafe(col("_current"))

    def repair(stored: DataFrame) -> DataFrame:
        joined = with_country(stored, current_capitals).withColumn(
            "_replaced", when(is_stale, struct("capital"))
        )
        return update_where(joined, is_stale, {"capital": col("_current")}).drop(
            "_current"
        )

    enriched_table.rewrite(repair, hidden=["_replaced"])
    repaired = enriched_table.stored().filter(col("_replaced").isNotNull())
    return repaired.withColumn("stale_capital", col("_replaced.capital")).drop(
        "_replaced"
    )
