"""Incremental flows that update tables from new rows without a full recompute."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    unix_date,
    unix_micros,
    when,
)

from siltflow.functions.times import (
    DAY,
    to_micros,
    micros_between,
    shift_timestamp,
    utc_date,
)
from siltflow.operators.changes import DELETED_COL, SEQUENCE_COL
from siltflow.operators.joins import join_lookup
from siltflow.operators.latest import aggregate_by, max_row_aggregates
from siltflow.operators.profiles import union_with_source_tag
from siltflow.operators.sizes import rebalance_for_write, reused
from siltflow.operators.skew import HotKeys
from siltflow.runtime.scratch import staged
from siltflow.shop.countries import with_country
from siltflow.shop.customers import (
    CUSTOMER_FEED,
    CUSTOMER_VALUES,
    customer_changes,
    with_customer_as_of_batch,
)
from siltflow.shop.feeds import FEED_FIELDS, ORDERS, STATUS
from siltflow.shop.orders import (
    ORDER_WITH_COUNTRY_COLUMNS,
    to_partial_daily_metrics,
    daily_aggregates,
    is_reportable,
    get_reportable_orders,
    with_latest_status,
)
from siltflow.shop.statuses import (
    EVENT_ORDER,
    FIRST_DAY_INTERVAL,
    ALLOWED_LATENESS,
    count_hourly_statuses,
)
from siltflow.storage.tables import REJECTED_TABLE, FlowStep, Table
from siltflow.streaming.flows import FlowResult, run_merge_flow
from siltflow.streaming.merges import MODIFIED_COL, KeyedTable, upsert_value
from siltflow.streaming.waiting import StreamPair, run_anti_join_flow

# An order timestamp ahead of its processing time by more than the largest UTC offset indicates clock skew.
_CLOCK_TOLERANCE = timedelta(hours=14)


def merge_daily_metrics(
    table: Table, new_orders: DataFrame, step: FlowStep | None
) -> int:
    """Merge new reportable orders into the stored daily metrics without rereading earlier orders."""
    return KeyedTable(table, ["order_date"]).fold(
        to_partial_daily_metrics(new_orders), daily_aggregates(), step
    )


def daily_metrics_flow(orders: DataFrame, table: Table) -> FlowResult:
    """Incrementally update the daily metrics from the silver order stream."""
    return run_merge_flow(
        get_reportable_orders(orders),
        table,
        "orders",
        partial(merge_daily_metrics, table),
    )


def read_daily_metrics_with_previous_count(table: Table) -> DataFrame:
    """Read the daily metrics, adding each date's count before the last write as ``orders_before`` (0 if new)."""
    previous = table.read(table.version() - 1).select(
        "order_date", col("total_orders").alias("orders_before")
    )
    return join_lookup(table.read(), previous, ["order_date"], nulls_match=True).fillna(
        0, ["orders_before"]
    )


def merge_order_info(
    table: Table,
    new_orders: DataFrame,
    new_statuses: DataFrame,
    countries: DataFrame,
    step: FlowStep | None,
) -> int:
    """Merge new silver orders and statuses into the order info table.

    A side table holds the latest status per order id, so a status may arrive before its order. Existing
    rows keep the country attributes they were stored with.
    """
    if table.has_applied(step):
        return 0
    status_table = KeyedTable(table.side_table("latest_status"), ["order_id"])
    status_table.fold(
        new_statuses.select(*FEED_FIELDS[STATUS]),
        max_row_aggregates(*EVENT_ORDER),
        step,
    )
    status_updates = status_table.touched()
    status = struct("status", "status_timestamp")

    def build_merged_rows(stored: DataFrame | None) -> DataFrame:
        enriched = with_country(new_orders, countries).select(
            *ORDER_WITH_COUNTRY_COLUMNS
        )
        inserted = with_latest_status(
            enriched,
            status_table.stored_around(new_orders),
            HotKeys(new_orders, ["order_id"]),
        )
        inserted = inserted.withColumns(
            {"_before": when(lit(False), status), MODIFIED_COL: lit(True)}
        )
        if stored is None:
            return inserted
        joined = join_lookup(
            stored,
            status_updates.select("order_id", status.alias("_now")),
            ["order_id"],
        )
        updated = joined.select(
            *ORDER_WITH_COUNTRY_COLUMNS,
            coalesce("_now", status).alias("_now"),
            status.alias("_before"),
        )
        is_modified = (col("_now") != col("_before")).alias(MODIFIED_COL)
        return inserted.unionByName(
            updated.select(
                *ORDER_WITH_COUNTRY_COLUMNS, "_now.*", "_before", is_modified
            )
        )

    return _get_order_info_table(table).revise(
        new_orders, status_updates.select("order_id"), build_merged_rows, step
    )


def _get_order_info_table(table: Table) -> KeyedTable:
    return KeyedTable(table, ["order_id"], hidden=["_before"])


def order_info_flow(
    orders: DataFrame, statuses: DataFrame, countries: DataFrame, table: Table
) -> FlowResult:
    """Incrementally update the order info table from the silver order and status streams."""

    def merge_batch(batch_df: DataFrame, step: FlowStep | None) -> int:
        with reused(batch_df) as batch_df:
            new_orders, new_statuses = (
                batch_df.filter(col("feed") == feed) for feed in (ORDERS, STATUS)
            )
            return merge_order_info(
                table, new_orders.select(orders.columns), new_statuses, countries, step
            )

    return run_merge_flow(
        union_with_source_tag({ORDERS: orders, STATUS: statuses}, "feed"),
        table,
        "silver",
        merge_batch,
    )


def read_order_info_changes(table: Table) -> DataFrame:
    """Read the rows inserted or updated by the last :func:`merge_order_info`, with their ``previous_status``."""
    previous = col("_before")
    change_type = when(previous.isNull(), "inserted").otherwise("updated")
    changed = _get_order_info_table(table).touched()
    return changed.withColumns(
        {"previous_status": previous["status"], "change_type": change_type}
    ).drop("_before")


def distinct_orders_flow(bronze_orders: DataFrame, table: Table) -> FlowResult:
    """Append each distinct order record once, deduplicating across source files."""
    records = bronze_orders.select(*FEED_FIELDS[ORDERS])
    return run_merge_flow(
        records, table, "orders", KeyedTable(table, records.columns).append_unseen
    )


def unconfirmed_orders_flow(
    orders: DataFrame, statuses: DataFrame, table: Table
) -> FlowResult:
    """Append each silver order that had no status by its ``deadline``, once the watermark passes the deadline."""
    deadline = shift_timestamp(col("order_timestamp"), FIRST_DAY_INTERVAL.within).alias(
        "deadline"
    )
    placed_orders = orders.select(
        "order_id", "order_timestamp", deadline, "customer_id", "amount"
    )
    return run_anti_join_flow(
        StreamPair(placed_orders, statuses, FIRST_DAY_INTERVAL, ALLOWED_LATENESS),
        table,
        "unconfirmed",
    )


def latest_status_flow(statuses: DataFrame, table: Table) -> FlowResult:
    """Incrementally update each order's latest status and ``event_count`` from the silver status stream."""
    events = statuses.select(
        *FEED_FIELDS[STATUS], lit(1).cast("bigint").alias("event_count")
    )
    aggregates = {
        **max_row_aggregates(*EVENT_ORDER),
        "event_count": F.sum("event_count"),
    }
    target = KeyedTable(table, ["order_id"])
    return run_merge_flow(
        events,
        table,
        "statuses",
        lambda batch_df, step: target.fold(batch_df, aggregates, step),
    )


def hourly_counts_flow(statuses: DataFrame, table: Table) -> FlowResult:
    """Incrementally update hourly status counts. There is no watermark, so late events are never dropped.

    Spark keeps five counters per hour in state and emits cumulative totals, so the upsert is idempotent.
    """
    target = KeyedTable(table, ["hour_start", "status_group"])
    return run_merge_flow(
        count_hourly_statuses(statuses),
        table,
        "hourly_counts",
        lambda batch_df, _: target.upsert(batch_df),
        mode="update",
    )


def status_delays_flow(
    pairs: DataFrame, countries: DataFrame, table: Table
) -> FlowResult:
    """Update the count, mean and maximum delay per order date, country and status from new order-status pairs."""
    delay = micros_between("order_timestamp", "status_timestamp")
    keys = {
        "order_date": utc_date("order_timestamp"),
        "country_code": col("country_code"),
        "status": col("status"),
    }
    pair_count = F.sum("pair_count")
    total_delay = F.sum("_total_delay_us")
    # Maps each column to (value for a single pair, aggregate that merges those values).
    metrics = {
        "country_name": (col("country_name"), upsert_value("country_name")),
        "pair_count": (lit(1).cast("bigint"), pair_count),
        "avg_delay_us": (delay.cast("double"), total_delay.cast("double") / pair_count),
        "max_delay_us": (delay, F.max("max_delay_us")),
        "_total_delay_us": (delay.cast("decimal(38, 0)"), total_delay),
    }
    row_exprs = keys | {name: row_expr for name, (row_expr, _) in metrics.items()}
    partial_metrics = with_country(pairs, countries).select(
        *(expr.alias(name) for name, expr in row_exprs.items())
    )
    target = KeyedTable(table, list(keys), hidden=["_total_delay_us"])
    aggregates = {name: agg_expr for name, (_, agg_expr) in metrics.items()}
    return run_merge_flow(
        partial_metrics,
        table,
        "pairs",
        lambda batch_df, step: target.fold(batch_df, aggregates, step),
    )


def closed_days_flow(orders: DataFrame, table: Table) -> FlowResult:
    """Append each UTC day's reportable order metrics once, after the watermark passes the end of that day.

    Closed days are never updated. Late orders for a closed day and orders with a null timestamp go to the side
    table ``REJECTED_TABLE``. Open days are buffered in the side table ``open_days``, one row per day. Orders dated
    more than ``_CLOCK_TOLERANCE`` after their processing time are buffered too, but do not advance the watermark.
    """
    open_days = table.side_table("open_days")
    event_time = col("order_timestamp")
    valid_event_time_us = when(
        event_time <= shift_timestamp(col("processing_time"), _CLOCK_TOLERANCE),
        unix_micros(event_time),
    )

    def is_open(max_event_time_us: int | None) -> Column:
        first_open_day = (
            -(2**31)
            if max_event_time_us is None
            else (max_event_time_us - to_micros(ALLOWED_LATENESS)) // to_micros(DAY)
        )
        return (unix_date("order_date") >= first_open_day).eqNullSafe(True)

    def finalize_days(batch_df: DataFrame, step: FlowStep | None) -> int:
        if open_days.has_applied(step):
            return 0
        previous_max_us = open_days.last_note("latest")
        observation = Observation()
        table.side_table(REJECTED_TABLE).append(
            rebalance_for_write(batch_df.filter(~is_open(previous_max_us))), step
        )
        metrics = to_partial_daily_metrics(
            batch_df.filter(is_open(previous_max_us)),
            valid_event_time_us.alias("latest"),
        )
        metrics = (
            metrics if open_days.is_empty() else metrics.unionByName(open_days.read())
        )
        metrics = aggregate_by(
            metrics, ["order_date"], daily_aggregates() | {"latest": F.max("latest")}
        )
        with staged(
            metrics.observe(observation, F.max("latest").alias("latest"))
        ) as metrics:
            max_event_time_us = observation.get["latest"]
            rows_written = table.append(
                metrics.filter(~is_open(max_event_time_us)).drop(
                    "avg_order_amount", "latest"
                ),
                step,
            )
            # Write the state last, so that a replay after a crash starts from the same open days.
            open_days.replace(
                metrics.filter(is_open(max_event_time_us)),
                step,
                notes=lambda: {"latest": max_event_time_us},
            )
        return rows_written

    return run_merge_flow(
        orders.filter(is_reportable()), table, "orders", finalize_days
    )


def orders_with_customer_flow(
    orders: DataFrame, changes: DataFrame, table: Table
) -> FlowResult:
    """Append streamed orders, each enriched with its customer as of the order's ``batch_no``.

    A batch's customer changes must arrive no later than its orders. A side table stores each
    customer's latest change per batch, so catching up on many batches at once produces the same rows.
    """
    customer_history = KeyedTable(
        table.side_table("customers_by_batch"), ["customer_id"]
    )

    def merge_changes(change_log: DataFrame, step: FlowStep | None) -> int:
        return customer_history.fold(
            change_log,
            max_row_aggregates(SEQUENCE_COL, DELETED_COL, *CUSTOMER_VALUES),
            step,
        )

    def append_enriched(batch_df: DataFrame, step: FlowStep | None) -> int:
        return table.append(
            with_customer_as_of_batch(
                batch_df, customer_history.stored_around(batch_df)
            ),
            step,
        )

    run_merge_flow(
        CUSTOMER_FEED.log(customer_changes(changes), "batch_no"),
        customer_history.table,
        "customers",
        merge_changes,
    )
    return run_merge_flow(
        orders.select("order_id", "customer_id", "batch_no", "amount"),
        table,
        "orders",
        append_enriched,
    )
