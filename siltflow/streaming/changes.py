"""Change data capture (CDC) flows that keep a stored table in sync with a change feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltflow.operators.changes import (
    BEFORE_COL,
    DELETED_COL,
    END_AT,
    SEQUENCE_COL,
    ChangeFeed,
    forward_fill_current,
    merge_versions,
)
from siltflow.operators.latest import aggregate_by, max_row_aggregates
from siltflow.operators.sizes import (
    rebalance_for_write,
    reused,
    get_small_split_settings,
    small_sorts,
)
from siltflow.runtime.session import run_concurrently
from siltflow.storage.tables import REJECTED_TABLE, FlowStep, Table
from siltflow.streaming.flows import FlowResult, run_merge_flow
from siltflow.streaming.merges import MODIFIED_COL, KeyedTable

ChangeMerge = Callable[[Table, DataFrame, ChangeFeed, FlowStep | None], int]


def merge_current(
    table: Table, changes: DataFrame, feed: ChangeFeed, step: FlowStep | None = None
) -> int:
    """Merge as SCD Type 1: one row per key. Hidden tombstones prevent late changes from restoring deleted rows."""
    target = KeyedTable(table, feed.keys, hidden=(SEQUENCE_COL, DELETED_COL))
    return target.fold(
        feed.log(changes),
        max_row_aggregates(SEQUENCE_COL, DELETED_COL, *feed.values(changes)),
        step,
    )


def merge_history(
    table: Table, changes: DataFrame, feed: ChangeFeed, step: FlowStep | None = None
) -> int:
    """Merge as SCD Type 2: one row per version. Versions closed before a key's earliest new change are skipped."""
    return KeyedTable(table, feed.keys, hidden=(DELETED_COL, BEFORE_COL)).revise(
        changes,
        changes.groupBy(*feed.keys).agg(F.min(feed.sequence_by).alias("_earliest")),
        lambda stored_df: merge_versions(
            stored_df, changes, feed, revised=MODIFIED_COL
        ),
        step,
        where=f"{END_AT} IS NULL OR {END_AT} > _earliest",
    )


def merge_partial_updates(
    table: Table, changes: DataFrame, feed: ChangeFeed, step: FlowStep | None = None
) -> int:
    """Merge as SCD Type 1, where a null preserves the previous value.

    A late change with the same sequence can supersede the one that supplied a value, so a side table keeps the
    change log, deduplicated by key and sequence, and the affected keys' rows are recomputed from it.
    """
    log_table = KeyedTable(table.side_table("winners"), feed.keys)
    log_df = feed.log(changes)

    def deduplicate_changes(stored_df: DataFrame | None) -> DataFrame:
        candidates_df = log_df if stored_df is None else log_df.unionByName(stored_df)
        return aggregate_by(
            candidates_df,
            [*feed.keys, SEQUENCE_COL],
            max_row_aggregates(DELETED_COL, *feed.values(changes)),
        )

    log_table.revise(
        log_df, log_df.select(*feed.keys).distinct(), deduplicate_changes, step
    )
    target = KeyedTable(table, feed.keys, hidden=(DELETED_COL,))
    return target.upsert(forward_fill_current(log_table.touched(), feed.keys), step)


def run_cdc_flow(
    changes: DataFrame,
    table: Table,
    flow_name: str,
    feed: ChangeFeed,
    merge_fn: ChangeMerge,
) -> FlowResult:
    """Merge a stream's new changes into ``table``.

    Changes missing a key or sequence are written to its ``REJECTED_TABLE`` side table.
    """
    rejected_table = table.side_table(REJECTED_TABLE)

    def merge_batch(batch_df: DataFrame, step: FlowStep | None) -> int:
        # The initial load runs in the stream's session, while merges with stored rows run in the table's session.
        with small_sorts(batch_df), small_sorts(batch_df, table.spark), reused(
            batch_df
        ) as batch_df:
            rows_written, _ = run_concurrently(
                batch_df.sparkSession,
                lambda: merge_fn(table, batch_df, feed, step),
                lambda: rejected_table.append(
                    rebalance_for_write(batch_df.filter(~feed.usable)), step
                ),
            )
        return rows_written

    return run_merge_flow(
        changes,
        table,
        flow_name,
        merge_batch,
        settings=get_small_split_settings(table.spark),
    )
