"""Build SCD type 1 (current state) and type 2 (history) tables from change data capture (CDC) feeds.

Results depend only on the set of changes, not on arrival order or duplicates. When changes share a key
and a sequence value, a delete takes precedence, followed by the greatest values in column order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from siltflow.operators.latest import latest_per_key
from siltflow.operators.ordering import NEXT_COL, SLICE_COL, distinct_with_next

SEQUENCE_COL = "_sequence"
DELETED_COL = "_deleted"
BEFORE_COL = "_before"
START_AT, END_AT = "start_at", "end_at"


@dataclass(frozen=True)
class ChangeFeed:
    """Configuration for interpreting a CDC table.

    Attributes:
        keys: the columns that identify a record.
        sequence_by: the column that orders the changes for a key; may be of any orderable type.
        delete_when: the SQL condition that marks a delete.
        except_columns: columns to exclude from the target.
    """

    keys: tuple[str, ...]
    sequence_by: str
    delete_when: str = "false"
    except_columns: tuple[str, ...] = ()

    @property
    def usable(self) -> Column:
        """Whether a change's key and sequence columns are all non-null."""
        return reduce(
            and_, [col(name).isNotNull() for name in (*self.keys, self.sequence_by)]
        )

    @property
    def is_delete(self) -> Column:
        """Whether a change is a delete. A null condition is treated as false."""
        return expr(self.delete_when).eqNullSafe(True)

    def values(self, changes: DataFrame) -> list[str]:
        """Return the non-key columns to include in the target."""
        return [
            name
            for name in changes.columns
            if name not in (*self.keys, *self.except_columns)
        ]

    def log(self, changes: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Select the keys, ``SEQUENCE_COL``, ``DELETED_COL``, values and ``extra_cols`` of the usable changes."""
        if conflicting_cols := {SEQUENCE_COL, DELETED_COL, BEFORE_COL}.intersection(
            [*self.keys, *self.values(changes)]
        ):
            raise ValueError(
                f"the target needs the name {min(conflicting_cols)} for itself; rename or except that column"
            )
        sequence = col(self.sequence_by).alias(SEQUENCE_COL)
        deleted = self.is_delete.alias(DELETED_COL)
        return changes.filter(self.usable).select(
            *self.keys, sequence, deleted, *self.values(changes), *extra_cols
        )


def get_latest_changes(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the latest change for each key, including deletes, with the schema of :meth:`ChangeFeed.log`."""
    return latest_per_key(feed.log(changes), feed.keys, [SEQUENCE_COL, DELETED_COL])


def scd1(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the current row for each key that is not deleted."""
    return (
        get_latest_changes(changes, feed)
        .filter(~col(DELETED_COL))
        .drop(SEQUENCE_COL, DELETED_COL)
    )


def scd2(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return all versions of each key, valid from ``start_at`` (inclusive) to ``end_at`` (exclusive)."""
    return _versions(changes, feed).drop(SLICE_COL)


def _versions(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    change_log = feed.log(changes).withColumnRenamed(SEQUENCE_COL, START_AT)
    return (
        _build_versions(change_log, feed.keys, feed.values(changes))
        .filter(~col(DELETED_COL))
        .drop(DELETED_COL)
    )


def _build_versions(
    change_log: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    **extra_aggregates: Column,
) -> DataFrame:
    """Deduplicate to one version per key and start, including deletes. Each version ends where the next starts."""
    aggregates = {
        "_winner": F.max(struct(DELETED_COL, *value_cols)),
        **extra_aggregates,
    }
    deduplicated = distinct_with_next(
        change_log,
        keys,
        [START_AT],
        *[column.alias(name) for name, column in aggregates.items()],
    )
    return deduplicated.select(
        *keys,
        "_winner.*",
        START_AT,
        col(NEXT_COL)[START_AT].alias(END_AT),
        SLICE_COL,
        *extra_aggregates,
    )


def merge_versions(
    existing_versions: DataFrame | None,
    changes: DataFrame,
    feed: ChangeFeed,
    revised: str,
) -> DataFrame:
    """Merge new changes into the existing history, flagging added or modified versions in the ``revised`` column.

    ``existing_versions`` holds previous results for the changed keys. Deletes are retained as tombstones marked
    ``DELETED_COL``, since a late-arriving change must still end at them. ``BEFORE_COL`` holds the previous state
    of a modified version, and is null otherwise.
    """
    value_cols = feed.values(changes)
    state = struct(DELETED_COL, *value_cols, END_AT)
    change_log = feed.log(changes).withColumnRenamed(SEQUENCE_COL, START_AT)
    change_log = change_log.withColumns(
        {
            END_AT: lit(None).cast(change_log.schema[START_AT].dataType),
            "_stored": lit(False),
        }
    )
    if existing_versions is not None:
        change_log = change_log.unionByName(
            existing_versions.drop(BEFORE_COL).withColumn("_stored", lit(True))
        )
    versions = _build_versions(
        change_log,
        feed.keys,
        value_cols,
        **{BEFORE_COL: F.max(when(col("_stored"), state))},
    )
    has_changed = ~col(BEFORE_COL).eqNullSafe(state)
    return versions.withColumns(
        {revised: has_changed, BEFORE_COL: when(has_changed, col(BEFORE_COL))}
    ).drop(SLICE_COL)


def classify_version_changes(revised: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Classify revised rows from :func:`merge_versions` as added, changed or removed, with old and new ``end_at``."""
    existed_before = col(BEFORE_COL)[DELETED_COL].eqNullSafe(False)
    exists_now = ~col(DELETED_COL)
    return revised.filter(existed_before | exists_now).select(
        *keys,
        START_AT,
        when(~existed_before, "added")
        .when(~exists_now, "removed")
        .otherwise("changed")
        .alias("change_type"),
        when(existed_before, col(BEFORE_COL)[END_AT]).alias("old_end_at"),
        when(exists_now, col(END_AT)).alias("new_end_at"),
    )


def forward_fill_current(change_log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the current row for each key, forward-filling nulls but never across a delete.

    ``change_log`` is a :meth:`ChangeFeed.log` deduplicated to one row per key and sequence value.
    """
    value_cols = [
        name
        for name in change_log.columns
        if name not in (*keys, SEQUENCE_COL, DELETED_COL)
    ]
    summary = change_log.groupBy(*keys).agg(
        F.max(SEQUENCE_COL).alias(SEQUENCE_COL),
        F.max(when(col(DELETED_COL), col(SEQUENCE_COL))).alias("_last_delete"),
        *[
            F.max(when(col(name).isNotNull(), struct(SEQUENCE_COL, name))).alias(name)
            for name in value_cols
        ],
    )
    last_delete = col("_last_delete")
    filled_cols = [
        when(
            last_delete.isNull() | (col(name)[SEQUENCE_COL] > last_delete),
            col(name)[name],
        ).alias(name)
        for name in value_cols
    ]
    return summary.select(
        *keys,
        last_delete.eqNullSafe(col(SEQUENCE_COL)).alias(DELETED_COL),
        *filled_cols,
    )


def compute_net_changes(
    changes: DataFrame, feed: ChangeFeed, known_before: Column
) -> DataFrame:
    """Compute the net effect on the current table of changes not matching ``known_before``, one row per changed key.

    ``change_type`` is insert, update or delete. Value columns are prefixed with ``old_`` and ``new_``.
    """
    value_cols = feed.values(changes)
    change = struct(
        SEQUENCE_COL,
        DELETED_COL,
        when(~col(DELETED_COL), struct(*value_cols)).alias("row"),
    )
    row_images = (
        feed.log(changes, known_before.alias("_known"))
        .groupBy(*feed.keys)
        .agg(
            F.max(when(col("_known"), change))["row"].alias("_old"),
            F.max(change)["row"].alias("_new"),
        )
    )
    old, new = col("_old"), col("_new")
    return row_images.filter(~old.eqNullSafe(new)).select(
        *feed.keys,
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .otherwise("update")
        .alias("change_type"),
        *[old[name].alias(f"old_{name}") for name in value_cols],
        *[new[name].alias(f"new_{name}") for name in value_cols],
    )


def build_column_history(
    changes: DataFrame, feed: ChangeFeed, tracked_col: str
) -> DataFrame:
    """Build an SCD type 2 history in which only a change to ``tracked_col``, or a delete, closes a row.

    ``versions`` counts the changes that a row spans; ``previous_<tracked_col>`` comes from the key's
    preceding row. Versions are first merged within each slice of a key. Only the first and last rows of
    a slice can extend into another slice, so only those are then merged across slices.
    """
    keys = list(feed.keys)
    previous_col = f"previous_{tracked_col}"
    versions = _versions(changes, feed).select(
        *keys, SLICE_COL, tracked_col, START_AT, END_AT, lit(1).alias("versions")
    )

    slice_window = Window.partitionBy(*keys, SLICE_COL).orderBy(START_AT)
    ranges = _merge_adjacent_ranges(
        versions.withColumn(previous_col, lag(tracked_col).over(slice_window)),
        [*keys, SLICE_COL],
        tracked_col,
        previous_col,
    )

    is_first = lag(START_AT).over(slice_window).isNull()
    is_last = lead(START_AT).over(slice_window).isNull()
    ranges = ranges.withColumns(
        {"_first": is_first, "_inside": when(~is_first & ~is_last, col(SLICE_COL))}
    )
    cross_slice_window = Window.partitionBy(*keys, "_inside").orderBy(START_AT)
    ranges = ranges.withColumn(
        previous_col,
        when(col("_first"), lag(tracked_col).over(cross_slice_window)).otherwise(
            col(previous_col)
        ),
    )
    return _merge_adjacent_ranges(
        ranges, [*keys, "_inside"], tracked_col, previous_col
    ).drop("_inside")


def _merge_adjacent_ranges(
    ranges: DataFrame,
    partition_cols: Sequence[str],
    tracked_col: str,
    previous_col: str,
) -> DataFrame:
    """Merge contiguous ranges that have the same value of ``tracked_col``."""
    window = Window.partitionBy(*partition_cols).orderBy(START_AT)
    is_contiguous = lag(END_AT).over(window).eqNullSafe(col(START_AT))
    has_same_value = lag(tracked_col).over(window).eqNullSafe(col(tracked_col))
    return (
        ranges.withColumn("_opens", ~(is_contiguous & has_same_value))
        .withColumn(
            "_run",
            count_if("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*partition_cols, "_run", tracked_col)
        .agg(
            min_by(previous_col, START_AT).alias(previous_col),
            F.min(START_AT).alias(START_AT),
            max_by(END_AT, START_AT).alias(END_AT),
            F.sum("versions").alias("versions"),
        )
        .drop("_run")
    )
