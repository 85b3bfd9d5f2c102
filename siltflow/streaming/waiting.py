"""Flows that interval-join two streams using a batch join per run.

Each side's watermark is its maximum event time so far minus the allowed lateness. The flow uses the earlier of
the two. Rows arriving at or behind it are late: they are excluded from the join and written to the side table
``REJECTED_TABLE``. Rows that could still match a future row are buffered in the side table ``PENDING_TABLE``.
Both tables contain the columns of both streams, with the other stream's columns set to null in each row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from siltflow.functions.times import to_micros, shift_timestamp
from siltflow.operators.intervals import (
    Interval,
    find_unmatched_left,
    with_period_multiplier,
)
from siltflow.operators.sizes import (
    get_row_count,
    rebalance_for_write,
    reused,
    small_sorts,
    cache_row_count,
)
from siltflow.runtime.session import run_concurrently
from siltflow.storage.tables import REJECTED_TABLE, FlowStep, Table
from siltflow.streaming.flows import FlowResult, run_merge_flow

PENDING_TABLE = "waiting"

# True for rows that arrived in this run, false for rows read from the pending table.
_IS_NEW_COL = "_new"

# A left row is shuffled once per period it overlaps, so use periods long enough that few rows span two.
_PERIOD_MULTIPLIER = 8

Join = Callable[[DataFrame, DataFrame], DataFrame]


class StreamPair(NamedTuple):
    """Two streams, their interval join condition, and the allowed lateness for both."""

    left: DataFrame
    right: DataFrame
    interval: Interval
    lateness: timedelta


class _JoinCandidates(NamedTuple):
    """The join inputs for one run, excluding late rows.

    Attributes:
        new_left, waiting_left: left rows that arrived in this run, and those pending from earlier runs.
        right: all right rows, new or pending.
        right_in_reach: new right rows early enough to match a pending left row.
        released_left: left rows whose join window ends before the updated watermark.
    """

    new_left: DataFrame
    waiting_left: DataFrame
    right: DataFrame
    right_in_reach: DataFrame
    released_left: DataFrame


def run_join_flow(
    streams: StreamPair, table: Table, flow_name: str, join: Join
) -> FlowResult:
    """Apply the inner ``join`` to the two streams and append each matched pair exactly once.

    Suited to large runs: hot keys are salted as they appear, and only the last days of a backlog are buffered.
    """

    def join_batch(left: DataFrame, right: DataFrame) -> DataFrame:
        annotated_left = with_period_multiplier(
            left, streams.interval, _PERIOD_MULTIPLIER
        )
        return join(cache_row_count(annotated_left, get_row_count(left)), right)

    def find_new_matches(candidates: _JoinCandidates) -> DataFrame:
        joined_df = join_batch(candidates.new_left, candidates.right)
        if get_row_count(candidates.waiting_left) and get_row_count(
            candidates.right_in_reach
        ):
            return joined_df.unionByName(
                join_batch(candidates.waiting_left, candidates.right_in_reach)
            )
        return joined_df

    return _BufferedJoinFlow(streams, table, find_new_matches).run(flow_name)


def run_anti_join_flow(streams: StreamPair, table: Table, flow_name: str) -> FlowResult:
    """Append each unmatched left row once the watermark has passed the end of its join window.

    Spark has no stream-stream anti join, and an outer join would produce every match only to discard it.
    """
    interval = streams.interval

    def find_expired_unmatched(candidates: _JoinCandidates) -> DataFrame:
        return find_unmatched_left(candidates.released_left, candidates.right, interval)

    projected_streams = streams._replace(
        right=streams.right.select(interval.key, interval.right_time)
    )
    return _BufferedJoinFlow(projected_streams, table, find_expired_unmatched).run(
        flow_name
    )


class _BufferedJoinFlow:
    """Applies ``transform`` to each run's join candidates, appends the result, and maintains both side tables."""

    def __init__(
        self,
        streams: StreamPair,
        table: Table,
        transform: Callable[[_JoinCandidates], DataFrame],
    ):
        self._streams = streams
        self._table = table
        self._decide = transform
        self._waiting = table.side_table(PENDING_TABLE)
        self._left_time = col(streams.interval.left_time)
        self._right_time = col(streams.interval.right_time)
        self._time = coalesce(self._left_time, self._right_time)

    def run(self, flow_name: str) -> FlowResult:
        combined_df = self._streams.left.unionByName(
            self._streams.right, allowMissingColumns=True
        )
        return run_merge_flow(combined_df, self._table, flow_name, self._take_in)

    def _take_in(self, batch_df: DataFrame, step: FlowStep | None) -> int:
        if self._waiting.has_applied(step):
            return 0
        # Cache the micro-batch to avoid recomputing it in full. Each use then reads only the side and columns it needs.
        with small_sorts(batch_df), reused(
            batch_df.filter(self._time.isNotNull())
        ) as cached_df:
            df = cached_df.withColumn(_IS_NEW_COL, lit(True))
            if not self._waiting.is_empty():
                df = df.unionByName(
                    self._waiting.read().withColumn(_IS_NEW_COL, lit(False))
                )
            return self._settle(df, step)

    def _watermark(self, max_times: Sequence[int | None]) -> Column:
        """Return the watermark for the maximum left and right event times; null until both sides have had a row."""
        return _timestamp_from_micros(
            None
            if None in max_times
            else min(max_times) - to_micros(self._streams.lateness)
        )

    def _settle(self, df: DataFrame, step: FlowStep | None) -> int:
        left, right, interval, _ = self._streams
        prev_max_times = self._waiting.last_note("latest", [None, None])
        is_new = col(_IS_NEW_COL)
        is_late = is_new & (self._time <= self._watermark(prev_max_times)).eqNullSafe(
            True
        )
        is_left = ~is_late & self._left_time.isNotNull()
        is_right = ~is_late & self._right_time.isNotNull()
        may_match_pending = self._right_time <= shift_timestamp(
            _timestamp_from_micros(prev_max_times[0]), interval.within
        )
        groups = {
            "late": (is_late, df.drop(_IS_NEW_COL).columns),
            "new_left": (is_left & is_new, left.columns),
            "waiting_left": (is_left & ~is_new, left.columns),
            "right": (is_right, right.columns),
            "right_in_reach": (is_right & is_new & may_match_pending, right.columns),
        }
        group_dfs, max_times = self._split(df, groups, prev_max_times)

        watermark = self._watermark(max_times)
        late_df = group_dfs.pop("late")
        left_cutoff = shift_timestamp(watermark, -interval.within)
        expired_df = df.filter(is_left & (self._left_time < left_cutoff)).select(
            left.columns
        )
        rows_written, _ = run_concurrently(
            df.sparkSession,
            lambda: self._table.append(
                self._decide(_JoinCandidates(**group_dfs, released_left=expired_df)),
                step,
            ),
            lambda: self._table.side_table(REJECTED_TABLE).append(
                rebalance_for_write(late_df), step
            ),
        )
        # Write the pending table last, so that a replay after a crash starts from the same pending rows.
        may_still_match = (
            watermark.isNull()
            | (self._left_time >= left_cutoff)
            | (self._right_time >= watermark)
        )
        pending_df = rebalance_for_write(
            df.filter(~is_late & may_still_match).drop(_IS_NEW_COL)
        )
        self._waiting.replace(pending_df, step, notes=lambda: {"latest": max_times})
        return rows_written

    def _split(
        self,
        df: DataFrame,
        groups: Mapping[str, tuple[Column, list[str]]],
        prev_max_times: Sequence[int | None],
    ) -> tuple[dict[str, DataFrame], list[int | None]]:
        """Return a DataFrame per group and the updated maximum event times.

        A single Spark job computes the event times and the row counts of all groups.
        """
        side_times = zip(prev_max_times, (self._left_time, self._right_time))
        max_times_expr = array(
            *(
                unix_micros(greatest(_timestamp_from_micros(prev_max), F.max(time_col)))
                for prev_max, time_col in side_times
            )
        )
        ((max_times, *counts),) = df.agg(
            max_times_expr, *(count_if(condition) for condition, _ in groups.values())
        ).collect()
        group_dfs = {
            name: cache_row_count(
                df.filter(condition if count else lit(False)).select(columns), count
            )
            for (name, (condition, columns)), count in zip(groups.items(), counts)
        }
        return group_dfs, max_times


def _timestamp_from_micros(microseconds: int | None) -> Column:
    return timestamp_micros(lit(microseconds).cast("bigint"))
