"""Interval joins: match rows that share a key and occur within a given duration of each other.

Timestamps are bucketed into periods as long as the interval, so a row's matches fall in its own period
or the next. Adding the period to the join key distributes a hot key across many tasks and avoids
comparing rows that are far apart in time.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, sequence

from siltflow.functions.times import period_number, shift_timestamp
from siltflow.operators.joins import join_lookup, join_many_to_many
from siltflow.operators.skew import HotKeys

_PERIOD_COL = "_period"
# Column metadata on the left join key: the period length as a multiple of the interval length.
_PERIOD_MULTIPLIER_KEY = "limits_per_period"


@dataclass(frozen=True)
class Interval:
    """Join condition: equal ``key``, with the right time from 0 to ``within`` after the left time, inclusive.

    Null keys and null timestamps never match. Apart from the key, the two sides' column names must differ.
    """

    key: str
    left_time: str
    right_time: str
    within: timedelta


def interval_join(left: DataFrame, right: DataFrame, interval: Interval) -> DataFrame:
    """Return all matching pairs from two batch DataFrames, or two streams watermarked on their time columns.

    For batch inputs, keys that are hot even within a single period are salted.
    """
    left_time = col(interval.left_time)
    right_time = col(interval.right_time)
    multiplier = (
        left.select(interval.key).schema[0].metadata.get(_PERIOD_MULTIPLIER_KEY, 1)
    )
    period_length = multiplier * interval.within
    left_period = period_number(left_time, period_length)
    right_period = period_number(right_time, period_length)
    candidate_periods = array(left_period, left_period + 1)
    if multiplier > 1:
        candidate_periods = sequence(
            left_period,
            period_number(shift_timestamp(left_time, interval.within), period_length),
        )
    left_hot, right_hot = get_interval_hot_keys(left, right, interval, multiplier)
    joined_df = join_many_to_many(
        _prevent_null_check_pushdown(left, interval.left_time).withColumn(
            _PERIOD_COL, explode(candidate_periods)
        ),
        _prevent_null_check_pushdown(right, interval.right_time).withColumn(
            _PERIOD_COL, right_period
        ),
        [interval.key, _PERIOD_COL],
        where=right_time.between(
            left_time, shift_timestamp(left_time, interval.within)
        ),
        left_hot=left_hot,
        right_hot=right_hot,
    )
    return joined_df.drop(_PERIOD_COL)


def with_period_multiplier(
    left: DataFrame, interval: Interval, multiplier: int
) -> DataFrame:
    """Tag the left side so that :func:`interval_join` uses periods of ``multiplier`` times the interval length.

    The join result is unchanged. Only one in ``multiplier`` left rows is replicated to the next period, but more
    rows are compared per key.
    """
    return left.withMetadata(interval.key, {_PERIOD_MULTIPLIER_KEY: multiplier})


def get_interval_hot_keys(
    left: DataFrame, right: DataFrame, interval: Interval, multiplier: int = 1
) -> tuple[HotKeys, HotKeys]:
    """Return each side's keys that are hot within a single period of ``multiplier`` times the interval length."""
    return (
        HotKeys(
            left,
            [interval.key],
            spread_by=period_number(interval.left_time, multiplier * interval.within),
        ),
        HotKeys(
            right,
            [interval.key],
            spread_by=period_number(interval.right_time, multiplier * interval.within),
        ),
    )


def _prevent_null_check_pushdown(df: DataFrame, time_col: str) -> DataFrame:
    """Prevent pushdown of the join's null checks, each of which would parse the timestamp again."""
    return df if df.isStreaming else df.withColumn(time_col, explode(array(time_col)))


def find_unmatched_left(
    left: DataFrame, right: DataFrame, interval: Interval
) -> DataFrame:
    """Return the left rows with no matching right row, without computing the matching pairs."""
    return _interval_anti_join(
        left, col(interval.left_time), right, interval.right_time, interval
    )


def find_unmatched_right(
    left: DataFrame, right: DataFrame, interval: Interval, hot: HotKeys | None = None
) -> DataFrame:
    """Return the right rows with no matching left row, without computing the matching pairs."""
    window_start = shift_timestamp(col(interval.right_time), -interval.within)
    return _interval_anti_join(
        right, window_start, left, interval.left_time, interval, hot
    )


def _interval_anti_join(
    df: DataFrame,
    window_start: Column,
    other_df: DataFrame,
    other_time_col: str,
    interval: Interval,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the rows for which ``other_df`` has no timestamp in the window beginning at ``window_start``.

    The window covers the end of one period and the start of the next, so it is enough to check the
    minimum and maximum timestamp of ``other_df`` per key and period.
    """
    period = col(_PERIOD_COL)
    period_bounds_df = (
        other_df.groupBy(
            interval.key,
            period_number(other_time_col, interval.within).alias(_PERIOD_COL),
        )
        .agg(
            F.min(other_time_col).alias("_first"), F.max(other_time_col).alias("_last")
        )
        .withColumn(_PERIOD_COL, explode(array(period - 1, period)))
    )
    overlaps = (col("_last") >= window_start) & (
        col("_first") <= shift_timestamp(window_start, interval.within)
    )
    hot = hot or HotKeys(df, [interval.key])
    bucketed_df = df.withColumn(
        _PERIOD_COL, period_number(window_start, interval.within)
    )
    return join_lookup(
        bucketed_df,
        period_bounds_df,
        [interval.key, _PERIOD_COL],
        "left_anti",
        where=overlaps,
        hot=hot,
    ).drop(_PERIOD_COL)
