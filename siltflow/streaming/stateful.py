"""Interval join of two streams using Spark's native watermarked stream-stream join."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, when

from siltflow.functions.times import format_duration, to_micros, shift_timestamp
from siltflow.operators.intervals import get_interval_hot_keys, with_period_multiplier
from siltflow.operators.skew import HotKeys, add_salt
from siltflow.runtime.files import Journal
from siltflow.storage.tables import Table
from siltflow.streaming.flows import FlowResult, run_append_flow
from siltflow.streaming.waiting import Join, StreamPair

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Spark's default provider keeps all state on the JVM heap, which cannot hold days of buffered rows.
ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    # Stop RocksDB from preallocating megabytes of disk for every store, however small.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    # State rows are mostly padding and are stored both on executor disk and in the checkpoint, so compress both.
    f"{_STATE_STORE_PREFIX}.rocksdb.compression": "zstd",
    f"{_STATE_STORE_PREFIX}.compression.codec": "zstd",
    # Every store retains its off-heap write buffer, even between tasks.
    f"{_STATE_STORE_PREFIX}.rocksdb.writeBufferSizeMB": "16",
}

LEFT_SALTS = "left_salts"
RIGHT_SALTS = "right_salts"

# Spark's watermark starts at the Unix epoch, so earlier rows count as late. This offset shifts all timestamps past it.
_FUTURE_OFFSET = timedelta(days=1_000_000)

# Every replica of a row goes through the state store, so use periods long enough that few rows span two.
_PERIOD_MULTIPLIER = 8

# Flags rows too old to be part of a match involving a right row from a later run.
_SETTLED = "_settled"


class _StateLayout(NamedTuple):
    """Parameters that, along with the salts, determine the state keys. The defaults apply if no layout was saved.

    Attributes:
        stretch: the period length, as a multiple of the join interval.
        settled_until: the watermark after the initial backlog, in microseconds.
    """

    stretch: int = 1
    settled_until: int | None = None


def run_state_store_join_flow(
    streams: StreamPair,
    table: Table,
    flow_name: str,
    join: Join,
    backlog: tuple[DataFrame, DataFrame],
    min_salts: tuple[int, int] = (1, 4),
    sift: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> FlowResult:
    """Apply ``join`` to the two watermarked streams, filter with ``sift``, and append each result exactly once.

    Suited to small, frequent runs, because it only touches buffered rows for incoming keys. However, it
    silently drops late rows and loads the entire backlog into the state store.

    State cannot be repartitioned, so each key's salt count is fixed on the first run. Keys that are hot in the
    initial data (``backlog``) get as many salts as they need. Other keys may become hot later, so each gets
    ``min_salts`` for its left and right rows, at the cost of replicating the other side's rows once per salt.
    No key can grow behind the backlog's watermark, so right rows there get no extra salts and left rows are not
    replicated for them.

    ``join`` receives the join key as a struct and both timestamps shifted forward by whole days. It may only
    compare these columns, subtract them and pass them through under the same names.
    """
    left, right, interval, lateness = streams
    period_multiplier, backlog_watermark = _get_or_create_layout(
        table, streams, backlog
    )
    left_hot_keys, right_hot_keys = get_interval_hot_keys(
        *backlog, interval, period_multiplier
    )
    left_salts = _get_or_create_salts(table.side_table(LEFT_SALTS), left_hot_keys)
    right_salts = _get_or_create_salts(table.side_table(RIGHT_SALTS), right_hot_keys)

    def with_settled_flag(
        df: DataFrame, time_col: str, lookahead: timedelta
    ) -> DataFrame:
        return df.withColumn(
            _SETTLED,
            unix_micros(time_col)
            <= lit(backlog_watermark).cast("bigint") - to_micros(lookahead),
        )

    left = with_settled_flag(left, interval.left_time, interval.within)
    right = with_settled_flag(right, interval.right_time, timedelta(0))
    min_right_salts = when(col(_SETTLED), 1).otherwise(min_salts[1])
    left, right = add_salt(
        left, right, left_salts, "_left_salt", min_salts[0], interval.left_time
    )
    right, left = add_salt(
        right, left, right_salts, "_right_salt", min_right_salts, interval.right_time
    )
    join_key = col(interval.key)
    salt_cols = ["_left_salt", "_right_salt"]

    def prepare_join_input(df: DataFrame, time_col: str) -> DataFrame:
        encoded_cols = {
            interval.key: when(join_key.isNotNull(), struct(join_key, *salt_cols)),
            time_col: shift_timestamp(col(time_col), _FUTURE_OFFSET),
        }
        return (
            df.withColumns(encoded_cols)
            .drop(*salt_cols, _SETTLED)
            .withWatermark(time_col, format_duration(lateness))
        )

    left = with_period_multiplier(
        prepare_join_input(left, interval.left_time), interval, period_multiplier
    )
    joined_df = join(left, prepare_join_input(right, interval.right_time))
    restored_cols = {
        time_col: shift_timestamp(col(time_col), -_FUTURE_OFFSET)
        for time_col in (interval.left_time, interval.right_time)
    }
    restored_cols[interval.key] = join_key[interval.key]
    joined_df = joined_df.withColumns(
        {
            name: expr
            for name, expr in restored_cols.items()
            if name in joined_df.columns
        }
    )
    return run_append_flow(
        sift(joined_df), table, flow_name, settings=_get_join_settings(table.spark)
    )


def _get_join_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings for a stream-stream join.

    State format 3 uses one store instead of four but requires RocksDB, so it is not enabled if the session
    has configured a different provider.
    """
    provider_key = f"{_STATE_STORE_PREFIX}.providerClass"
    if spark.conf.get(provider_key, None) not in (
        None,
        ROCKSDB_STATE_SETTINGS[provider_key],
    ):
        return ROCKSDB_STATE_SETTINGS
    return ROCKSDB_STATE_SETTINGS | {"spark.sql.streaming.join.stateFormatVersion": "3"}


def _get_or_create_layout(
    table: Table, streams: StreamPair, backlog: tuple[DataFrame, DataFrame]
) -> _StateLayout:
    """Return the state layout, creating it on the first run. The layout is saved before the salts."""
    journal = Journal(table.folder / "state_layout")
    interval = streams.interval
    if not journal.edition() and not table.side_table(RIGHT_SALTS).exists():
        left_max_df, right_max_df = (
            df.filter(col(interval.key).isNotNull()).agg(unix_micros(F.max(time_col)))
            for df, time_col in zip(backlog, (interval.left_time, interval.right_time))
        )
        max_times = [
            max_time for (max_time,) in left_max_df.union(right_max_df).collect()
        ]
        watermark = (
            None if None in max_times else min(max_times) - to_micros(streams.lateness)
        )
        journal.write(_StateLayout(_PERIOD_MULTIPLIER, watermark)._asdict())
    return _StateLayout(**journal.read())


def _get_or_create_salts(salts_table: Table, hot_keys: HotKeys) -> DataFrame | None:
    """Return the salts, saving them on the first run, or None if that run found no hot keys."""
    if not salts_table.exists():
        if hot_keys.salts is None:
            salts_table.create(hot_keys.key_schema)
        else:
            salts_table.replace(hot_keys.salts)
    return None if salts_table.is_empty() else salts_table.stored()
