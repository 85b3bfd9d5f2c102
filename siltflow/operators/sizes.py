"""Size checks that decide when to broadcast, collect or repartition data, and how many tasks sort it."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from siltflow.runtime.session import default_settings, enough_partitions

# Maximum size of a small table. Defaults to Spark's auto-broadcast threshold.
SMALL_TABLE_SETTING = "spark.siltflow.smallTableBytes"
# Even with auto-broadcast disabled, a lookup table of this size is not worth a shuffle.
_TINY_TABLE_BYTES = 64 * 1024

# Target on-disk bytes per sort task. Rows take over ten times as much space in a sort as in a file.
SORT_BYTES_SETTING = "spark.siltflow.sortBytes"
SORT_BYTES = 8 * 1024 * 1024
# Size estimates can be far too high, so a higher shuffle partition count must be configured on the session.
_MAX_SORT_TASKS = 10_000
# Spark's estimate for a source of unknown size.
_UNKNOWN_BYTES = 2**63 - 1

_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def cache_row_count(df: DataFrame, count: int | None) -> DataFrame:
    """Cache the row count for :func:`get_row_count`, if known from a table pointer or earlier job, and return ``df``."""
    if count is not None:
        _row_counts[df] = count
    return df


def get_row_count(df: DataFrame) -> int:
    """Return the row count. Runs a Spark job unless the count is cached for this DataFrame instance."""
    return _row_counts[df] if df in _row_counts else df.count()


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. Runs no job and ignores filter selectivity."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame, share: float = 1.0) -> bool:
    """Check whether ``df`` is estimated at no more than ``share`` times the small-table threshold. False for streams."""
    spark = df.sparkSession
    default_threshold = max(
        spark._jconf.autoBroadcastJoinThreshold(), _TINY_TABLE_BYTES
    )
    threshold = int(spark.conf.get(SMALL_TABLE_SETTING, str(default_threshold)))
    return not df.isStreaming and estimate_bytes(df) <= share * threshold


def _estimate_source_bytes(df: DataFrame) -> int:
    """Sum the known sizes of the sources of ``df``. :func:`estimate_bytes` would multiply the sides of a join."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    ]
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def _get_sort_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(SORT_BYTES_SETTING, str(SORT_BYTES)))


def get_small_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap input splits at the target sort size but keep the default number of small files per split."""
    bytes_per_task = _get_sort_bytes(spark)
    return {
        "spark.sql.files.maxPartitionBytes": str(bytes_per_task),
        "spark.sql.files.openCostInBytes": str(bytes_per_task // 32),
    }


@contextmanager
def small_sorts(df: DataFrame, spark: SparkSession | None = None) -> Iterator[None]:
    """Scale the task count of jobs in this context with the source size of ``df``, so that sorts stay in memory.

    By default, Spark makes the tasks larger instead, until they spill all their sort data to disk. ``spark`` is
    the session that runs the jobs and defaults to the session of ``df``.
    """
    spark = spark or df.sparkSession
    bytes_per_task = _get_sort_bytes(spark)
    num_tasks = min(
        math.ceil(_estimate_source_bytes(df) / bytes_per_task), _MAX_SORT_TASKS
    )
    if num_tasks <= 1:
        yield
        return
    # Rows take about twice as much space in a shuffle as in a file.
    settings = {
        **get_small_split_settings(spark),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(2 * bytes_per_task),
    }
    with default_settings(spark, settings), enough_partitions(spark, num_tasks):
        yield


def materialize_if_small(df: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Collect a small summary of a large table into a local DataFrame, so that the optimizer knows it is small.

    Returns ``df`` unchanged if it has more than ``max_rows`` rows.
    """
    head = df.limit(max_rows + 1).toArrow()
    return (
        df
        if head.num_rows > max_rows
        else df.sparkSession.createDataFrame(head, df.schema)
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the input is too small for its scan to use every core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if is_small(df, share=num_cores) else df


def rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance a heavily filtered large table to avoid writing one small file per task."""
    return df if is_small(df) else df.hint("rebalance")


@contextmanager
def reused(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse by the jobs in this context, unless it is small. Lost partitions are recomputed."""
    if is_small(df, share=0.1):
        yield df
        return
    # An already planned DataFrame does not check the cache again, so persist a new one.
    cached_df = df.select("*").persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    return (
        spark.range(0)
        .limit(0)
        .select(
            *[lit(None).cast(c.dataType).alias(c.name) for c in schema.toNullable()]
        )
    )
