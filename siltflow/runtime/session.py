"""Helpers for creating Spark sessions, applying temporary settings and running jobs concurrently."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the call site costs several JVM round trips per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

WRITE_SETTINGS = {
    # Spark's default timestamp encoding (INT96) has no statistics, which prevents data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let each task write to multiple partition folders concurrently instead of sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
}

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

_settings_lock = threading.Lock()
_settings_in_use: Counter[tuple[SparkSession, str]] = Counter()
# Per session: the original initialPartitionNum value and the partition counts requested by active contexts.
_partitions_in_use: dict[SparkSession, tuple[str | None, list[int]]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one configured by ``spark-submit``."""
    builder = SparkSession.builder.appName("siltflow").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for settings that are unset in the session.

    Explicit session settings always take precedence. Contexts may overlap across threads: each setting
    is reference-counted and unset when the last context using it exits.
    """
    with _settings_lock:
        managed_keys = [
            key
            for key in settings
            if (spark, key) in _settings_in_use or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _settings_in_use[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _settings_in_use[spark, key] -= 1
                if not _settings_in_use[spark, key]:
                    del _settings_in_use[spark, key]
                    spark.conf.unset(key)


@contextmanager
def enough_partitions(spark: SparkSession, min_partitions: int) -> Iterator[None]:
    """Temporarily start shuffles with at least ``min_partitions`` partitions. AQE then coalesces the small ones.

    When contexts overlap, the largest count applies. Has no effect if partition coalescing is disabled.
    """

    def update_setting() -> None:
        if requested:
            spark.conf.set(
                _INITIAL_PARTITIONS_SETTING,
                max(int(original or get_shuffle_partitions(spark)), *requested),
            )
            return
        del _partitions_in_use[spark]
        if original is None:
            spark.conf.unset(_INITIAL_PARTITIONS_SETTING)
        else:
            spark.conf.set(_INITIAL_PARTITIONS_SETTING, original)

    with _settings_lock:
        original, requested = _partitions_in_use.setdefault(
            spark, (spark.conf.get(_INITIAL_PARTITIONS_SETTING, None), [])
        )
        requested.append(min_partitions)
        update_setting()
    try:
        yield
    finally:
        with _settings_lock:
            requested.remove(min_partitions)
            update_setting()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
