"""Test that task count scales with input size, keeping tasks small enough to avoid sort spills."""

from datetime import timedelta
from functools import partial

import pytest

from siltflow.operators.intervals import Interval, interval_join
from siltflow.operators.latest import latest_per_key
from siltflow.operators.sizes import SORT_BYTES_SETTING
from siltflow.plans.datasets import MaterializedView
from siltflow.streaming.changes import run_cdc_flow, merge_history
from siltflow.streaming.waiting import StreamPair, run_join_flow
from tests import change_feeds
from tests.support import (
    FakeUpstreamTable,
    assert_same_rows,
    utc_time,
    session_settings,
)

PARTITIONS = 2
KEYS = range(1000)


@pytest.fixture(autouse=True)
def little_room_to_sort(spark):
    settings = {
        SORT_BYTES_SETTING: "1024",
        "spark.sql.shuffle.partitions": str(PARTITIONS),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with session_settings(spark, settings):
        yield


def test_join_task_count_scales_with_backlog_size(folder, warehouse):
    left_stream = FakeUpstreamTable(folder / "left", "key int, placed timestamp").send(
        *[(key, utc_time(key)) for key in KEYS], (None, utc_time())
    )
    right_stream = FakeUpstreamTable(folder / "right", "key int, seen timestamp").send(
        *[(key, utc_time(key + 1)) for key in (*KEYS, 7)]
    )
    interval = Interval("key", "placed", "seen", timedelta(days=1))
    table = warehouse.table("pairs")
    streams = StreamPair(
        left_stream, right_stream, interval, lateness=timedelta(days=2)
    )
    run_join_flow(streams, table, "flow", partial(interval_join, interval=interval))
    assert_same_rows(
        table.read(), [(key, utc_time(key), utc_time(key + 1)) for key in (*KEYS, 7)]
    )
    assert len(table.read().inputFiles()) > 2 * PARTITIONS


def test_materialized_view_task_count_scales_with_input_size(spark, warehouse):
    get_latest_records = partial(latest_per_key, keys=["key"], order_by=["id"])
    view = MaterializedView(name="latest", tables=("events",), query=get_latest_records)
    original_settings = spark.conf.getAll
    task_counts = []
    for row_count in (2000, 8000):
        warehouse.table("events").replace(
            spark.range(0, row_count, 1, 1).selectExpr("hash(id DIV 2) AS key", "id")
        )
        view.update(warehouse)
        assert_same_rows(
            warehouse.read("latest").select("id"), spark.range(1, row_count, 2)
        )
        task_counts.append(len(warehouse.read("latest").inputFiles()))
    assert task_counts[1] >= 3 * task_counts[0]
    assert spark.conf.getAll == original_settings


def test_large_cdc_batches_are_read_and_shuffled_in_small_partitions(
    spark, folder, warehouse
):
    source = FakeUpstreamTable(folder / "inbox", change_feeds.SCHEMA)
    table = warehouse.table("history")
    changes = change_feeds.generate_random_changes(seed=2)
    partition_counts = []

    def record_partitions_and_merge(table, batch_df, feed, step):
        partition_counts.extend(
            df.rdd.getNumPartitions() for df in (batch_df, batch_df.distinct())
        )
        return merge_history(table, batch_df, feed, step)

    with session_settings(spark, {SORT_BYTES_SETTING: "256"}):
        for start in (0, 200):
            run_cdc_flow(
                source.send(*changes[start : start + 200]),
                table,
                "flow",
                change_feeds.FEED,
                record_partitions_and_merge,
            )
    assert_same_rows(table.read(), change_feeds.history(changes[:400]))
    assert min(partition_counts) > PARTITIONS
