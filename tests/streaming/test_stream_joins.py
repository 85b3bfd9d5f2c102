from datetime import timedelta
from functools import partial
from unittest.mock import Mock, patch

import pytest

from siltflow.operators.intervals import Interval, interval_join
from siltflow.runtime.scratch import get_shared_folder
from siltflow.storage.tables import REJECTED_TABLE, Table
from siltflow.streaming.flows import run_append_flow, get_checkpoint_location
from siltflow.streaming.stateful import RIGHT_SALTS, run_state_store_join_flow
from siltflow.streaming.waiting import (
    PENDING_TABLE,
    StreamPair,
    run_join_flow,
    run_anti_join_flow,
)
from tests.support import (
    FakeUpstreamTable,
    assert_same_rows,
    utc_time,
    delete_last_checkpoint_commit,
    count_shuffle_write_records,
    collect_tuples,
)

WITHIN_A_DAY = Interval("key", "placed", "seen", timedelta(days=1))
JOIN = partial(interval_join, interval=WITHIN_A_DAY)

# After the first batch, the watermark is at hour 100 - 48 = 52.
FIRST_BATCH = [(1, 0), (2, 40), (3, 100), (None, 40), (4, None)], [
    (1, 24),
    (5, 60),
    (6, 60),
    (9, 200),
    (None, 41),
]
SECOND_BATCH = [(5, 52), (6, 53)], [(2, 52), (2, 53), (3, 124), (3, 125), (1, 10)]
EXPECTED_PAIRS = [
    (1, utc_time(0), utc_time(24)),
    (6, utc_time(53), utc_time(60)),
    (2, utc_time(40), utc_time(53)),
    (3, utc_time(100), utc_time(124)),
]


@pytest.fixture
def inboxes(folder):
    return FakeUpstreamTable(
        folder / "left", "key int, placed timestamp"
    ), FakeUpstreamTable(folder / "right", "key int, seen timestamp")


def send_batch(sources, batch):
    """Append (key, hour) rows to the left and right sources and return their streams."""
    streams = [
        source.send(
            *[(key, None if hour is None else utc_time(hour)) for key, hour in rows]
        )
        for source, rows in zip(sources, batch)
    ]
    return StreamPair(*streams, WITHIN_A_DAY, lateness=timedelta(days=2))


def join_in_state_store(sources, batch, table):
    streams = send_batch(sources, batch)
    run_state_store_join_flow(
        streams, table, "flow", JOIN, backlog=[source.read() for source in sources]
    )


def test_pending_rows_match_later_and_late_rows_are_quarantined(inboxes, warehouse):
    table = warehouse.table("pairs")
    run_join_flow(send_batch(inboxes, FIRST_BATCH), table, "flow", JOIN)
    assert {row.key for row in table.side_table(PENDING_TABLE).read().collect()} == {
        2,
        3,
        5,
        6,
        9,
        None,
    }

    delete_last_checkpoint_commit(get_checkpoint_location(table, "flow"))
    run_join_flow(send_batch(inboxes, SECOND_BATCH), table, "flow", JOIN)
    assert_same_rows(table.read(), EXPECTED_PAIRS)
    assert_same_rows(
        table.side_table(REJECTED_TABLE).read(),
        [(5, utc_time(52), None), (2, None, utc_time(52)), (1, None, utc_time(10))],
    )


def test_watermark_is_preserved_when_pending_rows_are_rewritten(inboxes, warehouse):
    table = warehouse.table("pairs")
    run_join_flow(send_batch(inboxes, FIRST_BATCH), table, "flow", JOIN)
    table.side_table(PENDING_TABLE).rewrite(lambda df: df.filter("key != 9"))
    run_join_flow(send_batch(inboxes, SECOND_BATCH), table, "flow", JOIN)
    assert_same_rows(table.read(), EXPECTED_PAIRS)
    assert table.side_table(REJECTED_TABLE).read().count() == 3


def test_crash_between_output_and_pending_writes_creates_no_duplicates(
    inboxes, warehouse, monkeypatch
):
    table = warehouse.table("pairs")
    run_join_flow(send_batch(inboxes, FIRST_BATCH), table, "flow", JOIN)
    streams = send_batch(inboxes, SECOND_BATCH)
    with monkeypatch.context() as patcher, pytest.raises(
        InterruptedError, match="crashed"
    ):
        patcher.setattr(Table, "replace", Mock(side_effect=InterruptedError("crashed")))
        run_join_flow(streams, table, "flow", JOIN)
    run_join_flow(streams, table, "flow", JOIN)
    assert_same_rows(table.read(), EXPECTED_PAIRS)
    assert table.side_table(REJECTED_TABLE).read().count() == 3


def test_join_flow_counts_rows_in_one_job_without_writing_to_shared_folder(
    spark, as_if_large, inboxes, warehouse
):
    table = warehouse.table("pairs")
    initial_entries = get_shared_folder(spark).names()

    def join_spy(left, right):
        assert get_shared_folder(spark).names() == initial_entries
        return JOIN(left, right)

    with patch.object(
        type(spark.range(0)), "count", side_effect=AssertionError("counted again")
    ):
        for batch in (FIRST_BATCH, SECOND_BATCH):
            run_join_flow(send_batch(inboxes, batch), table, "flow", join_spy)
    assert_same_rows(table.read(), EXPECTED_PAIRS)


def test_join_replicates_few_left_rows_without_losing_matches(
    spark, as_if_large, inboxes, warehouse
):
    table = warehouse.table("pairs")
    hours = range(16 * 24)
    shuffle_record_counts = []
    left_rows = [(hour, hour) for hour in hours]
    right_rows = [(hour, hour + delay) for hour in hours for delay in (-1, 0, 24, 25)]

    def join_spy(left, right):
        joined_df = JOIN(left, right)
        shuffle_record_counts.append(
            count_shuffle_write_records(spark, joined_df.collect)
        )
        return joined_df

    run_join_flow(send_batch(inboxes, (left_rows, right_rows)), table, "flow", join_spy)
    assert_same_rows(
        table.read(),
        [
            (hour, utc_time(hour), utc_time(hour + delay))
            for hour in hours
            for delay in (0, 24)
        ],
    )
    assert shuffle_record_counts == [len(right_rows) + len(left_rows) * 9 // 8]


def test_pending_left_rows_join_only_new_right_rows_within_interval(inboxes, warehouse):
    table = warehouse.table("pairs")
    right_times_per_call = []

    def join_spy(left, right):
        right_times_per_call.append(sorted(seen for _, seen in collect_tuples(right)))
        return JOIN(left, right)

    run_join_flow(send_batch(inboxes, ([(1, 10)], [])), table, "flow", JOIN)
    run_join_flow(
        send_batch(inboxes, ([(2, 30)], [(1, 34), (1, 35), (2, 50)])),
        table,
        "flow",
        join_spy,
    )
    assert right_times_per_call == [
        [utc_time(34), utc_time(35), utc_time(50)],
        [utc_time(34)],
    ]
    assert_same_rows(
        table.read(), [(1, utc_time(10), utc_time(34)), (2, utc_time(30), utc_time(50))]
    )


def test_no_rows_are_late_or_evicted_while_one_stream_is_empty(inboxes, warehouse):
    table = warehouse.table("pairs")
    for batch in ([(1, 0), (2, 500)], []), ([(3, 1)], [(1, 1), (3, 2)]):
        run_join_flow(send_batch(inboxes, batch), table, "flow", JOIN)
    assert_same_rows(
        table.read(), [(1, utc_time(0), utc_time(1)), (3, utc_time(1), utc_time(2))]
    )


def test_state_store_join_writes_same_pairs_and_evicts_expired_state(
    spark, inboxes, warehouse
):
    table = warehouse.table("pairs")
    join_in_state_store(inboxes, FIRST_BATCH, table)
    join_in_state_store(inboxes, SECOND_BATCH, table)
    assert_same_rows(table.read(), EXPECTED_PAIRS)
    state_df = (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .load(get_checkpoint_location(table, "flow").path)
    )
    assert {row.key for row in state_df.select("value.key.key").collect()} == {2, 3, 6}


def test_state_store_join_persists_salts_across_runs(as_if_large, inboxes, warehouse):
    table = warehouse.table("pairs")
    join_in_state_store(
        inboxes, ([(1, 0), (None, 0)], [(1, 1)] * 50 + [(None, 1)] * 50), table
    )
    assert table.side_table("right_salts").read().count() == 2
    join_in_state_store(inboxes, ([(1, 1)], [(1, 2)]), table)
    expected = [
        (1, utc_time(placed), utc_time(seen))
        for placed in (0, 1)
        for seen in [1] * 50 + [2]
    ]
    assert_same_rows(table.read(), expected)


def test_new_hot_key_in_second_run_is_distributed_across_state_partitions(
    spark, inboxes, warehouse
):
    table = warehouse.table("pairs")
    join_in_state_store(inboxes, ([(1, 0), (2, 0)], [(2, 1)]), table)
    join_in_state_store(
        inboxes, ([], [(1, second / 3600) for second in range(2000)]), table
    )
    assert table.read().count() == 2001
    state_df = (
        spark.read.format("statestore")
        .option("joinSide", "right")
        .load(get_checkpoint_location(table, "flow").path)
    )
    assert (
        state_df.filter("value.seen IS NOT NULL")
        .groupBy("partition_id")
        .count()
        .filter("count > 100")
        .count()
        > 1
    )


def test_backlog_behind_watermark_enters_state_with_low_replication(
    spark, inboxes, warehouse
):
    table = warehouse.table("pairs")
    hours = range(1920)
    right_rows = [(hour, hour + delay) for hour in hours for delay in (-1, 0, 24, 25)]
    join_in_state_store(inboxes, ([(hour, hour) for hour in hours], right_rows), table)
    state_df = (
        spark.read.format("statestore")
        .options(joinSide="left", batchId=0)
        .load(get_checkpoint_location(table, "flow").path)
    )
    assert len(hours) <= state_df.count() < 1.4 * len(hours)

    # The watermark is at hour 1871. Rows on either side of it still match.
    join_in_state_store(
        inboxes, ([(1860, 1884)], [(hour, hour + 23.5) for hour in hours]), table
    )
    expected = [
        (hour, utc_time(hour), utc_time(hour + delay))
        for hour in hours
        for delay in (0, 24)
    ]
    expected += [
        (hour, utc_time(hour), utc_time(hour + 23.5))
        for hour in hours
        if hour + 23.5 > 1871
    ]
    assert_same_rows(
        table.read(),
        [
            *expected,
            (1860, utc_time(1884), utc_time(1884)),
            (1860, utc_time(1884), utc_time(1885)),
        ],
    )


def test_state_without_layout_metadata_keeps_short_time_bins_and_all_salts(
    spark, inboxes, warehouse
):
    table = warehouse.table("pairs")
    table.side_table(RIGHT_SALTS).create(
        spark.range(0).selectExpr("int(id) AS key").schema
    )
    for batch in (FIRST_BATCH, SECOND_BATCH):
        join_in_state_store(inboxes, batch, table)
    assert_same_rows(table.read(), EXPECTED_PAIRS)
    state_df = (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .load(get_checkpoint_location(table, "flow").path)
    )
    assert_same_rows(
        state_df.groupBy("value.key.key").count(), [(2, 8), (3, 8), (6, 8)]
    )


def test_both_joins_support_timestamps_at_or_before_epoch_and_streaming_reads(
    inboxes, warehouse
):
    epoch_hour = -483_720
    streams = send_batch(
        inboxes,
        (
            [(1, epoch_hour), (2, epoch_hour - 500)],
            [(1, epoch_hour), (1, epoch_hour + 1), (2, epoch_hour - 499)],
        ),
    )
    run_join_flow(streams, warehouse.table("by_batch"), "flow", JOIN)
    run_state_store_join_flow(
        streams,
        warehouse.table("by_state"),
        "flow",
        JOIN,
        [source.read() for source in inboxes],
    )
    expected = [
        (1, utc_time(epoch_hour), utc_time(epoch_hour)),
        (1, utc_time(epoch_hour), utc_time(epoch_hour + 1)),
        (2, utc_time(epoch_hour - 500), utc_time(epoch_hour - 499)),
    ]
    for name in ("by_batch", "by_state"):
        run_append_flow(
            warehouse.read_stream(name), warehouse.table(f"copy_{name}"), "flow"
        )
        assert_same_rows(warehouse.read(f"copy_{name}"), expected)


def test_anti_join_emits_row_once_and_only_after_watermark_passes_interval(
    inboxes, warehouse
):
    table = warehouse.table("unmatched")
    run_anti_join_flow(
        send_batch(inboxes, ([(1, 27), (2, 28), (3, 40), (4, 100)], [(9, 100)])),
        table,
        "flow",
    )
    assert_same_rows(table.read(), [(1, utc_time(27))])
    run_anti_join_flow(
        send_batch(inboxes, ([(5, 150)], [(3, 64), (9, 150)])), table, "flow"
    )
    assert_same_rows(table.read(), [(1, utc_time(27)), (2, utc_time(28))])
