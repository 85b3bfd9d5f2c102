import pytest
from pyspark.sql.functions import col

from siltflow.operators.changes import (
    ChangeFeed,
    build_column_history,
    compute_net_changes,
    scd1,
    scd2,
)
from tests import change_feeds
from tests.change_feeds import FEED, SCHEMA
from tests.support import assert_same_rows, utc_time, create_df, collect_tuples

CHANGES = change_feeds.generate_random_changes(seed=1)


@pytest.fixture
def changes(spark, as_if_large):
    return create_df(spark, SCHEMA, CHANGES)


def test_scd1_matches_sequential_replay(changes):
    assert_same_rows(scd1(changes, FEED), change_feeds.current(CHANGES))


def test_scd2_matches_sequential_replay(changes):
    assert_same_rows(scd2(changes, FEED), change_feeds.history(CHANGES))


def test_column_history_is_continuous_across_hot_key_slices(changes):
    assert_same_rows(
        build_column_history(changes, FEED, "colour"),
        change_feeds.expected_colour_history(CHANGES),
    )


def test_applying_net_changes_to_old_snapshot_yields_current_snapshot(changes):
    snapshot = {
        key: values
        for key, *values in change_feeds.current(
            [change for change in CHANGES if change[4] == 1]
        )
    }
    for key, change_type, *row_images in collect_tuples(
        compute_net_changes(changes, FEED, known_before=col("size") == 1)
    ):
        assert snapshot.pop(key, None) == (
            None if change_type == "insert" else row_images[:2]
        )
        if change_type != "delete":
            snapshot[key] = row_images[2:]
    assert snapshot == {key: values for key, *values in change_feeds.current(CHANGES)}


def test_scd2_supports_composite_keys_and_timestamp_sequence_column(spark):
    rows = [
        (1, "a", utc_time(2), "new"),
        (1, "a", utc_time(1), "old"),
        (1, "b", utc_time(0), "other"),
        (1, None, utc_time(3), "keyless"),
    ]
    changes = create_df(
        spark, "id int, part string, time timestamp, value string", rows
    )
    assert_same_rows(
        scd2(changes, ChangeFeed(("id", "part"), "time", except_columns=("time",))),
        [
            (1, "a", "old", utc_time(1), utc_time(2)),
            (1, "a", "new", utc_time(2), None),
            (1, "b", "other", utc_time(0), None),
        ],
    )
