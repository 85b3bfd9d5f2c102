import random
from datetime import timedelta

import pytest

from siltflow.operators.intervals import (
    Interval,
    interval_join,
    find_unmatched_left,
    find_unmatched_right,
)
from tests.support import (
    assert_same_rows,
    utc_time,
    create_df,
    get_max_partition_fraction,
)

WITHIN_SIX_HOURS = Interval("key", "placed", "seen", timedelta(hours=6))


def generate_boundary_events(seed):
    """Generate events at, just before and just after the join window and time bucket boundaries."""
    rng = random.Random(seed)
    keys = rng.choices([0, None, *range(1, 20)], [10, 1, *[1] * 19], k=200)
    timestamps = [
        utc_time(3 * rng.randrange(16), microseconds=rng.choice([-1, 0, 0, 1]))
        for _ in keys
    ]
    return [*zip(keys, timestamps), (0, None), (0, None)]


LEFT = generate_boundary_events(1)
RIGHT = generate_boundary_events(2)


def matches(left, right):
    return (
        None not in (*left, *right)
        and left[0] == right[0]
        and left[1] <= right[1] <= left[1] + timedelta(hours=6)
    )


@pytest.fixture
def sides(spark, as_if_large, away_from_utc):
    return create_df(spark, "key int, placed timestamp", LEFT), create_df(
        spark, "key int, seen timestamp", RIGHT
    )


def test_interval_join_matches_brute_force(sides):
    expected = [
        (*left, right[1]) for left in LEFT for right in RIGHT if matches(left, right)
    ]
    assert_same_rows(interval_join(*sides, WITHIN_SIX_HOURS), expected)


def test_find_unmatched_left_matches_brute_force(sides):
    expected = [
        left for left in LEFT if not any(matches(left, right) for right in RIGHT)
    ]
    assert_same_rows(find_unmatched_left(*sides, WITHIN_SIX_HOURS), expected)


def test_find_unmatched_right_matches_brute_force(sides):
    expected = [
        right for right in RIGHT if not any(matches(left, right) for left in LEFT)
    ]
    assert_same_rows(find_unmatched_right(*sides, WITHIN_SIX_HOURS), expected)


def test_interval_join_spreads_duplicate_events_across_partitions(spark, as_if_large):
    left = spark.range(6000).selectExpr("id AS key", "timestamp_seconds(0) AS placed")
    event_ids = spark.range(6000, numPartitions=16)
    right = event_ids.selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "timestamp_seconds(1) AS seen"
    )
    assert (
        get_max_partition_fraction(interval_join(left, right, WITHIN_SIX_HOURS)) < 1 / 3
    )
