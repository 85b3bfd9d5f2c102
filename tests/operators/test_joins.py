import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from siltflow.operators.joins import join_lookup, join_many_to_many
from siltflow.operators.sizes import is_small, materialize_if_small
from siltflow.operators.skew import HotKeys
from tests.support import (
    assert_same_rows,
    get_max_partition_fraction,
    get_executed_plan,
    session_settings,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id END AS key"
    return spark.range(6000, numPartitions=16).selectExpr(key_expr, "id")


@pytest.fixture
def lookup(spark):
    return spark.range(-1, 3000).selectExpr("nullif(id, -1) AS key", "id * 10 AS value")


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(
    as_if_large, skewed, lookup, how, nulls_match
):
    join_condition = (
        skewed.key.eqNullSafe(lookup.key) if nulls_match else skewed.key == lookup.key
    )
    expected = skewed.join(lookup, join_condition, how).drop(lookup.key)
    assert_same_rows(
        join_lookup(skewed, lookup, ["key"], how, nulls_match=nulls_match), expected
    )


def test_salted_join_spreads_hot_key_across_partitions(as_if_large, skewed, lookup):
    assert get_max_partition_fraction(skewed.join(lookup, "key", "left")) > 1 / 3
    assert get_max_partition_fraction(join_lookup(skewed, lookup, ["key"])) < 1 / 4


def test_broadcasts_lookup_only_below_size_threshold(spark, lookup):
    df = spark.range(100).withColumnRenamed("id", "key")
    large_lookup = spark.range(10**9).selectExpr("id AS key", "id AS value")
    assert "BroadcastHashJoin" in get_executed_plan(join_lookup(df, lookup, ["key"]))
    assert "Broadcast" not in get_executed_plan(join_lookup(df, large_lookup, ["key"]))


def test_broadcasts_tiny_lookup_when_auto_broadcast_is_disabled(spark, skewed):
    tiny_lookup, medium_lookup = (
        spark.range(size).selectExpr("id AS key", "id AS value")
        for size in (100, 100_000)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "SortMergeJoin" not in get_executed_plan(
            join_lookup(skewed, tiny_lookup, ["key"])
        )
        assert "SortMergeJoin" in get_executed_plan(
            join_lookup(skewed, medium_lookup, ["key"])
        )


def test_uniformly_distributed_keys_are_not_salted(as_if_large, lookup):
    assert HotKeys(lookup, ["key"]).salts is None


def test_many_to_many_join_emits_each_pair_once_when_both_sides_are_skewed(
    spark, as_if_large
):
    left, right = (
        spark.range(300, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", f"id AS {name}"
        )
        for name in "ab"
    )
    range_condition = F.abs(col("a") - col("b")) < 20
    salted = join_many_to_many(
        left,
        right,
        ["key"],
        range_condition,
        HotKeys(left, ["key"]),
        HotKeys(right, ["key"]),
    )
    assert_same_rows(salted, left.join(right, "key").filter(range_condition))


def test_materializes_aggregate_only_within_row_limit(spark):
    key_counts = spark.range(3_000_000).groupBy((col("id") % 5).alias("key")).count()
    assert not is_small(key_counts)
    assert is_small(materialize_if_small(key_counts))
    assert materialize_if_small(key_counts, max_rows=4) is key_counts
