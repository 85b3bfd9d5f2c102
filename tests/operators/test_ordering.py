import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, lead

from siltflow.operators.ordering import (
    NEXT_COL,
    distinct_with_next,
    sort_with_row_number,
    with_max_as_of_time,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_max_partition_fraction,
    collect_tuples,
)

ORDER_BY_EXPRS = {
    "distinct": "id",
    "ties_and_nulls": "nullif(id DIV 7, 3)",
    "mass_of_copies": "if(id % 10 = 0, id, 1234)",
}


def make_skewed_df(spark, order_expr):
    return spark.range(6000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, NULL, id % 499) AS key", f"{order_expr} AS place"
    )


@pytest.mark.parametrize("place", ORDER_BY_EXPRS.values(), ids=ORDER_BY_EXPRS)
def test_distinct_with_next_matches_window_lead_on_skewed_keys(
    spark, as_if_large, place
):
    df = make_skewed_df(spark, place)
    next_value = lead("place").over(Window.partitionBy("key").orderBy("place"))
    result = distinct_with_next(df, ["key"], ["place"], count("*").alias("copies"))
    assert_same_rows(
        result.select("key", "place", "copies", col(NEXT_COL)["place"]),
        df.groupBy("key", "place").count().withColumn("next", next_value),
    )


def test_distinct_with_next_spreads_hot_key_across_partitions(spark, as_if_large):
    result = distinct_with_next(make_skewed_df(spark, "id"), ["key"], ["place"])
    assert get_max_partition_fraction(result.filter(col(NEXT_COL).isNotNull())) < 1 / 4


def test_row_numbers_follow_sort_order_and_ties_spread_across_partitions(spark):
    df = spark.range(4000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 500, nullif(id * 7 % 1000, 7)) AS value"
    )
    numbered = sort_with_row_number(df, ["value"], "row_no")
    sorted_values = sorted(
        (value for (value,) in collect_tuples(df)),
        key=lambda value: (value is not None, value),
    )
    assert collect_tuples(numbered) == list(enumerate(sorted_values, start=1))
    assert get_max_partition_fraction(numbered) < 1 / 4


def test_as_of_join_splits_hot_key_and_matches_brute_force(spark, as_if_large):
    rng = random.Random(0)

    def generate_key_and_time():
        return rng.choice([1, 1, 1, 1, 2, None, rng.randrange(50)]), rng.choice(
            [None, 7, *range(0, 60, 3)]
        )

    rows = [(row_id, *generate_key_and_time()) for row_id in range(2000)]
    facts = [(*generate_key_and_time(), rng.randrange(1000)) for _ in range(25)]
    joined = with_max_as_of_time(
        create_df(spark, "id int, key int, asked int", rows),
        create_df(spark, "key int, known int, value int", facts),
        ["key"],
        "asked",
        "known",
        "value",
    )

    def find_max_as_of(key, time):
        return max(
            (
                v
                for k, t, v in facts
                if None not in (key, time, t) and k == key and t <= time
            ),
            default=None,
        )

    assert_same_rows(joined, [(*row, find_max_as_of(*row[1:])) for row in rows])
    assert (
        get_max_partition_fraction(joined.filter("value IS NULL OR value >= 0")) < 0.5
    )
