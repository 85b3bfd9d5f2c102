from pyspark.sql.functions import col

from siltflow.operators.latest import latest_per_key, with_max_as_of_step
from tests.support import assert_same_rows, create_df


def test_latest_per_key_ranks_nulls_last_and_breaks_ties_by_remaining_columns(spark):
    rows = [
        (1, "a", 5),
        (1, "b", 5),
        (1, None, 5),
        (1, "z", None),
        (2, "a", None),
        (2, "a", None),
        (None, "n", 1),
    ]
    latest = latest_per_key(
        create_df(spark, "key int, label string, time int", rows), ["key"], ["time"]
    )
    assert latest.columns == ["key", "label", "time"]
    assert_same_rows(latest, [(1, "b", 5), (2, "a", None), (None, "n", 1)])


def test_max_as_of_step_uses_facts_at_or_before_each_step(spark):
    df = create_df(
        spark,
        "key int, step int",
        [(1, 1), (1, 2), (1, 2), (1, 4), (1, 9), (2, 9), (None, 9)],
    )
    facts = create_df(
        spark,
        "key int, step int, value int",
        [(1, 2, 10), (1, 2, 30), (1, 4, 20), (1, 6, 40), (None, 1, 5)],
    )
    assert_same_rows(
        with_max_as_of_step(df, facts, ["key"], "step", col("value"), "seen"),
        [
            (1, 1, None),
            (1, 2, 30),
            (1, 2, 30),
            (1, 4, 30),
            (1, 9, 40),
            (2, 9, None),
            (None, 9, None),
        ],
    )
