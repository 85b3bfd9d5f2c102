from siltflow.operators.profiles import (
    profile_columns,
    profile_leaf_fields,
    diff_tables,
    heavy_hitters,
    find_duplicate_groups,
)
from tests.support import assert_same_rows, create_df, get_executed_plan


def test_column_profile_distinguishes_null_from_empty_string(spark):
    df = create_df(
        spark, "id bigint, `odd.name` string", [(1, ""), (1, None), (2, "a"), (2, "A")]
    )
    assert_same_rows(
        profile_columns(df),
        [("id", 1, "bigint", 4, 0, 2), ("odd.name", 2, "string", 4, 1, 3)],
    )


def test_leaf_profile_counts_elements_and_uses_higher_order_functions_only_for_arrays(
    spark,
):
    schema = (
        "price double, box struct<width: int>, items array<struct<tags: array<string>>>"
    )
    items = [{"tags": ["a", None, "a"]}, None, {"tags": None}, {"tags": [""]}]
    df = create_df(
        spark,
        schema,
        [(0.0, {"width": 1}, items), (-0.0, None, None), (None, {"width": None}, [])],
    )
    expected = [
        ("price", "double", 2, 1),
        ("box.width", "int", 1, 1),
        ("items.tags", "string", 3, 2),
    ]
    assert_same_rows(profile_leaf_fields(df), expected)
    assert_same_rows(profile_leaf_fields(df.select("items")), expected[2:])
    assert_same_rows(profile_leaf_fields(df.select()), [])
    assert "lambda" not in get_executed_plan(profile_leaf_fields(df.drop("items")))


def test_diff_tables_reports_rows_with_mismatched_counts(spark):
    tables = {"old": [(1,), (2,), (None,), (None,)], "new": [(1,), (3,), (None,)]}
    diff = diff_tables(
        {name: create_df(spark, "id int", rows) for name, rows in tables.items()}
    )
    assert_same_rows(diff, [(2, 1, 0), (3, 0, 1), (None, 2, 1)])


def test_heavy_hitters_returns_only_values_meeting_frequency_threshold(spark):
    key_expr = "CASE WHEN id >= 10000 THEN NULL WHEN id % 100 = 0 THEN -1 WHEN id < 100 THEN -2 ELSE id END AS key"
    df = spark.range(15_000, numPartitions=7).selectExpr(key_expr)
    assert_same_rows(heavy_hitters(df, "key", share=0.01), [(-1, 100, 10_000)])


def test_duplicate_groups_require_identical_row_multisets(spark):
    rows_by_file = {
        "original": [("a", None), ("b", "c")],
        "reordered": [("b", "c"), ("a", None)],
        "null moved": [(None, "a"), ("b", "c")],
        "one row twice": [("a", None), ("a", None)],
        "other row twice": [("b", "c"), ("b", "c")],
    }
    rows = [
        (file, arrival_order, *row)
        for arrival_order, file in enumerate(rows_by_file)
        for row in rows_by_file[file]
    ]
    df = create_df(spark, "file string, arrived int, x string, y string", rows)
    assert_same_rows(
        find_duplicate_groups(df, "file", ["x", "y"], "arrived"),
        [("reordered", "original", 2)],
    )
