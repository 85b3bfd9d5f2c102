import pytest

from siltflow.operators.sizes import SMALL_TABLE_SETTING
from siltflow.streaming.merges import KeyedTable
from tests.support import assert_same_rows, get_executed_plan, session_settings


@pytest.mark.parametrize(
    ("small_bytes", "join"),
    [
        (1 << 20, "BroadcastHashJoin"),
        (2500, "ShuffledHashJoin"),
        (100, "SortMergeJoin"),
    ],
)
def test_key_lookup_join_strategy_respects_size_threshold(
    spark, as_if_large, warehouse, small_bytes, join
):
    table = KeyedTable(warehouse.table("numbers"), ["id"])
    table.upsert(spark.range(3000).selectExpr("id", "'old' AS value"))
    keys_df = spark.range(0, 3000, 6)
    with session_settings(spark, {SMALL_TABLE_SETTING: str(small_bytes)}):
        assert join in get_executed_plan(table.stored_around(keys_df))
        assert (
            table.revise(
                keys_df,
                keys_df,
                lambda existing_df: existing_df.selectExpr("id", "'new' AS value"),
            )
            == 500
        )
    assert_same_rows(
        table.table.read(), [(id_, "old" if id_ % 6 else "new") for id_ in range(3000)]
    )
