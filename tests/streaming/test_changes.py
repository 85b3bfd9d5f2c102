import pytest

from siltflow.storage.tables import REJECTED_TABLE
from siltflow.streaming.changes import (
    run_cdc_flow,
    merge_current,
    merge_history,
    merge_partial_updates,
)
from siltflow.streaming.flows import get_checkpoint_location
from tests import change_feeds
from tests.change_feeds import FEED, SCHEMA
from tests.support import (
    FakeUpstreamTable,
    assert_same_rows,
    delete_last_checkpoint_commit,
    create_df,
)

REFERENCE_BY_MERGE = {
    merge_current: change_feeds.current,
    merge_history: change_feeds.history,
    merge_partial_updates: change_feeds.current_with_nulls_filled,
}

parametrize_merges = pytest.mark.parametrize(
    "merge", REFERENCE_BY_MERGE, ids=lambda merge: merge.__name__
)


@parametrize_merges
def test_cdc_flow_handles_out_of_order_changes_and_crash_recovery(
    folder, warehouse, merge
):
    source = FakeUpstreamTable(folder / "inbox", SCHEMA)
    table = warehouse.table("target")
    changes = change_feeds.generate_random_changes(seed=2)
    for start, end in [(0, 100), (100, 350), (300, 400)]:
        run_cdc_flow(source.send(*changes[start:end]), table, "flow", FEED, merge)
        assert_same_rows(table.read(), REFERENCE_BY_MERGE[merge](changes[:end]))
        delete_last_checkpoint_commit(get_checkpoint_location(table, "flow"))
    invalid_changes = [
        change for change in changes + changes[300:350] if None in change[:2]
    ]
    assert_same_rows(table.side_table(REJECTED_TABLE).read(), invalid_changes)


@parametrize_merges
def test_small_merge_into_large_table_writes_only_changed_keys(spark, warehouse, merge):
    table = warehouse.table("target")
    batches = [
        [(key, 1, "INSERT", f"colour {key}", key) for key in range(20_000)],
        [(1, 5, "DELETE", None, None), (2, 5, "UPDATE", None, 0)],
        [(1, 3, "UPDATE", "late", 3), (2, 3, "UPDATE", "late", 3)],
    ]
    rows_written = [
        merge(table, create_df(spark, SCHEMA, changes), FEED, None)
        for changes in batches
    ]
    assert max(rows_written[1:]) <= 4
    assert_same_rows(table.read(), REFERENCE_BY_MERGE[merge](sum(batches, [])))


def test_late_and_conflicting_changes_update_all_affected_versions_in_large_scd2_table(
    spark, warehouse
):
    table = warehouse.table("history")
    bulk_inserts = [
        (key, 1, "INSERT", f"colour {key}", key) for key in range(100, 20_000)
    ]
    changes = change_feeds.generate_random_changes(seed=4)
    merge_history(table, create_df(spark, SCHEMA, bulk_inserts + changes[:250]), FEED)
    for start in range(250, 400, 50):
        merge_history(
            table, create_df(spark, SCHEMA, changes[start : start + 50]), FEED
        )
    assert_same_rows(table.read(), change_feeds.history(bulk_inserts + changes))
