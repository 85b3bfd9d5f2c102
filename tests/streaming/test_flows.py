from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from siltflow.operators.expectations import (
    DROP,
    FAIL,
    WARN,
    Expectation,
    ExpectationFailed,
)
from siltflow.storage.tables import Table
from siltflow.streaming.flows import (
    FlowResult,
    RuleCount,
    run_append_flow,
    get_checkpoint_location,
    run_merge_flow,
    read_rule_counts,
)
from siltflow.streaming.merges import KeyedTable
from tests.support import (
    FakeUpstreamTable,
    assert_same_rows,
    delete_last_checkpoint_commit,
)

RULES = [
    Expectation("positive", "amount > 0", WARN),
    Expectation("has_id", "id IS NOT NULL", DROP),
]


@pytest.fixture
def inbox(folder):
    return FakeUpstreamTable(folder / "inbox", "id int, amount bigint")


def test_rule_counts_are_per_run_and_include_dropped_rows(inbox, warehouse):
    table = warehouse.table("checked")
    first_result = run_append_flow(
        inbox.send((1, 5), (2, -5), (None, None)), table, "flow", RULES
    )
    second_result = run_append_flow(inbox.send((3, 5)), table, "flow", RULES)
    assert first_result == FlowResult(
        2, (RuleCount("positive", 1, 2), RuleCount("has_id", 2, 1))
    )
    assert second_result == FlowResult(
        1, (RuleCount("positive", 1, 0), RuleCount("has_id", 1, 0))
    )
    assert_same_rows(table.read(), [(1, 5), (2, -5), (3, 5)])


def test_crash_before_checkpoint_commit_does_not_duplicate_rows_or_counts(
    inbox, warehouse
):
    table = warehouse.table("checked")
    run_append_flow(inbox.send((1, -5)), table, "flow", RULES)
    delete_last_checkpoint_commit(get_checkpoint_location(table, "flow"))
    run_append_flow(inbox.send((2, 5)), table, "flow", RULES)
    assert_same_rows(table.read(), [(1, -5), (2, 5)])
    assert_same_rows(
        read_rule_counts(table).groupBy("expectation").sum("passed"),
        [("positive", 1), ("has_id", 2)],
    )


@pytest.mark.parametrize("dies", ["before_its_commit", "after_its_commit"])
def test_retry_after_failure_reports_stored_rule_counts(
    inbox, warehouse, monkeypatch, dies
):
    table = warehouse.table("checked")
    stream = inbox.send((1, 5), (2, -5))
    table.create(stream.schema)
    simulate_crash = Mock(side_effect=InterruptedError("crashed"))
    failing_table = Table(table.folder, after_commit=simulate_crash)
    if dies == "before_its_commit":
        monkeypatch.setattr(failing_table, "_commit", simulate_crash)
    with pytest.raises(InterruptedError):
        run_append_flow(stream, failing_table, "flow", RULES)
    retry_result = run_append_flow(stream, table, "flow", RULES)
    assert retry_result == FlowResult(
        2, (RuleCount("positive", 1, 1), RuleCount("has_id", 2, 0))
    )
    assert_same_rows(
        read_rule_counts(table).select("expectation", "passed", "failed"),
        retry_result.expectations,
    )


def test_fail_expectation_rejects_entire_update_until_removed(inbox, warehouse):
    table = warehouse.table("checked")
    fail_rules = [Expectation("must_be_positive", "amount > 0", FAIL)]
    run_append_flow(inbox.send((1, 5)), table, "flow", fail_rules)
    inbox.send((2, 5))
    inbox.send((3, -5))
    for _ in range(2):
        with pytest.raises(ExpectationFailed, match="must_be_positive"):
            run_append_flow(inbox.read_stream(), table, "flow", fail_rules)
        assert_same_rows(table.read(), [(1, 5)])
    run_append_flow(inbox.read_stream(), table, "flow")
    assert_same_rows(table.read(), [(1, 5), (2, 5), (3, -5)])


def test_rejects_column_type_change(inbox, warehouse):
    table = warehouse.table("copy")
    run_append_flow(inbox.send((1, 5)), table, "flow")
    with pytest.raises(ValueError, match="column amount .* rebuild"):
        run_append_flow(
            inbox.read_stream().withColumn("amount", lit("five")), table, "flow"
        )


def test_incremental_aggregation_applies_new_rows_exactly_once(inbox, warehouse):
    totals_table = warehouse.table("totals")

    def update_totals(stream):
        aggregations = {"amount": F.sum("amount")}
        return run_merge_flow(
            stream,
            totals_table,
            "flow",
            lambda batch_df, step: KeyedTable(totals_table, ["id"]).fold(
                batch_df, aggregations, step
            ),
        )

    update_totals(inbox.send((None, 1), *[(key, 1) for key in range(5000)]))
    assert update_totals(inbox.send((7, 10), (None, 10), (-1, 10))).rows_written == 3
    delete_last_checkpoint_commit(get_checkpoint_location(totals_table, "flow"))
    assert update_totals(inbox.read_stream()).rows_written == 0
    assert_same_rows(
        totals_table.read().filter("amount != 1"), [(7, 11), (None, 11), (-1, 10)]
    )
    assert totals_table.read().count() == 5002


def test_deduplicates_rows_across_runs(inbox, warehouse):
    table = warehouse.table("distinct")
    initial_rows = [(None, None), (None, None), *[(key, 1) for key in range(5000)]]
    rows_written = [
        run_merge_flow(
            inbox.send(*rows),
            table,
            "flow",
            KeyedTable(table, ["id", "amount"]).append_unseen,
        ).rows_written
        for rows in (initial_rows, [(None, None), (7, 1), (7, 2), (7, 2)])
    ]
    assert rows_written == [5001, 1]
