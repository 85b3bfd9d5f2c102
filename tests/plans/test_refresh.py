from dataclasses import replace
from graphlib import CycleError

import pytest

from siltflow.operators.expectations import FAIL, Expectation
from siltflow.plans.datasets import (
    AppendedTable,
    AppendFlow,
    FanInTable,
    MaterializedView,
    View,
)
from siltflow.plans.refresh import Pipeline, RefreshFailed
from siltflow.plans.run_log import compute_quality_trend, read_events, summarize_runs
from tests.support import FakeUpstreamTable, assert_same_rows

PIPELINE = Pipeline(
    [
        MaterializedView(
            name="total",
            tables=("doubled",),
            query=lambda df: df.selectExpr("sum(n) AS n"),
        ),
        View(
            name="doubled",
            tables=("checked",),
            query=lambda df: df.selectExpr("n * 2 AS n"),
        ),
        AppendedTable(
            name="checked", streams=("copy",), rules=(Expectation("small", "n < 10"),)
        ),
        AppendedTable(name="copy", streams=("inbox",)),
        MaterializedView(name="snapshot", tables=("copy",)),
    ]
)


@pytest.fixture
def inbox(folder, warehouse):
    source = FakeUpstreamTable(folder / "inbox", "n bigint")
    source.send((1,), (20,))
    warehouse.attach("inbox", source)
    return source


def get_rows_written(results):
    return {
        name: result.rows_written
        for name, result in results.items()
        if result.rows_written
    }


def test_refresh_propagates_new_rows_and_logs_events(inbox, warehouse):
    assert get_rows_written(PIPELINE.refresh(warehouse)) == {
        "copy": 2,
        "checked": 2,
        "snapshot": 2,
        "total": 1,
    }
    inbox.send((3,))
    assert get_rows_written(PIPELINE.refresh(warehouse)) == {
        "copy": 1,
        "checked": 1,
        "snapshot": 3,
        "total": 1,
    }
    assert_same_rows(warehouse.read("total"), [(48,)])

    events_df = read_events(warehouse)
    run_summary_df = summarize_runs(events_df).select(
        "run_id", "outcome", "flows_completed", "rows_written"
    )
    assert_same_rows(run_summary_df, [(1, "completed", 4, 7), (2, "completed", 4, 6)])
    rule_counts_df = (
        compute_quality_trend(events_df)
        .groupBy("dataset", "expectation")
        .sum("passed", "failed")
    )
    assert_same_rows(rule_counts_df, [("checked", "small", 2, 1)])


def test_failure_blocks_only_downstream_datasets_and_next_refresh_resumes(
    inbox, warehouse
):
    strict_pipeline = PIPELINE.altered(
        "checked", rules=(Expectation("small", "n < 10", FAIL),)
    )
    with pytest.raises(RefreshFailed, match="checked: .*'small'"):
        strict_pipeline.refresh(warehouse)
    assert warehouse.read("snapshot").count() == 2
    assert warehouse.read("checked").count() == 0
    assert warehouse.find("total") is None
    assert_same_rows(
        summarize_runs(read_events(warehouse)).select("outcome", "failed_dataset"),
        [("failed", "checked")],
    )

    assert get_rows_written(PIPELINE.refresh(warehouse)) == {
        "checked": 2,
        "snapshot": 2,
        "total": 1,
    }


def test_rebuild_resets_downstream_datasets_outside_selection(inbox, warehouse):
    PIPELINE.refresh(warehouse)
    updated_pipeline = PIPELINE.altered(
        "copy", query=lambda df: df.selectExpr("-n AS n")
    )
    assert get_rows_written(
        updated_pipeline.only("copy").refresh(warehouse, rebuild=["copy"])
    ) == {"copy": 2}
    assert get_rows_written(updated_pipeline.refresh(warehouse)) == {
        "checked": 2,
        "snapshot": 2,
        "total": 1,
    }
    assert_same_rows(warehouse.read("total"), [(-42,)])


def test_rebuild_of_external_source_rebuilds_downstream_datasets(inbox, warehouse):
    copy_pipeline = PIPELINE.only("copy")
    copy_pipeline.refresh(warehouse)
    assert get_rows_written(copy_pipeline.refresh(warehouse, rebuild=["inbox"])) == {
        "copy": 2
    }


def test_skips_dataset_only_if_it_and_its_inputs_are_unchanged(spark, inbox, warehouse):
    PIPELINE.refresh(warehouse, skip_unchanged=True)
    assert get_rows_written(PIPELINE.refresh(warehouse, skip_unchanged=True)) == {}

    warehouse.table("snapshot").replace(spark.range(1))
    assert get_rows_written(PIPELINE.refresh(warehouse, skip_unchanged=True)) == {
        "snapshot": 2
    }

    inbox.send((3,))
    PIPELINE.only("copy", "checked").refresh(warehouse)
    assert get_rows_written(PIPELINE.refresh(warehouse, skip_unchanged=True)) == {
        "snapshot": 3,
        "total": 1,
    }
    assert_same_rows(warehouse.read("total"), [(48,)])


def test_adding_flow_does_not_replay_existing_flows(inbox, warehouse):
    table = FanInTable(name="both", schema="n bigint, label string")
    plain_flow = AppendFlow("plain", "inbox")
    labelled_flow = AppendFlow(
        "labelled", "inbox", lambda df: df.selectExpr("string(n) AS label")
    )
    for flows, expected_count in [
        ((), 0),
        ((plain_flow,), 2),
        ((labelled_flow, plain_flow), 4),
    ]:
        Pipeline([replace(table, flows=flows)]).refresh(warehouse)
        assert warehouse.read("both").count() == expected_count
    assert_same_rows(
        warehouse.read("both"), [(1, None), (20, None), (None, "1"), (None, "20")]
    )


def test_rejects_invalid_pipeline_before_execution(warehouse):
    with pytest.raises(ValueError, match="defined twice"):
        Pipeline([View(name="a"), View(name="a")])
    with pytest.raises(CycleError):
        Pipeline([View(name="a", tables=("b",)), View(name="b", tables=("a",))])
    with pytest.raises(LookupError, match="no dataset totl"):
        PIPELINE.only("totl")
    with pytest.raises(LookupError, match="no dataset totl"):
        PIPELINE.refresh(warehouse, rebuild=["totl"])


def test_run_log_is_empty_before_first_refresh(warehouse):
    assert read_events(warehouse).count() == 0
    assert warehouse.overview().count() == 0
