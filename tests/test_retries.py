"""Simulate task retries after executor loss: every task fails once, after emitting half of its rows."""

from pyspark import TaskContext
from pyspark.sql.functions import col

from siltflow.operators.expectations import Expectation
from siltflow.operators.joins import join_lookup
from siltflow.operators.ordering import sort_with_row_number
from siltflow.streaming.flows import FlowResult, RuleCount, run_append_flow
from tests.support import FakeUpstreamTable, assert_same_rows, collect_tuples

NUMBERS = [(number,) for number in range(600)]


def inject_one_time_task_failure(df):
    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                raise ConnectionError("this task is lost")
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_flow_writes_and_counts_each_row_exactly_once(folder, warehouse):
    stream_df = inject_one_time_task_failure(
        FakeUpstreamTable(folder / "inbox", "id bigint").send(*NUMBERS)
    )
    result = run_append_flow(
        stream_df, warehouse.table("copy"), "flow", [Expectation("small", "id < 100")]
    )
    assert result == FlowResult(600, (RuleCount("small", 100, 500),))
    assert_same_rows(warehouse.read("copy"), NUMBERS)


def test_table_replace_writes_each_row_exactly_once(spark, warehouse):
    assert (
        warehouse.table("numbers").replace(
            inject_one_time_task_failure(spark.range(600, numPartitions=4))
        )
        == 600
    )
    assert_same_rows(warehouse.read("numbers"), NUMBERS)


def test_salts_and_row_numbers_are_deterministic_across_retries(spark, as_if_large):
    df = inject_one_time_task_failure(spark.range(600, numPartitions=4)).withColumn(
        "key", col("id") % 2
    )
    joined_df = join_lookup(df, spark.range(2).toDF("key"), ["key"], "inner")
    assert collect_tuples(
        sort_with_row_number(joined_df.drop("key"), ["id"], "row_no")
    ) == [(n + 1, n) for (n,) in NUMBERS]
