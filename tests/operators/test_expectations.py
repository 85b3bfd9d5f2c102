import pytest
from pyspark.errors import PySparkException

from siltflow.operators.expectations import (
    DROP,
    FAIL,
    WARN,
    Expectation,
    RuleMetricsCollector,
    enforce,
    violations,
)
from tests.support import assert_same_rows, create_df

KNOWN_FLAG = Expectation("known_flag", "flag IN ('Y', 'N')", WARN)
HAS_ID = Expectation("has_id", "id IS NOT NULL", DROP)


@pytest.fixture
def rows(spark):
    return create_df(
        spark,
        "id int, flag string",
        [(1, "Y"), (2, "y"), (3, None), (None, "N"), (None, "?")],
    )


def test_warn_keeps_rows_and_drop_removes_them(rows):
    assert_same_rows(
        enforce(rows, [KNOWN_FLAG, HAS_ID]), [(1, "Y"), (2, "y"), (3, None)]
    )


def test_null_condition_counts_as_violation(rows):
    assert_same_rows(
        enforce(rows, [Expectation("known_flag", KNOWN_FLAG.condition, DROP)]),
        [(1, "Y"), (None, "N")],
    )


def test_rule_metrics_include_dropped_rows(rows):
    collector = RuleMetricsCollector([KNOWN_FLAG, HAS_ID])
    enforce(collector.watching(rows), [HAS_ID]).collect()
    metrics = [tuple(metric.values()) for metric in collector.outcomes()]
    assert metrics == [(None, "known_flag", WARN, 2, 3), (None, "has_id", DROP, 3, 2)]


def test_rule_metrics_are_exact_for_thousands_of_batches(spark):
    collector = RuleMetricsCollector([Expectation("early", "id < 5000")])
    collector.watching(
        spark.range(15_000, numPartitions=7).selectExpr(
            "id", "int(id % 5000) AS batch_no"
        )
    ).collect()
    metrics = sorted(
        (metric["batch_no"], metric["passed"], metric["failed"])
        for metric in collector.outcomes()
    )
    assert metrics == [(batch, 1, 2) for batch in range(5000)]


def test_violations_list_all_failed_rules_by_name(rows):
    expected = [
        (2, "y", "known_flag", False),
        (3, None, "known_flag", False),
        (None, "N", "has_id", True),
        (None, "?", "has_id,known_flag", True),
    ]
    assert_same_rows(violations(rows, [KNOWN_FLAG, HAS_ID]), expected)


def test_fail_rule_checks_dropped_rows_and_pruned_columns(rows):
    fail_rule = Expectation("no_questions", "flag IS DISTINCT FROM '?'", FAIL)
    with pytest.raises(PySparkException, match="no_questions"):
        enforce(rows, [HAS_ID, fail_rule]).select("id").collect()


def test_rejects_unknown_action():
    with pytest.raises(ValueError, match="ignore"):
        Expectation("rule", "true", "ignore")
