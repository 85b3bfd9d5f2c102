import threading

import pytest

from siltflow.runtime.session import (
    default_settings,
    enough_partitions,
    run_concurrently,
)
from tests.support import session_settings

SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_spark_ui_is_disabled(spark):
    assert spark.sparkContext.uiWebUrl is None


def test_default_settings_apply_until_outermost_context_exits(spark):
    with default_settings(spark, {SETTING: "3"}):
        with default_settings(spark, {SETTING: "3"}):
            assert spark.conf.get(SETTING) == "3"
        assert spark.conf.get(SETTING) == "3"
    assert spark.conf.get(SETTING, None) is None


def test_default_settings_do_not_override_user_settings(spark):
    with session_settings(spark, {SETTING: "7"}):
        with default_settings(spark, {SETTING: "3"}):
            assert spark.conf.get(SETTING) == "7"
        assert spark.conf.get(SETTING) == "7"


@pytest.mark.parametrize(("own", "least"), [(None, 8), ("20", 20)])
def test_largest_partition_count_applies_until_its_context_exits(spark, own, least):
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    with session_settings(spark, {setting: own} if own else {}):
        with enough_partitions(spark, 2):
            with enough_partitions(spark, 50), enough_partitions(spark, 30):
                assert spark.conf.get(setting) == "50"
            assert spark.conf.get(setting) == str(least)
        assert spark.conf.get(setting, None) == own


def test_actions_run_concurrently_and_preserve_result_order(spark):
    start_barrier = threading.Barrier(2, timeout=10)

    def wait_and_return(result):
        start_barrier.wait()
        return result

    assert run_concurrently(
        spark, lambda: wait_and_return("first"), lambda: wait_and_return("second")
    ) == ["first", "second"]


def test_exception_is_raised_after_other_actions_complete(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
