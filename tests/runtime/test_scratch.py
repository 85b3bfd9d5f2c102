from unittest.mock import Mock

import pytest

from siltflow.runtime.scratch import (
    SHARED_FOLDER_SETTING,
    IterationCheckpointer,
    get_shared_folder,
    staged,
    checkpoint_to_parquet,
)


def test_checkpoint_writes_to_configured_shared_folder(spark):
    files = checkpoint_to_parquet(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files
    )


def test_cluster_requires_configured_shared_folder():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster_session)


def test_staged_data_is_cleaned_up_on_failure(spark):
    initial_entries = get_shared_folder(spark).names()
    with pytest.raises(InterruptedError), staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
        raise InterruptedError
    assert get_shared_folder(spark).names() == initial_entries


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    initial_entries = get_shared_folder(spark).names()
    checkpointer = IterationCheckpointer()
    df = spark.range(1)
    for _ in range(3):
        df = checkpointer.advance(df.selectExpr("id + 1 AS id"))
    assert df.first().id == 3
    assert len(get_shared_folder(spark).names()) == len(initial_entries) + 1
