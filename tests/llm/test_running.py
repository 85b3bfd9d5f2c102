"""Tests for running the operators from the CLI and under task retries."""

from siltflow.llm.__main__ import main
from siltflow.llm.mixing import MixLevel, MixConfig, mix
from siltflow.llm.sharding import assign_shards
from tests.support import assert_same_rows
from tests.test_retries import inject_one_time_task_failure


def test_cli_writes_complete_job_output(spark, corpus, tmp_path):
    main(["formatted_chats", "--corpus", corpus, "--output", str(tmp_path / "chats")])
    conversations = (
        spark.read.parquet(f"{corpus}/conversations.parquet")
        .select("conv_id")
        .distinct()
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "chats")).select("conv_id"), conversations
    )


def test_sharding_and_mixing_are_deterministic_under_task_retries(spark):
    docs = spark.range(0, 300, 1, 2).selectExpr(
        "id AS doc_id", "repeat('a ', int(id % 7)) AS text", "id % 2 AS n"
    )
    for operator in (
        lambda df: assign_shards(df, [1, 2]),
        lambda df: mix(df, MixConfig([MixLevel("n")], 400)),
    ):
        assert_same_rows(operator(inject_one_time_task_failure(docs)), operator(docs))
