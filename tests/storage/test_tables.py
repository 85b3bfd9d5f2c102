from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, xxhash64

from siltflow.operators.sizes import get_row_count
from siltflow.storage.buckets import Buckets
from siltflow.storage.tables import TableLayout, FlowStep, Table
from siltflow.streaming.flows import run_append_flow
from tests.support import (
    assert_same_rows,
    get_compression_codecs,
    create_df,
    session_settings,
)

SCHEMA = "key int, value string"


@pytest.fixture
def table(folder):
    return Table(folder)


def get_input_folders(df):
    return {file.rpartition("/")[0] for file in df.inputFiles()}


def test_read_raises_if_table_does_not_exist(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_table_row_count_does_not_trigger_spark_job(spark, table):
    df = create_df(spark, SCHEMA, [(1, "a"), (2, "b"), (3, "c")])
    table.append(df)
    table.append(df.limit(0))
    table.rewrite(lambda existing_df: existing_df.filter("key > 1"))
    table.append(df)
    with patch.object(type(df), "count", side_effect=AssertionError("counted again")):
        assert [get_row_count(table.read(version)) for version in (1, 2, 3, 4)] == [
            3,
            3,
            2,
            5,
        ]
    assert get_row_count(table.read().filter("key = 3")) == 2

    table.replace(
        df.withColumn("_deleted", col("key") == 1), layout=TableLayout(["_deleted"])
    )
    assert (table.stored_count(), get_row_count(table.read())) == (3, 2)


def test_reads_are_snapshot_isolated_from_updates(spark, table):
    table.replace(create_df(spark, SCHEMA, [(1, "old"), (2, "old")]))
    snapshot_df = table.read()
    table.update(col("key") == 1, {"value": lit("new")})
    assert_same_rows(snapshot_df, [(1, "old"), (2, "old")])
    assert_same_rows(table.read(), [(1, "new"), (2, "old")])
    assert_same_rows(table.read(version=1), snapshot_df)


def test_failed_write_is_not_visible_to_readers(spark, table):
    table.replace(spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(100, numPartitions=4).filter("assert_true(id < 99) IS NULL")
        )
    assert_same_rows(table.read(), [(0,), (1,)])


def test_append_is_idempotent_per_flow_step(spark, table):
    steps = [
        FlowStep("a", 0),
        FlowStep("a", 0),
        FlowStep("b", 0),
        FlowStep("a", 1),
        FlowStep("a", 0),
    ]
    assert [table.append(spark.range(1), step) for step in steps] == [1, 0, 1, 1, 0]
    assert table.read().count() == 3


def test_hides_only_columns_marked_hidden_in_layout(spark, table):
    df = create_df(
        spark,
        "_id int, v string, _deleted boolean",
        [(1, "a", True), (2, "b", False), (3, "c", None)],
    )
    table.replace(df)
    assert_same_rows(table.read(), df)
    table.replace(df.dropna(), layout=TableLayout(hidden=["_deleted"]))
    assert_same_rows(table.read(), [(2, "b")])


def test_update_is_visible_to_new_streams_but_not_replayed_to_existing_streams(
    spark, table, warehouse
):
    def stream_to_table(name):
        run_append_flow(
            table.read_stream(warehouse.table(name).folder / "start"),
            warehouse.table(name),
            "flow",
        )
        return warehouse.read(name)

    table.append(create_df(spark, SCHEMA, [(1, "wrong")]))
    stream_to_table("early")
    table.update(col("key") == 1, {"value": lit("right")})
    stream_to_table("late")
    table.append(create_df(spark, SCHEMA, [(2, "new")]))
    table.compact()
    assert_same_rows(stream_to_table("early"), [(1, "wrong"), (2, "new")])
    assert_same_rows(stream_to_table("late"), [(1, "right"), (2, "new")])


def test_compaction_preserves_rows_and_applied_steps(spark, table):
    table.append(spark.range(2), FlowStep("flow", 0))
    table.append(spark.range(1).withColumn("added", lit("new")), FlowStep("flow", 1))
    table.compact()
    assert len(get_input_folders(table.read())) == 1
    assert table.has_applied(FlowStep("flow", 1))
    assert_same_rows(table.read(), [(0, None), (1, None), (0, "new")])


def test_append_rejects_incompatible_schema(spark, table):
    table.append(create_df(spark, SCHEMA, [(1, "a")]))
    with pytest.raises(ValueError, match="holds struct<key:int,value:string>"):
        table.append(spark.range(1))


def test_superseded_folders_are_listed_but_not_deleted(spark, table):
    table.replace(spark.range(1))
    first_version_df = table.read()
    table.replace(spark.range(2))
    assert {f"file://{path}" for path in table.unused_folders()} == get_input_folders(
        first_version_df
    )
    assert first_version_df.count() == 1


@pytest.mark.parametrize("buckets", [None, Buckets(["key"], 2)])
def test_default_compression_codec_is_zstd(spark, table, buckets):
    df = create_df(spark, SCHEMA, [(1, "a"), (1, "a"), (None, None)])
    table.replace(
        buckets.placed(df) if buckets else df, layout=TableLayout(buckets=buckets)
    )
    assert get_compression_codecs(table.read()) == {"ZSTD"}
    assert_same_rows(table.read().select(df.columns), df)


def test_large_file_has_multiple_row_groups_for_parallel_reads(spark, table):
    table.replace(spark.range(0, 2_500_000, 1, 1).select(xxhash64("id").alias("noise")))
    (file,) = table.read().inputFiles()
    assert pq.read_metadata(urlparse(file).path).num_row_groups == 3


def test_respects_session_codec_and_reads_mixed_codecs(spark, table):
    with session_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        table.append(create_df(spark, SCHEMA, [(1, "a")]))
    table.append(create_df(spark, SCHEMA, [(2, "b")]))
    assert get_compression_codecs(table.read()) == {"SNAPPY", "ZSTD"}
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])
