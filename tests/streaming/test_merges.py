import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from siltflow.storage.buckets import Buckets
from siltflow.streaming.changes import merge_current, merge_history
from siltflow.streaming.merges import KeyedTable
from tests import change_feeds
from tests.change_feeds import FEED
from tests.support import (
    assert_same_rows,
    create_df,
    get_executed_plan,
    count_shuffle_write_records,
    session_settings,
)

SCHEMA = "key int, value string"
BULK_INSERTS = [(key, 1, "INSERT", f"colour {key}", key) for key in range(20_000)]


def test_upserts_match_reference_dict_and_leave_one_data_directory(spark, warehouse):
    table = warehouse.table("keyed")
    rng = random.Random(0)
    expected = {}
    for batch_no in range(6):
        batch = dict.fromkeys(rng.sample([None, *range(9)], 4), f"write {batch_no}")
        assert (
            KeyedTable(table, ["key"]).upsert(create_df(spark, SCHEMA, batch.items()))
            == 4
        )
        expected |= batch
    assert_same_rows(table.read(), expected.items())
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 1


@pytest.mark.parametrize(
    "merge", [merge_current, merge_history], ids=lambda merge: merge.__name__
)
def test_small_merge_and_read_do_not_shuffle_existing_rows(
    spark, as_if_large, warehouse, merge
):
    table = warehouse.table("target")
    merge(table, create_df(spark, change_feeds.SCHEMA, BULK_INSERTS), FEED)
    updates_df = create_df(
        spark, change_feeds.SCHEMA, [(key, 2, "UPDATE", "new", 0) for key in range(50)]
    )
    assert (
        count_shuffle_write_records(spark, lambda: merge(table, updates_df, FEED))
        < len(BULK_INSERTS) / 10
    )
    assert not re.search("Exchange|Join", get_executed_plan(table.read()))


def test_deduplication_does_not_shuffle_existing_rows(spark, as_if_large, warehouse):
    keyed_table = KeyedTable(warehouse.table("distinct"), ["id"])
    keyed_table.append_unseen(spark.range(20_000))
    keyed_table.append_unseen(spark.range(10_000, 30_000))
    assert (
        count_shuffle_write_records(
            spark, lambda: keyed_table.append_unseen(spark.range(29_990, 30_010))
        )
        < 100
    )
    assert_same_rows(keyed_table.table.read(), spark.range(30_010))


def test_history_of_new_hot_key_is_distributed_across_buckets(
    spark, as_if_large, warehouse
):
    table = warehouse.table("history")
    batches = [
        BULK_INSERTS[:1000],
        [(7, 2 * n, "UPDATE", "hot", n) for n in range(3000)],
        [(7, 5, "UPDATE", "", 0)],
    ]
    for changes in batches:
        merge_history(table, create_df(spark, change_feeds.SCHEMA, changes), FEED)
    assert_same_rows(table.read(), change_feeds.history(sum(batches, [])))
    rows_per_bucket = Counter()
    for file in table.read().inputFiles():
        rows_per_bucket[re.search(r"_(\d{5})\.c\d+", file)[1]] += pq.read_metadata(
            file.removeprefix("file://")
        ).num_rows
    assert max(rows_per_bucket.values()) < rows_per_bucket.total() / 2


def test_upsert_rejects_key_type_change_that_would_alter_hashes(spark, warehouse):
    keyed_table = KeyedTable(warehouse.table("keyed"), ["key"])
    keyed_table.upsert(create_df(spark, SCHEMA, [(1, "narrow")]))
    with pytest.raises(ValueError, match="rebuild"):
        keyed_table.upsert(create_df(spark, "key long, value string", [(1, "wide")]))
    assert_same_rows(
        keyed_table.stored_around(create_df(spark, "key long", [(1,), (2**40,)])),
        [(1, "narrow")],
    )


def test_merge_succeeds_after_bucket_count_increases(spark, warehouse):
    totals = KeyedTable(warehouse.table("totals"), ["key"])
    increments_df = spark.range(100).selectExpr("id AS key", "1L AS n")
    aggregations = {"n": F.sum("n")}
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        totals.fold(increments_df, aggregations)
    assert totals.table.layout().buckets == Buckets(["key"], 1)
    totals.table.compact(room_for=2**40)
    totals.fold(increments_df, aggregations)
    assert totals.table.layout().buckets.count == 8
    assert_same_rows(totals.table.read(), [(key, 2) for key in range(100)])
