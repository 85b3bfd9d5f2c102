import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from siltflow.llm import jobs
from siltflow.llm.sharding import (
    assign_shards,
    plan_resharding,
    shard_for_key,
    write_shards,
)
from tests.support import get_max_partition_fraction, session_settings, collect_tuples


@pytest.fixture
def records(spark):
    return spark.range(20_000).toDF("doc_id")


def assert_contiguous_slots(sharded):
    shard_slots = collect_tuples(sharded.select("shard", "slot"))
    shard_sizes = Counter(shard for shard, _ in shard_slots)
    assert sorted(shard_slots) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(records):
    shard_sizes = dict(
        records.groupBy(shard_for_key(col("doc_id"), [1, 2, 0, 5])).count().collect()
    )
    assert shard_sizes == pytest.approx({0: 2500, 1: 5000, 3: 12_500}, rel=0.06)


def test_resharding_minimizes_data_movement(records):
    moves = collect_tuples(plan_resharding(records, [1] * 9, [1] * 10))
    assert {new_shard for _, new_shard, _ in moves} == {9}
    assert sum(row_count for _, _, row_count in moves) == pytest.approx(2000, rel=0.1)
    assert {
        shard
        for shard, _, _ in collect_tuples(
            plan_resharding(records, [1, 3, 1], [1, 1, 1])
        )
    } == {1}


def test_slots_are_independent_of_partitioning_and_integer_key_type(spark, records):
    sharded = assign_shards(records, [1] * 3)
    assert_contiguous_slots(sharded)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        recomputed = assign_shards(
            records.selectExpr("int(doc_id)").repartition(5), [1] * 3
        )
        assert sorted(collect_tuples(recomputed)) == sorted(collect_tuples(sharded))


def test_slot_assignment_avoids_skew_with_single_shard_and_key(as_if_large, records):
    sharded = assign_shards(
        records.withColumn("key", lit("hot")), [1], key="key", tie_break=["doc_id"]
    )
    assert get_max_partition_fraction(sharded.filter("slot >= 0")) < 0.3


def test_shard_files_are_sorted_by_slot(records, tmp_path):
    write_shards(
        assign_shards(records.limit(500), [1, 1]),
        str(tmp_path / "shards"),
        rows_per_file=100,
    )
    (file,) = (tmp_path / "shards" / "shard=1" / "part=1").glob("*.parquet")
    assert pq.ParquetFile(file).read()["slot"].to_pylist() == list(range(100, 200))


def test_assigns_slots_to_all_edge_case_rows(odd):
    sharded = assign_shards(odd, [1, 1])
    assert_contiguous_slots(sharded)
    assert sharded.filter("position = 'the caller\\'s'").count() == odd.count()
    assert assign_shards(odd.limit(0), [1]).collect() == []


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key(lit(1), weights)


def test_sharding_job_checksums_documents_and_moves_rows_only_to_new_shard(
    spark, corpus
):
    rows = jobs.shard_documents(spark, corpus).collect()
    texts = dict(
        collect_tuples(
            jobs.read_table(spark, corpus, "documents").selectExpr(
                "doc_id", "binary(text)"
            )
        )
    )
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert {row.shard for row in rows} == set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}
