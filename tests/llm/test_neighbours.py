import math

import numpy as np
import pytest

from siltflow.llm import jobs
from siltflow.llm.binary_codes import BinaryEncoder, MultiIndex
from siltflow.llm.neighbours import VectorIndex
from tests.support import (
    assert_same_rows,
    create_df,
    count_shuffle_write_records,
    collect_tuples,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def reference_neighbours(vectors, query_ids, k=5):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours = []
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        top_k_ids = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    return neighbours


@pytest.mark.parametrize("count", [300, 5000])
def test_multi_index_returns_all_codes_within_hamming_radius(count):
    codes = np.random.default_rng(0).integers(0, 2**64, (count, 2), np.uint64)
    index = MultiIndex(codes)
    for query, k in zip(codes[:6] ^ np.uint64(0b1011), [1, 2, 10, 50, 200, 2 * count]):
        distances = np.bitwise_count(codes ^ query).sum(axis=1)
        radius = np.sort(distances)[min(k, count) - 1]
        assert (
            index.nearest(query, k).tolist()
            == np.flatnonzero(distances <= radius).tolist()
        )


def test_learned_rotation_reduces_quantization_error():
    rng = np.random.default_rng(0)
    sample = (
        rng.choice([-0.25, 0.25], (2000, 64))
        @ np.linalg.qr(rng.standard_normal((64, 64))).Q
    )
    encoder = BinaryEncoder.fit(sample, bits=64, seed=0)
    assert np.abs(sample @ encoder.projection).mean() > 1.02 * np.abs(sample).mean()


def test_exact_search_matches_reference_and_index_has_high_recall(spark):
    vectors = np.random.default_rng(1).standard_normal((6000, 32))
    vectors[::3] = vectors[0]
    df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    index = VectorIndex(df, block_values=32 * 2500)
    queries = df.filter("vec_id % 20 = 0")
    assert_same_rows(
        index.exact_search(queries), reference_neighbours(vectors, range(0, 6000, 20))
    )
    assert index.recall(queries) >= 0.97


def test_sampling_shuffle_does_not_grow_with_partition_count(spark):
    df = spark.range(0, 20_000, 1, 50).selectExpr(
        "id AS vec_id", "array(sin(id), cos(id), sin(3 * id)) AS embedding"
    )
    assert (
        count_shuffle_write_records(spark, lambda: VectorIndex(df, sample_size=200))
        < 5 * 200
    )


def test_index_trains_on_heavily_duplicated_input(spark):
    df = spark.range(20_000).selectExpr(
        "id % 2 AS vec_id", "array(1D, id % 2) AS embedding"
    )
    neighbours = VectorIndex(df, sample_size=10).search(df)
    assert_same_rows(neighbours, [(0, 1, 1, math.sqrt(0.5)), (1, 1, 0, math.sqrt(0.5))])


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid = [
        None,
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [],
        [1.0, 0.0, 0.0],
    ]
    valid = [
        (1, [1e300, 0.0]),
        (3, [0.0, 2.0]),
        (2, [0.0, 1e-300]),
        (2, [0.0, 1e-300]),
        (4, [-1.0, 0.0]),
    ]
    df = create_df(
        spark, VECTOR_SCHEMA, [*valid, (None, [1.0, 0.0]), *enumerate(invalid, 10)]
    ).selectExpr("*", "1 AS tile")
    neighbours = VectorIndex(df).search(df.filter("vec_id = 1 OR vec_id >= 10"))
    assert_same_rows(neighbours, [(1, 1, 2, 0.0), (1, 2, 3, 0.0), (1, 3, 4, -1.0)])
    assert VectorIndex(df.limit(0)).search(df).collect() == []


def test_nearest_embeddings_job_has_high_recall_and_exact_scores(spark, corpus):
    vectors = np.array(
        [
            vector
            for _, vector, _ in sorted(
                collect_tuples(jobs.read_table(spark, corpus, "embeddings"))
            )
        ]
    )
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in reference_neighbours(
            vectors, range(0, len(vectors), 50)
        )
    }
    actual = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in collect_tuples(
            jobs.nearest_embeddings(spark, corpus)
        )
    }
    hits = expected.keys() & actual.keys()
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14) for pair in hits
    )
