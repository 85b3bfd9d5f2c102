"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing.

Vectors are hash-partitioned into blocks of bounded size, so skewed buckets or duplicates cannot overload a task. Each
tile, a query block paired with a vector block, is processed by one task. The task builds a
:mod:`multi-index <siltflow.llm.binary_codes>`, retrieves every code within a Hamming radius of the query's code, and
reranks these candidates by exact cosine similarity. Only each query's top k per block are shuffled downstream.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from siltflow.llm.binary_codes import BinaryEncoder, MultiIndex
from siltflow.llm.workers import ship_library
from siltflow.runtime.scratch import checkpoint_to_parquet
from siltflow.runtime.session import get_shuffle_partitions

# Takes the unit vectors of a query block and a vector block, and yields the row indices to rerank for each query.
_CandidateGenerator = Callable[[np.ndarray, np.ndarray], Iterator[np.ndarray]]


class VectorIndex:
    """Nearest neighbour index over rows of ``vec_id`` and ``embedding``.

    Rows are excluded if their id is null, or their vector is null, zero, has a null or non-finite component, or does
    not have the most common dimension. Rows are deduplicated, and an id with several vectors is scored by the nearest.

    The rotation is fitted on at most ``sample_size`` vectors, but every valid row is indexed. ``bits`` is the code
    length and must be a multiple of 64. Each block holds about ``block_values`` vector components.
    """

    def __init__(
        self,
        rows: DataFrame,
        *,
        bits: int = 256,
        sample_size: int = 5000,
        block_values: int = 1 << 21,
        seed: int = 0,
    ):
        if bits <= 0 or bits % 64:
            raise ValueError("bits must be a positive multiple of 64")
        valid_vectors = _filter_valid_vectors(rows)
        sample_hash = xxhash64(lit(seed), "id", "vector")
        length_stats = valid_vectors.groupBy(size("vector").alias("length")).agg(
            count("*").alias("count"), F.min(sample_hash)
        )
        self._length, self._count, min_hash = length_stats.orderBy(
            desc("count"), "length"
        ).first() or (1, 0, 0)
        self._vectors = valid_vectors.filter(size("vector") == self._length)
        self._block_rows = max(block_values // self._length, 1)

        # Prefilter to about twice the sample size. A limit alone would send a full sample per partition to one task.
        prefiltered = self._vectors.filter(
            sample_hash <= min_hash + 2 * sample_size / max(self._count, 1) * 2.0**64
        )
        sample = (
            prefiltered.distinct().orderBy(sample_hash).limit(sample_size).toArrow()
        )
        self._coder = (
            BinaryEncoder.fit(_l2_normalize(_to_scaled_matrix(sample)), bits, seed)
            if sample.num_rows
            else None
        )

    def search(self, queries: DataFrame, k: int = 5, depth: float = 2.0) -> DataFrame:
        """Return each query's ``k`` approximate nearest neighbours.

        The output has ``query_id``, a one-based ``rank``, ``vec_id`` and the exact cosine similarity ``score``.
        ``queries`` have the same schema and filtering as the indexed rows. A query never matches its own id, and ties
        go to the smaller id. In a block of n vectors, the radius grows until it covers ``depth * sqrt(k * n)`` of them.
        """
        return self._search(
            queries, k, partial(_find_hamming_candidates, self._coder, k, depth)
        )

    def exact_search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Run the brute-force equivalent of :meth:`search`, comparing each query with every vector, block by block."""
        return self._search(
            queries,
            k,
            lambda queries, vectors: (np.arange(len(vectors)) for _ in queries),
        )

    def recall(self, queries: DataFrame, k: int = 5, depth: float = 2.0) -> float:
        """Return the fraction of true neighbours that :meth:`search` finds, or 1 if there are none."""
        retrieved = self.search(queries, k, depth).select(
            "query_id", "vec_id", lit(1.0).alias("found")
        )
        compared = (
            self.exact_search(queries, k)
            .join(retrieved, ["query_id", "vec_id"], "left")
            .fillna(0.0, "found")
        )
        return compared.agg(coalesce(avg("found"), lit(1.0))).first()[0]

    def _search(
        self, queries: DataFrame, k: int, generate_candidates: _CandidateGenerator
    ) -> DataFrame:
        spark = queries.sparkSession
        ship_library(spark)
        queries = checkpoint_to_parquet(
            _filter_valid_vectors(queries)
            .filter(size("vector") == self._length)
            .distinct()
        )
        num_vector_blocks = max(math.ceil(self._count / self._block_rows), 1)
        min_query_blocks = math.ceil(
            spark.sparkContext.defaultParallelism / num_vector_blocks
        )
        num_query_blocks = max(
            math.ceil(queries.count() / self._block_rows), min_query_blocks
        )
        # Tiles are small but compute-heavy. With default partitioning they would collide by hash and be coalesced by size.
        num_tasks = min(
            num_query_blocks * num_vector_blocks,
            max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
        )

        def group_by_tile(
            rows: DataFrame,
            num_blocks: int,
            stride: int,
            num_other_blocks: int,
            other_stride: int,
        ) -> GroupedData:
            first_tile = pmod(xxhash64("id", "vector"), lit(num_blocks)) * stride
            tiles = sequence(
                first_tile,
                first_tile + (num_other_blocks - 1) * other_stride,
                lit(other_stride),
            )
            replicated = rows.withColumn("tile", explode(tiles)).withColumn(
                "task", (col("tile") % num_tasks).cast("int")
            )
            return replicated.repartitionById(num_tasks, "task").groupBy("task", "tile")

        def search_tile(queries: pa.Table, vectors: pa.Table) -> pa.Table:
            return _top_k_in_tile(queries, vectors, k, generate_candidates)

        tile_results = (
            group_by_tile(
                queries, num_query_blocks, num_vector_blocks, num_vector_blocks, 1
            )
            .cogroup(
                group_by_tile(
                    self._vectors.distinct(),
                    num_vector_blocks,
                    1,
                    num_query_blocks,
                    num_vector_blocks,
                )
            )
            .applyInArrow(search_tile, "query_id long, vec_id long, score double")
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return (
            tile_results.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .filter(col("rank") <= k)
        )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vectors = rows.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )
    # NaN sorts above infinity, so the min and max show whether all components are finite and at least one is non-zero.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = forall("vector", lambda component: component.isNotNull())
    return vectors.filter(
        col("id").isNotNull() & (max_abs > 0) & (max_abs < math.inf) & has_no_nulls
    )


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Return the vectors as doubles, each scaled by a power of two so squares cannot overflow. Cosines are unchanged."""
    matrix = (
        rows["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(rows.num_rows, -1)
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_hamming_candidates(
    encoder: BinaryEncoder,
    k: int,
    depth: float,
    queries: np.ndarray,
    vectors: np.ndarray,
) -> Iterator[np.ndarray]:
    index = MultiIndex(encoder.codes(vectors))
    num_candidates = max(math.ceil(depth * math.sqrt(k * len(vectors))), k + 1)
    return (index.nearest(code, num_candidates) for code in encoder.codes(queries))


def _top_k_in_tile(
    queries: pa.Table,
    vectors: pa.Table,
    k: int,
    generate_candidates: _CandidateGenerator,
) -> pa.Table:
    results = []
    if queries.num_rows and vectors.num_rows:
        ids = vectors["id"].to_numpy()
        unit_vectors = _l2_normalize(_to_scaled_matrix(vectors))
        unit_queries = _l2_normalize(_to_scaled_matrix(queries))
        for query_id, query, candidates in zip(
            queries["id"].to_pylist(),
            unit_queries,
            generate_candidates(unit_queries, unit_vectors),
        ):
            candidates = candidates[ids[candidates] != query_id]
            # Sum row by row so identical vectors get identical scores, which a matrix product does not guarantee.
            scores = (unit_vectors[candidates] * query).sum(axis=1)
            top_scores: dict[int, float] = {}
            for idx in np.lexsort((ids[candidates], -scores)):
                top_scores.setdefault(ids[candidates[idx]], scores[idx])
                if len(top_scores) == k:
                    break
            results += [
                {"query_id": query_id, "vec_id": vec_id, "score": score}
                for vec_id, score in top_scores.items()
            ]
    return pa.Table.from_pylist(
        results,
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ),
    )
