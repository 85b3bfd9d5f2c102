"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005).

Each (key, shard) pair is hashed to a score, and the key is assigned to the highest-scoring shard. A score does not
depend on the other shards, so adding a shard only moves rows into it, and changing a shard's weight only moves rows
to or from that shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    floor,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from siltflow.llm.columns import stash_input_columns, restore_input_columns
from siltflow.llm.prefix_sums import with_exclusive_prefix_sum


def shard_for_key(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the zero-based shard for a key. Shard ``i`` receives a share of keys proportional to ``weights[i]``.

    Keys are hashed as strings, so widening the column type preserves assignments. Null is treated as a regular key.
    A weight of 0 disables a shard without renumbering the others.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        hash_bits = shiftrightunsigned(
            xxhash64(lit(seed), key.cast("string"), shard), 12
        )
        uniform = (hash_bits + 0.5) / float(1 << 52)
        return struct((weight / -log(uniform)).alias("bid"), shard.alias("shard"))

    return array_max(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame,
    weights: Sequence[float],
    *,
    key: str = "doc_id",
    tie_break: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard in seeded random order.

    Rows with the same key go to the same shard. Pass columns that distinguish them as ``tie_break`` to make their
    slots deterministic and spread a skewed key across tasks. Duplicate rows get consecutive slots.
    """
    sharded_df = stash_input_columns(
        df,
        shard=shard_for_key(col(key), weights, seed),
        position=xxhash64(lit(f"slot {seed}"), col(key).cast("string"), *tie_break),
        one=lit(1),
    )
    return restore_input_columns(
        with_exclusive_prefix_sum(sharded_df, "shard", "position", "one", "slot"),
        "shard",
        "slot",
    )


def plan_resharding(
    df: DataFrame,
    weights: Sequence[float],
    new_weights: Sequence[float],
    *,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Count the rows that resharding would move, as ``n_rows`` per (``shard``, ``new_shard``) pair."""
    old_shard = shard_for_key(col(key), weights, seed)
    new_shard = shard_for_key(col(key), new_weights, seed)
    counts_df = df.groupBy(old_shard.alias("shard"), new_shard.alias("new_shard")).agg(
        count("*").alias("n_rows")
    )
    return counts_df.filter(col("shard") != col("new_shard"))


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of :func:`assign_shards` as Parquet sorted by slot. ``path`` must not already exist.

    The file in ``shard=S/part=P`` starts at slot ``P * rows_per_file``, so each shard can be written in parallel.
    """
    if "part" in map(str.lower, sharded_df.columns):
        raise ValueError(
            "rename the column 'part': it is the name of the folders within a shard"
        )
    parts_df = sharded_df.withColumn("part", floor(col("slot") / rows_per_file))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)
