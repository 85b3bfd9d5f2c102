"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and long paths shrink geometrically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from siltflow.operators.joins import join_lookup
from siltflow.runtime.scratch import IterationCheckpointer, checkpoint_to_parquet


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, identified by the component's smallest node."""
    endpoints = [
        greatest(src_col, dst_col).alias("high"),
        least(src_col, dst_col).alias("low"),
    ]
    canonical_edges = checkpoint_to_parquet(
        edges.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()
    )

    # Most nodes are leaves attached to a smaller node. They do not affect connectivity, so exclude them from the
    # iterations and assign them their neighbour's component afterwards.
    degrees = (
        canonical_edges.select(explode(array("high", "low")).alias("high"))
        .groupBy("high")
        .count()
    )
    non_leaf_nodes = degrees.filter(col("count") > 1).drop("count")
    stars = _contract_to_stars(
        join_lookup(canonical_edges, non_leaf_nodes, ["high"], "left_semi")
    )
    leaf_edges = join_lookup(canonical_edges, non_leaf_nodes, ["high"], "left_anti")
    leaf_assignments = join_lookup(
        leaf_edges, stars.toDF("low", "centre"), ["low"]
    ).select("high", coalesce("centre", "low"))

    assignments = stars.union(leaf_assignments).select(
        explode(array("high", "low")), "low"
    )
    return checkpoint_to_parquet(assignments.toDF("node", "component").distinct())


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Alternate large-star and small-star steps until each component is a star centred on its smallest node."""
    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(edges)
    step = _large_star
    next_step = _small_star
    unchanged_steps = 0
    while unchanged_steps < 2:
        observation = Observation()
        deduplicated = (
            step(edges).groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        edges = checkpointer.advance(
            deduplicated.observe(observation, count_if("moved").alias("moved")).drop(
                "moved"
            )
        )
        unchanged_steps = 0 if observation.get["moved"] else unchanged_steps + 1
        step, next_step = next_step, step
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return join_lookup(edges, min_neighbours, ["low"]).select(
        "high",
        coalesce("smallest", "low").alias("low"),
        col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and reconnect its other smaller neighbours to that neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    is_rewired = col("low") != col("smallest")
    return join_lookup(edges, min_neighbours, ["high"], "inner").select(
        when(is_rewired, col("low")).otherwise(col("high")).alias("high"),
        col("smallest").alias("low"),
        is_rewired.alias("moved"),
    )
