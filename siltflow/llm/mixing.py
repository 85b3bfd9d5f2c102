"""Mix sources to target weights using hierarchical token budgets.

Documents are grouped into the leaves of a tree, such as domain, language, source. The token budget is allocated
top-down and split among siblings by weight. Each leaf then samples its documents epoch by epoch, using a different
seeded order for each epoch, until its budget is exhausted.

The tree is a DataFrame and is never collected, so it supports high-cardinality sources such as web hosts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    coalesce,
    col,
    create_map,
    element_at,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    sequence,
    size,
    try_divide,
    when,
    xxhash64,
)

from siltflow.llm.columns import (
    with_columns_evaluated_once,
    stash_input_columns,
    restore_input_columns,
    split_words,
)
from siltflow.llm.prefix_sums import with_exclusive_prefix_sum
from siltflow.operators.joins import join_lookup
from siltflow.operators.skew import HotKeys
from siltflow.runtime.scratch import staged, checkpoint_to_parquet


@dataclass(frozen=True)
class MixLevel:
    """One level of the tree: the column that names its nodes, and their weights relative to their siblings.

    Keys of ``weights`` are node names, such as ``"de"``, or paths, such as ``"news/de"``. Paths take precedence.
    Other nodes, including the node for null values, use ``default``. A weight of 0 excludes a node.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def weight_of(self, path: Column) -> Column:
        weight_map = create_map(
            *(
                lit(item)
                for name, weight in self.weights.items()
                for item in (name, float(weight))
            )
        )
        weight_map = weight_map.cast("map<string, double>")
        return coalesce(
            weight_map[array_join(path, "/", "")],
            weight_map[element_at(path, -1)],
            lit(float(self.default)),
        )


@dataclass(frozen=True)
class MixConfig:
    """Sampling configuration. ``total_tokens`` defaults to the corpus size; each leaf is capped at ``max_epochs``."""

    levels: Sequence[MixLevel]
    total_tokens: int | None = None
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or not 0 < self.max_epochs < math.inf
            or (self.total_tokens or 0) < 0
        ):
            raise ValueError(
                "a recipe needs a level, a positive number of epochs and a budget that is not negative"
            )


def mix(docs: DataFrame, config: MixConfig, tokens: Column | None = None) -> DataFrame:
    """Return a row for each time a document is sampled, with its zero-based ``epoch`` and ``position`` in that epoch.

    ``tokens`` is the document length and defaults to the word count. Each leaf takes the prefix of its epochs whose
    length is closest to its budget. Documents with zero or null length are never sampled. Rows with the same
    ``doc_id`` and ``text`` share a position, so they are sampled together. If the budget exceeds the tree's
    capacity, the whole tree is sampled ``max_epochs`` times.

    Only lengths and hashes are sorted. The texts are read again and filtered against one cutoff row per leaf.
    """
    length = size(split_words(col("text"))) if tokens is None else tokens
    has_tokens = (
        col("text").rlike(r"[^\x20\x09-\x0D]") if tokens is None else tokens > 0
    )
    keyed_docs = stash_input_columns(
        docs.filter(has_tokens),
        path=array(*(col(level.column).cast("string") for level in config.levels)),
        identity=xxhash64("doc_id", "text"),
        tokens=length.cast("long"),
    )
    with staged(keyed_docs.select("path", "identity", "tokens")) as lengths:
        hot_keys = HotKeys(lengths, ["path"])
        leaves = lengths.groupBy("path").agg(F.sum("tokens").alias("tokens"))
        with staged(allocate_leaf_budgets(leaves, config)) as budgets:
            cutoffs = checkpoint_to_parquet(
                _compute_sampling_cutoffs(lengths, budgets, config.seed, hot_keys)
            )
        docs_with_cutoffs = join_lookup(
            keyed_docs.drop("tokens"), cutoffs, ["path"], "inner", hot=hot_keys
        )

    in_last_epoch = _hash_position(config.seed, col("full_epochs")) <= col(
        "last_position"
    )
    docs_with_counts = with_columns_evaluated_once(
        docs_with_cutoffs,
        draws=col("full_epochs") + when(in_last_epoch, 1).otherwise(0),
    )
    sampled = docs_with_counts.filter(col("draws") > 0).withColumn(
        "epoch", explode(sequence(lit(0), col("draws") - 1))
    )
    return restore_input_columns(
        sampled.withColumn("position", _hash_position(config.seed, col("epoch"))),
        "epoch",
        "position",
    )


def allocate_leaf_budgets(leaves: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``budget`` column to ``leaves``, given each leaf's ``path`` (an array of node names) and ``tokens`` count.

    A node's capacity is the total capacity of its leaves. Budget that a child cannot use is redistributed to its
    siblings first, and only the excess over their combined capacity goes to the parent's siblings.
    """
    depths = range(1, len(config.levels) + 1)
    weights = array(
        *(
            level.weight_of(F.slice("path", 1, depth))
            for depth, level in zip(depths, config.levels)
        )
    )
    capacity = when(
        array_min(weights) > 0, floor(col("tokens") * config.max_epochs)
    ).otherwise(0)
    weighted_leaves = leaves.withColumns({"weights": weights, "capacity": capacity})

    def aggregate_level(depth: int) -> DataFrame:
        nodes = weighted_leaves.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            F.sum("tokens").alias("tokens"),
            F.sum("capacity").alias("capacity"),
            F.max(element_at("weights", depth)).alias("weight"),
        )
        return nodes.withColumn("parent", F.slice("path", 1, depth - 1))

    corpus_tokens = F.sum("tokens").over(Window.partitionBy("parent"))
    nodes = _allocate_sibling_budgets(
        aggregate_level(1).withColumn(
            "to_share", coalesce(lit(config.total_tokens), corpus_tokens)
        )
    )
    for depth in depths[1:]:
        nodes = _allocate_sibling_budgets(
            aggregate_level(depth).join(
                nodes.select("path", "budget").toDF("parent", "to_share"), "parent"
            )
        )
    return nodes.select("path", "tokens", "budget")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget by water-filling: in proportion to weight, capped at each child's capacity."""
    capacity = col("capacity")
    weight = col("weight")
    saturation_level = coalesce(try_divide(capacity, weight), lit(0.0))
    ordered_window = Window.partitionBy("parent").orderBy(saturation_level, "path")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sibling_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    remaining_weight = F.sum(weight).over(sibling_window) - F.sum(weight).over(
        running_window
    )
    is_saturated = col("dry")
    nodes = nodes.withColumn(
        "dry",
        F.sum(capacity).over(running_window) + saturation_level * remaining_weight
        <= col("to_share"),
    )

    # Round the running total rather than each share to keep the sum exact.
    remaining_budget = col("to_share") - F.sum(
        when(is_saturated, capacity).otherwise(0)
    ).over(sibling_window)
    unsaturated_weight = F.sum(when(is_saturated, 0.0).otherwise(weight))
    cumulative_budget = F.round(
        remaining_budget
        * try_divide(
            unsaturated_weight.over(running_window),
            unsaturated_weight.over(sibling_window),
        )
    ).cast("long")
    share = col("reached") - lag("reached", 1, 0).over(ordered_window)
    budget = when(is_saturated, capacity).otherwise(least(share, capacity))
    return nodes.withColumn("reached", cumulative_budget).withColumn("budget", budget)


def _hash_position(seed: int, epoch: Column) -> Column:
    return xxhash64(lit(seed), "identity", epoch)


def _compute_sampling_cutoffs(
    lengths: DataFrame, budgets: DataFrame, seed: int, hot_keys: HotKeys
) -> DataFrame:
    """Return each leaf's ``full_epochs`` and the ``last_position`` sampled in its partial epoch, or null if none."""
    epochs = budgets.select(
        "path",
        expr("budget div tokens").cast("int").alias("full_epochs"),
        (col("budget") % col("tokens")).alias("remainder"),
    )
    last_epoch = join_lookup(
        lengths, epochs.filter(col("remainder") > 0), ["path"], "inner", hot=hot_keys
    )
    last_epoch = last_epoch.withColumn(
        "position", _hash_position(seed, col("full_epochs"))
    )
    last_positions = (
        with_exclusive_prefix_sum(last_epoch, "path", "position", "tokens", "before")
        .filter(2 * col("before") + col("tokens") <= 2 * col("remainder"))
        .groupBy("path")
        .agg(F.max("position").alias("last_position"))
    )
    return epochs.drop("remainder").join(last_positions, "path", "left")
