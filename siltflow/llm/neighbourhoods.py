"""Exact verification of Jaccard join candidates, given as rows of ``neighbourhood``, ``doc_id``, ``shingles``.

Most neighbourhoods fit in one block. Larger ones are hash-partitioned into blocks, and each tile (a pair of blocks)
is processed by one task. When only connectivity is needed, two exact pruning rules eliminate most tiles: members with
too many unique shingles cannot match, and members that are already connected need not be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from siltflow.llm.partenum import PartEnum, find_component_roots, overlap_matrix
from siltflow.operators.joins import join_lookup
from siltflow.operators.skew import HotKeys
from siltflow.runtime.scratch import staged

_KEY = "neighbourhood"
# A block counts as full at this many members regardless of their size, which bounds a tile's overlap matrix.
_MEMBERS_PER_BLOCK = 1024


def find_similar_pairs(
    members: DataFrame, scheme: PartEnum, block_shingles: int
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``similarity`` for all similar pairs within each neighbourhood."""

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        overlaps = _compute_overlaps(tile)
        left, right = np.nonzero(scheme.linked(overlaps) & (ids[:, None] < ids))
        union_sizes = (
            overlaps[left, left] + overlaps[right, right] - overlaps[left, right]
        )
        return pa.table(
            {
                "left_id": ids[left],
                "right_id": ids[right],
                "similarity": overlaps[left, right] / union_sizes,
            }
        )

    tiles = _group_into_tiles(
        members.withColumn("settled", lit(False)),
        block_shingles,
        HotKeys(members, [_KEY]),
    )
    pairs = tiles.applyInArrow(
        find_tile_pairs, "left_id long, right_id long, similarity double"
    )
    return pairs.groupBy("left_id", "right_id").agg(
        F.max("similarity").alias("similarity")
    )


@contextmanager
def spanning_links(
    members: DataFrame, scheme: PartEnum, block_shingles: int
) -> Iterator[DataFrame]:
    """Yield (``doc_id``, ``root``) edges that form the same connected components as :func:`find_similar_pairs`."""
    hot_keys = HotKeys(members, [_KEY])
    with ExitStack() as stack:
        block_usage = members.groupBy(_KEY).agg(
            F.sum(_block_fraction(block_shingles)).alias("fill")
        )
        large_groups = stack.enter_context(
            staged(
                block_usage.filter(col("fill") > 1).select(
                    _KEY, ceil("fill").alias("blocks")
                )
            )
        )
        to_compare = join_lookup(
            members, large_groups, [_KEY], "left_anti", hot=hot_keys
        ).withColumn("settled", lit(False))
        block_edges = []
        if not large_groups.isEmpty():
            large_group_members = join_lookup(
                members, large_groups, [_KEY], "inner", hot=hot_keys
            )
            large_group_members = stack.enter_context(
                staged(_prune_by_unique_shingles(large_group_members, scheme))
            )
            large_group_members = stack.enter_context(
                staged(_link_to_anchors(large_group_members, scheme, hot_keys))
            )
            to_compare = to_compare.unionByName(large_group_members.drop("root"))
            block_edges.append(large_group_members.select("doc_id", "root"))

        def find_tile_roots(tile: pa.Table) -> pa.Table:
            return pa.table(
                {"doc_id": tile["doc_id"], "root": _find_component_roots(tile, scheme)}
            )

        edges = _group_into_tiles(to_compare, block_shingles, hot_keys).applyInArrow(
            find_tile_roots, "doc_id long, root long"
        )
        yield edges.union(*block_edges) if block_edges else edges


def _block_fraction(block_shingles: int) -> Column:
    """Return the fraction of a block that a member occupies."""
    return greatest(
        least(size("shingles") / block_shingles, lit(1.0)), lit(1 / _MEMBERS_PER_BLOCK)
    )


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks)


def _compute_overlaps(tile: pa.Table) -> np.ndarray:
    shingle_sets = tile["shingles"].combine_chunks()
    return overlap_matrix(
        shingle_sets.flatten().to_numpy(), shingle_sets.value_lengths().to_numpy()
    )


def _find_component_roots(tile: pa.Table, scheme: PartEnum) -> np.ndarray:
    """For each member of a tile, return the id of the first member of its connected component."""
    return tile["doc_id"].to_numpy()[
        find_component_roots(scheme.linked(_compute_overlaps(tile)))
    ]


def _group_into_tiles(
    members: DataFrame, block_shingles: int, hot_keys: HotKeys
) -> GroupedData:
    """Group members so that every pair in a neighbourhood shares a tile, unless both are ``settled``."""
    is_settled = col("settled")
    block_fraction = _block_fraction(block_shingles)
    block_counts = members.groupBy(_KEY).agg(
        ceil(F.sum(when(is_settled, 0).otherwise(block_fraction))).alias("open_blocks"),
        ceil(F.sum(when(is_settled, block_fraction).otherwise(0))).alias(
            "settled_blocks"
        ),
    )
    open_blocks = col("open_blocks")
    settled_blocks = col("settled_blocks")
    block = col("block")
    partner_blocks = sequence(
        lit(0),
        when(is_settled, open_blocks).otherwise(open_blocks + settled_blocks) - 1,
    )
    return (
        join_lookup(
            members, block_counts.filter(open_blocks > 0), [_KEY], "inner", hot=hot_keys
        )
        .withColumn(
            "block",
            when(is_settled, open_blocks + _assign_block(settled_blocks)).otherwise(
                _assign_block(open_blocks)
            ),
        )
        .withColumn("partner", explode(partner_blocks))
        .filter((block != col("partner")) | (open_blocks + settled_blocks == 1))
        .select(
            _KEY,
            "doc_id",
            "shingles",
            sort_array(array(block, "partner")).alias("tile"),
        )
        .groupBy(_KEY, "tile")
    )


def _prune_by_unique_shingles(members: DataFrame, scheme: PartEnum) -> DataFrame:
    """Add ``own``, the number of shingles unique to each member, and drop members with too many to meet the threshold."""
    sized_members = members.withColumns(
        {"size": size("shingles").cast("long"), "digest": xxhash64("shingles")}
    )
    doc_frequencies = (
        sized_members.select(
            _KEY, "doc_id", "digest", explode("shingles").alias("shingle")
        )
        .groupBy(_KEY, "shingle")
        .agg(
            count("*").alias("holders"),
            F.min("doc_id").alias("doc_id"),
            F.min("digest").alias("digest"),
        )
    )
    unique_counts = (
        doc_frequencies.filter(col("holders") == 1)
        .groupBy(_KEY, "doc_id", "digest")
        .agg(count("*").alias("own"))
    )
    members_with_counts = sized_members.join(
        unique_counts, [_KEY, "doc_id", "digest"], "left"
    ).fillna(0, "own")
    numerator, denominator = scheme.threshold.as_integer_ratio()
    return members_with_counts.filter(
        denominator * (col("size") - col("own")) >= numerator * col("size")
    )


def _link_to_anchors(
    members: DataFrame, scheme: PartEnum, hot_keys: HotKeys
) -> DataFrame:
    """Find connected components per block, after replicating each neighbourhood's anchor to all of its blocks.

    The anchor is the member with the lowest fraction of unique shingles. Returns the members with their component
    ``root``, marking those connected to the anchor as ``settled``.
    """
    # Two members differ by at least their unique shingles, so they can only match if their slacks sum to 0 or more.
    numerator, denominator = scheme.threshold.as_integer_ratio()
    slack = (denominator - numerator) * col("size") - (denominator + numerator) * col(
        "own"
    )
    anchors = members.groupBy(_KEY).agg(
        min_by("doc_id", struct(col("own") / col("size"), "doc_id")).alias("anchor"),
        F.max(slack).alias("most_slack"),
    )

    def find_block_components(block: pa.Table) -> pa.Table:
        block = block.sort_by([("is_anchor", "descending")])
        roots = _find_component_roots(block, scheme)
        block_members = block.select([_KEY, "doc_id", "shingles"]).append_column(
            "root", pa.array(roots)
        )
        return block_members.append_column(
            "settled", pa.array(roots == roots[0])
        ).filter(block["at_home"])

    assigned_block = _assign_block(col("blocks"))
    all_blocks = sequence(lit(0), col("blocks") - 1)
    return (
        join_lookup(members, anchors, [_KEY], "inner", hot=hot_keys)
        .filter(slack + col("most_slack") >= 0)
        .withColumn("is_anchor", col("doc_id") == col("anchor"))
        .withColumn(
            "block",
            explode(
                when(col("is_anchor"), all_blocks).otherwise(array(assigned_block))
            ),
        )
        .select(
            _KEY,
            "block",
            "doc_id",
            "shingles",
            "is_anchor",
            (col("block") == assigned_block).alias("at_home"),
        )
        .groupBy(_KEY, "block")
        .applyInArrow(
            find_block_components,
            f"{_KEY} long, doc_id long, shingles array<long>, root long, settled boolean",
        )
    )
