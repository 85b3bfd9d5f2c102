"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from siltflow.operators.sizes import is_small
from siltflow.operators.skew import HotKeys
from siltflow.runtime.session import run_concurrently

_LEFT_SALT = "_left_salt"
_RIGHT_SALT = "_right_salt"


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    nulls_match: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a batch or streaming DataFrame to a lookup table that has one or a few rows per key.

    A small lookup table is broadcast. A larger one is shuffled, with the hot keys of ``df`` salted,
    because Spark's built-in skew handling skips joins whose other side is an aggregate, as most
    lookups are.

    Args:
        how: "left", "inner", "left_semi" or "left_anti".
        where: an additional join condition on non-key columns, whose names must differ between the sides.
        nulls_match: whether to compare keys with null-safe equality.
        hot: the hot keys of an upstream table of ``df`` that is cheaper to sample, on some or all of ``keys``.
    """
    if is_small(lookup_df):
        lookup_df = broadcast(lookup_df)
    else:
        df, lookup_df = (hot or HotKeys(df, keys)).salted(df, lookup_df, _LEFT_SALT)
    return _join_with_salts(df, lookup_df, keys, how, where, nulls_match)


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    where: Column,
    left_hot: HotKeys,
    right_hot: HotKeys,
) -> DataFrame:
    """Inner join two DataFrames that may both have duplicate keys, salting the hot keys of each side."""
    run_concurrently(left.sparkSession, lambda: left_hot.salts, lambda: right_hot.salts)
    left, right = left_hot.salted(left, right, _LEFT_SALT)
    right, left = right_hot.salted(right, left, _RIGHT_SALT)
    return _join_with_salts(left, right, keys, "inner", where, nulls_match=False)


def _join_with_salts(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
    nulls_match: bool,
) -> DataFrame:
    """Join on the keys and any salt columns, then drop the salts and the right side's key columns."""
    salt_cols = [
        salt_col for salt_col in (_LEFT_SALT, _RIGHT_SALT) if salt_col in left.columns
    ]
    right_aliases = {name: f"_twin_{name}" for name in (*keys, *salt_cols)}
    conditions = [
        col(name).eqNullSafe(col(alias)) if nulls_match else col(name) == col(alias)
        for name, alias in right_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *salt_cols, *right_aliases.values()
    )
