"""Data skew handling: detect hot keys and salt them to distribute their rows across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from siltflow.operators.sizes import get_row_count, is_small
from siltflow.runtime.session import get_shuffle_partitions

# The sample size depends on the number of shuffle partitions, not the data volume. This also bounds
# everything that is derived from the sample and broadcast.
_SAMPLES_PER_PARTITION = 32
# A key is hot once it has half an average partition's rows, and is split into parts of a quarter partition.
_HOT_KEY_MIN_SAMPLES = _SAMPLES_PER_PARTITION // 2
SAMPLES_PER_PART = _SAMPLES_PER_PARTITION // 4
# Below this fraction of the broadcast threshold, processing a table in one task is faster than sampling it.
_MIN_SPLIT_SIZE_RATIO = 0.4

_SALT_COUNT_COL = "_salts"


def sample_rows(rows: DataFrame, sample_size: int) -> DataFrame:
    """Return a uniform sample of approximately ``sample_size`` rows."""
    return rows.sample(sample_size / max(get_row_count(rows), sample_size), seed=0)


def sample_hot_keys(
    rows: DataFrame, keys: Sequence[str | Column], aggregate: Column
) -> DataFrame | None:
    """Return one row per hot key, with ``aggregate`` computed over its sampled rows. Null counts as a key.

    Returns None if the input is streaming or too small to need splitting. The sample only affects how rows
    are distributed across tasks, never query results.
    """
    if rows.isStreaming or is_small(rows, _MIN_SPLIT_SIZE_RATIO):
        return None
    return (
        sample_rows(
            rows, _SAMPLES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        )
        .groupBy(*keys)
        .agg(aggregate, count("*").alias("_samples"))
        .filter(col("_samples") >= _HOT_KEY_MIN_SAMPLES)
        .drop("_samples")
    )


class HotKeys:
    """The hot keys of one side of a join, sampled lazily on first use.

    If another join key already distributes the rows, pass it as ``spread_by``. Each key then gets only
    as many salts as its most frequent ``spread_by`` value needs.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], spread_by: Column | None = None
    ):
        self._rows = rows
        self._keys = list(keys)
        self._spread_by = spread_by

    @cached_property
    def salts(self) -> DataFrame | None:
        """The hot keys and their salt counts, or None if no key is hot."""
        salt_count = (
            ceil(count("*") / SAMPLES_PER_PART).cast("int").alias(_SALT_COUNT_COL)
        )
        if self._spread_by is None:
            hot_keys_df = sample_hot_keys(self._rows, self._keys, salt_count)
        else:
            hot_groups_df = sample_hot_keys(
                self._rows, [*self._keys, self._spread_by.alias("_spread")], salt_count
            )
            hot_keys_df = (
                None
                if hot_groups_df is None
                else hot_groups_df.groupBy(*self._keys).agg(
                    F.max(_SALT_COUNT_COL).alias(_SALT_COUNT_COL)
                )
            )
        if hot_keys_df is None:
            return None
        # Materialize on the driver so that both sides of a join see identical salt counts.
        arrow_table = hot_keys_df.toArrow()
        return (
            hot_keys_df.sparkSession.createDataFrame(arrow_table, hot_keys_df.schema)
            if arrow_table.num_rows
            else None
        )

    @property
    def key_schema(self) -> StructType:
        return self._rows.select(self._keys).schema

    def salted(
        self, skewed_df: DataFrame, other_df: DataFrame, salt_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Apply :func:`add_salt` to both sides, or return them unchanged if no key is hot."""
        return (
            (skewed_df, other_df)
            if self.salts is None
            else add_salt(skewed_df, other_df, self.salts, salt_col)
        )


def add_salt(
    skewed_df: DataFrame,
    other_df: DataFrame,
    salts_df: DataFrame | None,
    salt_col: str,
    min_salts: int | Column = 1,
    *hash_cols: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col`` to both sides of a join, given the :attr:`HotKeys.salts` of ``skewed_df``.

    Each key has at least ``min_salts`` salts. Rows in ``skewed_df`` are assigned one of them, and rows in ``other_df``
    are replicated once per salt, so adding the salt to the join key gives the same result as the unsalted join.

    The salt is derived from the input partition ID and any ``hash_cols``. This distributes even exact duplicates
    and, unlike a random salt, is deterministic across task retries.
    """
    key_aliases = (
        {}
        if salts_df is None
        else {key: f"_hot_{key}" for key in salts_df.drop(_SALT_COUNT_COL).columns}
    )
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    salt_count = (
        lit(min_salts)
        if salts_df is None
        else greatest(_SALT_COUNT_COL, lit(min_salts))
    )

    def with_salt(rows: DataFrame, salt_expr: Column) -> DataFrame:
        joined_df = (
            rows
            if salts_df is None
            else rows.join(
                broadcast(salts_df.withColumnsRenamed(key_aliases)),
                join_conditions,
                "left",
            )
        )
        return joined_df.withColumn(salt_col, salt_expr).drop(
            _SALT_COUNT_COL, *key_aliases.values()
        )

    salt_source = (
        F.hash(spark_partition_id(), *hash_cols) if hash_cols else spark_partition_id()
    )
    assigned_salt = pmod(salt_source, salt_count)
    exploded_salts = explode(sequence(lit(0), salt_count - 1))
    return with_salt(skewed_df, assigned_salt), with_salt(other_df, exploded_salts)
