"""Order-dependent operations that avoid sorting an entire key or table in a single task.

Sampled rows serve as boundaries that range-partition the data into slices, each sorted by one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    broadcast,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    greatest,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from siltflow.operators.skew import SAMPLES_PER_PART, sample_hot_keys, sample_rows
from siltflow.runtime.session import get_shuffle_partitions

NEXT_COL = "_next"
SLICE_COL = "_slice"

# Spark numbers output files with five digits, so more would no longer sort by name.
_MAX_ORDERED_FILES = 50_000
_SAMPLES_PER_FILE = 100


class _RangeBoundaries:
    """A constant sorted array of range boundaries, a few per shuffle partition, collected from a single-value DataFrame."""

    def __init__(self, boundaries_df: DataFrame):
        arrow_table = boundaries_df.toArrow()
        values = arrow_table[0][0].values
        self.points = boundaries_df.sparkSession.createDataFrame(
            arrow_table, boundaries_df.schema
        ).scalar()
        self.count = len(values)
        self.some_coincide = any(first == second for first, second in pairwise(values))

    def with_slice(self, df: DataFrame, sort_key: Column) -> DataFrame:
        """Add ``SLICE_COL``, the number of boundaries at or before each row's sort key.

        Uses a binary search with one projection per step.
        """
        df = df.withColumns({"_point": sort_key, SLICE_COL: lit(0)})
        for bit in reversed(range(self.count.bit_length())):
            at_or_after_boundary = get(
                self.points, col(SLICE_COL) + ((1 << bit) - 1)
            ) <= col("_point")
            df = df.withColumn(
                SLICE_COL,
                col(SLICE_COL) + when(at_or_after_boundary, 1 << bit).otherwise(0),
            )
        return df.drop("_point")


def _collect_boundaries(sort_key: Column, stride: int) -> Column:
    """Build an aggregate that sorts the sampled sort keys and keeps every ``stride``-th one."""
    return F.filter(
        sort_array(collect_list(sort_key)), lambda _, index: (index + 1) % stride == 0
    ).alias("points")


def distinct_with_next(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate on ``keys`` and ``order_by``, compute ``aggregates`` over each group, and add ``NEXT_COL``.

    ``NEXT_COL`` is a struct of the key's next ``order_by`` values, or null, like a skew-safe ``lead``.
    Hot keys are split into slices identified by ``SLICE_COL``. A slice's exclusive upper boundary is the next
    value for its last row, so slices can be processed independently.
    """
    key = struct(*keys)
    position = struct(*order_by)
    sort_key = struct(key.alias("key"), position.alias("position"))
    boundaries = _sample_hot_key_boundaries(df, keys, sort_key)
    if boundaries is None:
        return _distinct_with_next_in_groups(
            df, keys, order_by, aggregates, many_copies=False
        ).withColumn(SLICE_COL, lit(0))
    with_next_df = _distinct_with_next_in_groups(
        boundaries.with_slice(df, sort_key),
        [*keys, SLICE_COL],
        order_by,
        aggregates,
        boundaries.some_coincide,
    )
    upper_bound = get(boundaries.points, col(SLICE_COL))
    return with_next_df.withColumn(
        NEXT_COL,
        coalesce(NEXT_COL, when(upper_bound["key"] == key, upper_bound["position"])),
    )


def with_max_as_of_time(
    df: DataFrame,
    facts_df: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    fact_time_col: str,
    value_col: str,
) -> DataFrame:
    """As-of join: add the maximum ``value_col`` in ``facts_df`` for each row's key at or before its timestamp.

    Rows and facts are unioned and sorted together to avoid join fan-out. Hot keys are split into slices, and the
    maximum of the preceding slices is carried forward into each one. Rows with a null timestamp get null.
    """
    valid_facts_df = facts_df.dropna(subset=[*keys, fact_time_col]).select(
        *keys, col(fact_time_col).alias("_time"), value_col
    )
    combined_df = df.withColumn("_time", col(row_time_col)).unionByName(
        valid_facts_df.dropna(subset=value_col), True
    )
    key = struct(*keys)
    is_row = col(value_col).isNull().alias("is_row")
    # The hash breaks ties so that many rows with the same timestamp can span several slices.
    position = struct("_time", is_row, F.hash(*df.columns).alias("hash"))
    sort_key = struct(key.alias("key"), position.alias("position"))
    boundaries = _sample_hot_key_boundaries(combined_df, keys, sort_key)
    sliced_df = (
        combined_df.withColumn(SLICE_COL, lit(0))
        if boundaries is None
        else boundaries.with_slice(combined_df, sort_key)
    )

    running_window = (
        Window.partitionBy(*keys, SLICE_COL)
        .orderBy("_time", is_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_max_df = sliced_df.withColumn(
        "_found", F.max(value_col).over(running_window)
    ).filter(col(value_col).isNull())
    if boundaries is None:
        return running_max_df.select(*df.columns, col("_found").alias(value_col))

    # Only the key at a boundary continues into the next slice, so one row is carried forward per boundary.
    boundaries_df = df.sparkSession.range(1).select(boundaries.points.alias("cuts"))
    boundary_keys_df = boundaries_df.select(posexplode("cuts.key")).toDF(
        SLICE_COL, "_key"
    )
    boundary_facts_df = (
        sliced_df.dropna(subset=value_col)
        .select(SLICE_COL, key.alias("_key"), value_col)
        .join(broadcast(boundary_keys_df), [SLICE_COL, "_key"])
    )
    slice_max_df = (
        boundary_facts_df.unionByName(boundary_keys_df, True)
        .groupBy(SLICE_COL, "_key")
        .agg(F.max(value_col).alias(value_col))
    )
    cumulative_max = F.max(value_col).over(
        Window.partitionBy("_key").orderBy(SLICE_COL)
    )
    carryover_df = slice_max_df.select(
        (col(SLICE_COL) + 1).alias("_into"), "_key", cumulative_max.alias("_handed")
    )
    joined_df = running_max_df.join(
        broadcast(carryover_df),
        (col(SLICE_COL) == col("_into")) & (key == col("_key")),
        "left",
    )
    return joined_df.select(*df.columns, greatest("_found", "_handed").alias(value_col))


def _sample_hot_key_boundaries(
    df: DataFrame, keys: Sequence[str], sort_key: Column
) -> _RangeBoundaries | None:
    hot_keys_df = sample_hot_keys(
        df, keys, _collect_boundaries(sort_key, SAMPLES_PER_PART)
    )
    if hot_keys_df is None:
        return None
    boundaries = _RangeBoundaries(
        hot_keys_df.agg(sort_array(flatten(collect_list("points"))).alias("points"))
    )
    return boundaries if boundaries.count else None


def _distinct_with_next_in_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
    many_copies: bool,
) -> DataFrame:
    """Compute :func:`distinct_with_next` within groups that are small enough for one task to sort.

    Takes one shuffle, or two if ``many_copies`` is set, which deduplicates rows before partitioning by group.
    """
    position = struct(*order_by)
    next_position = lead(position).over(
        Window.partitionBy(*group_cols).orderBy(*order_by)
    )
    if aggregates:
        input_df = df if many_copies else df.repartition(*group_cols)
        return (
            input_df.groupBy(*group_cols, *order_by)
            .agg(*aggregates)
            .withColumn(NEXT_COL, next_position)
        )
    sort_keys_df = df.select(*group_cols, *order_by)
    with_next_df = (
        sort_keys_df.distinct() if many_copies else sort_keys_df
    ).withColumn(NEXT_COL, next_position)
    return with_next_df.filter(~col(NEXT_COL).eqNullSafe(position))


def sort_with_row_number(
    df: DataFrame, order_by: Sequence[str], row_number_col: str
) -> DataFrame:
    """Sort globally, nulls first, and prepend a 1-based row number as ``row_number_col``.

    The output partitions are in order, so the written files sort by name. Spark's built-in range partitioning
    resamples its boundaries on every run. Fixed boundaries allow the slices to be counted in a separate pass,
    which avoids materializing the sorted rows.
    """
    spark = df.sparkSession
    # The input partition ID breaks ties so that many equal rows can span several slices.
    sort_key = struct(*order_by, spark_partition_id().alias("_origin"))
    sample_df = sample_rows(
        df, _SAMPLES_PER_FILE * min(get_shuffle_partitions(spark), _MAX_ORDERED_FILES)
    )
    boundaries = _RangeBoundaries(
        sample_df.select(sort_key.alias("_point")).agg(
            _collect_boundaries(col("_point"), _SAMPLES_PER_FILE)
        )
    )
    sliced_df = boundaries.with_slice(df, sort_key)

    # Only one row per slice is collected to the driver.
    slice_counts = dict(sliced_df.groupBy(SLICE_COL).count().collect())
    offsets = list(
        accumulate(
            (slice_counts.get(index, 0) for index in range(boundaries.count + 1)),
            initial=1,
        )
    )
    offsets_array = spark.createDataFrame(pa.table({"firsts": [offsets]})).scalar()

    # monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
    row_number = get(
        offsets_array, col(SLICE_COL)
    ) + monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    in_slice_range = col(row_number_col) < get(offsets_array, col(SLICE_COL) + 1)
    return (
        sliced_df.repartitionById(boundaries.count + 1, SLICE_COL)
        .sortWithinPartitions(*order_by)
        .withColumn(row_number_col, row_number)
        .filter(
            assert_true(
                in_slice_range, "the rows changed between counting and sorting them"
            ).isNull()
        )
        .select(row_number_col, *df.columns)
    )
