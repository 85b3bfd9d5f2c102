"""Distributed prefix sums in hash order, for groups too large to sort in a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from siltflow.runtime.session import get_shuffle_partitions

_SLICES_PER_PARTITION = 4


def with_exclusive_prefix_sum(
    df: DataFrame, group_col: str, order_col: str, value_col: str, sum_col: str
) -> DataFrame:
    """Add ``sum_col``, the sum of ``value_col`` over preceding rows within ``group_col``, ordered by ``order_col``.

    ``order_col`` is a 64-bit hash, so its high bits split a group of any size into even slices. Rows are summed
    within their slice, and only a group's slice totals are shuffled to a single task. The result is independent
    of the number of slices. ``df`` is scanned twice, and ``group_col`` must not contain nulls.
    """
    slice_bits = (
        _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    sliced_df = df.withColumn("_slice", shiftright(order_col, 64 - slice_bits))

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - col(value_col)

    offsets_df = (
        sliced_df.groupBy(group_col, "_slice")
        .agg(F.sum(value_col).alias(value_col))
        .select(
            group_col,
            "_slice",
            sum_preceding(Window.partitionBy(group_col).orderBy("_slice")).alias(
                "_start"
            ),
        )
    )
    local_sum = sum_preceding(
        Window.partitionBy(group_col, "_slice").orderBy(order_col)
    )
    result_df = sliced_df.join(offsets_df, [group_col, "_slice"]).withColumn(
        sum_col, col("_start") + local_sum
    )
    return result_df.drop("_slice", "_start")
