"""Select the latest row per key, either overall or as of an earlier step."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, struct

from siltflow.operators.joins import join_lookup


def max_row_aggregates(*columns: str) -> dict[str, Column]:
    """Build aggregates that take each column from the group's maximum row, comparing columns left to right."""
    max_row = F.max(struct(*columns))
    return {name: max_row[name] for name in columns}


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate to one row per key, preserving the input columns. Every non-key column needs an aggregate."""
    return (
        rows.groupBy(*keys)
        .agg(*[column.alias(name) for name, column in aggregates.items()])
        .select(*rows.columns)
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with nulls ranked lowest.

    Ties are broken by the highest values of the remaining columns, in column order, so the result is
    deterministic. Partial aggregation shuffles only one row per key and input partition, regardless of skew.
    """
    tiebreaker_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    return aggregate_by(rows, keys, max_row_aggregates(*order_by, *tiebreaker_cols))


def with_max_as_of_step(
    rows: DataFrame,
    facts_df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the maximum ``value`` in ``facts_df`` for each row's key at or before its step.

    ``step_col`` is a coarse counter in both tables, such as the batch number. Facts are pre-aggregated to
    one row per key and step, which bounds the window size and join fan-out by the number of steps.
    """
    step_window = Window.partitionBy(*keys).orderBy(step_col)
    running_max_df = (
        facts_df.groupBy(*keys, step_col)
        .agg(F.max(value).alias(output_col))
        .select(
            *keys,
            col(step_col).alias("_from"),
            lead(step_col).over(step_window).alias("_until"),
            F.max(output_col)
            .over(step_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias(output_col),
        )
    )
    in_validity_range = (col(step_col) >= col("_from")) & (
        col("_until").isNull() | (col(step_col) < col("_until"))
    )
    return join_lookup(rows, running_max_df, keys, where=in_validity_range).drop(
        "_from", "_until"
    )
