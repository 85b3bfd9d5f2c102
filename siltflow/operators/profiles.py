"""Data profiling: column statistics, heavy hitters and table comparisons."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    flatten,
    greatest,
    inline,
    least,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, FractionalType, StructType

from siltflow.operators.joins import join_lookup
from siltflow.runtime.scratch import checkpoint_to_parquet


def union_with_source_tag(tables: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union tables by column name, prepending the source table's name as ``tag_col``. Missing columns are null."""
    tagged_dfs = [
        df.select(lit(name).alias(tag_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def diff_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows whose occurrence counts differ between tables, with a count column named after each table."""
    columns = next(iter(tables.values())).columns
    counts = [count_if(col("_table") == name).alias(name) for name in tables]
    counts_df = union_with_source_tag(tables, "_table").groupBy(*columns).agg(*counts)
    return counts_df.filter(least(*tables) != greatest(*tables))


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's name, ordinal and type, with exact null and distinct counts, in a single pass."""
    column_stats = [
        struct(
            lit(column.name).alias("col_name"),
            lit(index + 1).alias("ordinal"),
            lit(column.dataType.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            count_if(col(f"c{index}").isNull()).alias("null_count"),
            count_distinct(f"c{index}").alias("distinct_count"),
        )
        for index, column in enumerate(rows.schema)
    ]
    renamed_df = rows.toDF(*[f"c{index}" for index in range(len(column_stats))])
    return renamed_df.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def profile_leaf_fields(rows: DataFrame) -> DataFrame:
    """Return field_name, data_type, value_count and distinct_count for each leaf field with a non-null value.

    Nested fields are named by their dotted path. Fields inside arrays are counted once per element.
    """
    leaf_ids: dict[tuple[str, str], int] = {}
    scalar_cells, array_cells = [], []
    for name, data_type, values, in_list in _iter_leaf_fields(
        struct("*"), rows.schema, (), in_list=False
    ):
        encode_cell = _make_cell_encoder(
            leaf_ids.setdefault((name, data_type.simpleString()), len(leaf_ids)),
            data_type,
        )
        # Spark evaluates higher-order functions without codegen, so use them only for fields inside arrays.
        if in_list:
            array_cells.append(coalesce(transform(values, encode_cell), array()))
        else:
            scalar_cells.append(encode_cell(values))
    cells = concat(
        array(*scalar_cells).cast("array<struct<leaf: int, value: string>>"),
        *array_cells,
    )
    labels = array(*(struct(*map(lit, label)) for label in leaf_ids))
    label = labels.cast("array<struct<field_name: string, data_type: string>>")[
        col("leaf")
    ]
    return (
        rows.select(inline(cells))
        .filter(col("leaf").isNotNull())
        .groupBy("leaf")
        .agg(
            count("*").alias("value_count"),
            count_distinct("value").alias("distinct_count"),
        )
        .withColumn("label", label)
        .select("label.*", "value_count", "distinct_count")
    )


def _iter_leaf_fields(
    values: Column, data_type: DataType, path: tuple[str, ...], in_list: bool
) -> Iterator[tuple[str, DataType, Column, bool]]:
    """Yield ``(name, type, value, in_list)`` for each leaf field. If ``in_list``, the value is an array of all its values."""
    if isinstance(data_type, ArrayType):
        yield from _iter_leaf_fields(
            flatten(array_compact(values)) if in_list else values,
            data_type.elementType,
            path,
            True,
        )
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_fields(
                values[field.name], field.dataType, (*path, field.name), in_list
            )
    else:
        yield ".".join(path), data_type, values, in_list


def _make_cell_encoder(leaf_id: int, data_type: DataType) -> Callable[[Column], Column]:
    """Return a function that encodes a value as a struct of leaf ID and string value. Nulls get a null ID."""

    def encode_cell(value: Column) -> Column:
        # Adding zero normalizes -0.0 to 0.0 so that they count as the same value.
        string_value = (
            value + 0 if isinstance(data_type, FractionalType) else value
        ).cast("string")
        return struct(
            when(value.isNotNull(), leaf_id).alias("leaf"), string_value.alias("value")
        )

    return encode_cell


def heavy_hitters(rows: DataFrame, column: str, share: float) -> DataFrame:
    """Return the values that make up at least ``share`` of a column's non-null rows, as value, rows, total_rows.

    A frequent-items sketch finds at most ``2 / share`` candidates, and a second pass counts only those.
    Neither pass shuffles more than that many rows per task.
    """
    values_df = rows.select(col(column).alias("value")).filter(col("value").isNotNull())
    (candidates,) = values_df.freqItems(["value"], share / 2).first()
    counts_df = values_df.groupBy(
        when(col("value").isin(candidates), col("value")).alias("value")
    ).agg(count("*").alias("rows"))
    return (
        counts_df.agg(
            collect_list(struct("value", "rows")).alias("candidates"),
            F.sum("rows").alias("total_rows"),
        )
        .select(inline("candidates"), "total_rows")
        .filter(col("value").isNotNull() & (col("rows") / col("total_rows") >= share))
    )


def find_duplicate_groups(
    rows: DataFrame, group_col: str, content_cols: Sequence[str], arrival_col: str
) -> DataFrame:
    """Find groups with the same multiset of rows as an earlier group. Returns ``group_col``, original, row_count.

    A group's fingerprint is its row count and the sums of two 64-bit row hashes. The sums are order-independent
    and partially aggregated before the shuffle, so a group of any size shuffles one row per task.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_inputs = [*content_cols, *[col(name).isNull() for name in content_cols]]
    hash_sums = {
        f"_sum_{seed}": F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(28, 0)"))
        for seed in (1, 2)
    }
    fingerprint_cols = ["row_count", *hash_sums]
    fingerprints_df = checkpoint_to_parquet(
        rows.groupBy(group_col).agg(
            F.min(arrival_col).alias(arrival_col),
            count("*").alias("row_count"),
            *[hash_sum.alias(name) for name, hash_sum in hash_sums.items()],
        )
    )
    originals_df = fingerprints_df.groupBy(*fingerprint_cols).agg(
        F.min(struct(arrival_col, group_col))[group_col].alias("original")
    )
    duplicates_df = join_lookup(
        fingerprints_df,
        originals_df,
        fingerprint_cols,
        "inner",
        where=col(group_col) != col("original"),
    )
    return duplicates_df.select(group_col, "original", "row_count")
