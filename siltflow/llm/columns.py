"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    inline,
    lit,
    regexp_replace,
    split,
    struct,
)

from siltflow.functions.json_types import quoted

_INPUT_COLUMN_PREFIX = "given:"


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    normalised_text = regexp_replace(coalesce(text, lit("")), r"[\x09-\x0D]", " ")
    return array_remove(split(normalised_text, " "), "")


def stash_input_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Add ``temp_columns`` and prefix the input columns to avoid name collisions."""
    return rows.select("*", *temp_columns.values()).toDF(
        *(_INPUT_COLUMN_PREFIX + name for name in rows.columns), *temp_columns
    )


def restore_input_columns(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the columns from :func:`stash_input_columns` and add ``result_columns``, replacing same-named ones."""
    input_names = {
        name: name.removeprefix(_INPUT_COLUMN_PREFIX)
        for name in rows.columns
        if name.startswith(_INPUT_COLUMN_PREFIX)
    }
    restored = [
        (
            name.lower()
            if name.lower() in result_columns
            else col(quoted(prefixed)).alias(name)
        )
        for prefixed, name in input_names.items()
    ]
    return rows.select(
        *restored,
        *(
            name
            for name in result_columns
            if name not in map(str.lower, input_names.values())
        ),
    )


def with_columns_evaluated_once(rows: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    Catalyst may inline an ordinary column into the lambda of an array function, which then recomputes it
    for every element. It never inlines generator output.
    """
    return rows.select(
        "*", inline(array(struct(*(expr.alias(name) for name, expr in exprs.items()))))
    )
