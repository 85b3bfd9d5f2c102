"""Cast loosely typed columns to their target types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from siltflow.functions.json_types import quoted
from siltflow.functions.numbers import parse_as
from siltflow.functions.times import parse_timestamp


def select_and_cast(
    df: DataFrame, target_types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Select the columns in ``target_types`` and cast each to its type.

    A value that cannot be cast becomes null, so one bad record does not fail the load. With ``strict``,
    it raises an error instead.
    """
    source_types = dict(df.dtypes)
    return df.select(
        *[
            _cast_column(name, source_types[name], target_type, strict).alias(name)
            for name, target_type in target_types.items()
        ]
    )


def _cast_column(name: str, source_type: str, target_type: str, strict: bool) -> Column:
    original = col(name)
    if source_type == target_type:
        return original
    if target_type == "timestamp":
        converted = parse_timestamp(name)
    else:
        converted = (
            parse_as(quoted(name), target_type)
            if source_type == "string"
            else original.try_cast(target_type)
        )
    if not strict:
        return converted
    error_message = concat(
        lit(f"{name} is not a valid {target_type}: "), original.cast("string")
    )
    return coalesce(converted, when(original.isNotNull(), raise_error(error_message)))
