"""Strict conversions from strings. Invalid input returns null instead of raising an error or being coerced."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"^[+-]?([0-9]++[.]?[0-9]*+|[.][0-9]++)([eE][+-]?[0-9]++)?\z"


def parse_as_sql(expression: str, data_type: str) -> str:
    """Return the SQL expression for :func:`parse_as`."""
    if data_type == "bigint":
        return f"try_cast(if({expression} RLIKE r'{_INTEGER_PATTERN}', {expression}, NULL) AS BIGINT)"
    if data_type == "double":
        number = f"try_cast({expression} AS DOUBLE)"
        return f"if({expression} RLIKE r'{_NUMBER_PATTERN}' AND abs({number}) < double('inf'), {number}, NULL)"
    return f"try_cast({expression} AS {data_type})"


def parse_as(expression: str, data_type: str) -> Column:
    """Parse a SQL string expression as ``data_type``, which can be any type that Spark can cast it to.

    A ``bigint`` must have no decimal point or exponent. A ``double`` must be a finite decimal number: unlike a
    cast, this rejects ``NaN``, ``1e999`` and ``5d``.
    """
    return expr(parse_as_sql(expression, data_type))
