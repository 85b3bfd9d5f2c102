import pytest
from pyspark.sql.functions import expr

from siltflow.functions.json_types import (
    widen_type,
    to_parquet_compatible_type,
    string_literal_sql,
    value_type,
)


@pytest.mark.parametrize(
    ("old", "new", "stored", "expected"),
    [
        ("BIGINT", "DECIMAL(2,1)", False, "double"),
        ("BIGINT", "DECIMAL(2,1)", True, None),
        ("DOUBLE", "BIGINT", True, "double"),
        ("STRING", "BIGINT", False, None),
        (
            "ARRAY<VOID>",
            "ARRAY<OBJECT<a: VOID, `OBJECT<`: STRING>>",
            False,
            "array<struct<a:variant,OBJECT<:string>>",
        ),
        (
            "OBJECT<b: BIGINT>",
            "OBJECT<a: OBJECT<>>",
            True,
            "struct<b:bigint,a:variant>",
        ),
        ("OBJECT<a: BIGINT>", "OBJECT<A: BIGINT>", True, None),
    ],
)
def test_widens_type_only_if_stored_values_are_unchanged(
    spark, old, new, stored, expected
):
    widened = widen_type(value_type(old), value_type(new), stored)
    assert (
        None if widened is None else to_parquet_compatible_type(widened).simpleString()
    ) == expected


def test_string_literal_round_trips_special_characters(spark):
    text = "it's a \\ and ${spark.app.name}\n%_"
    assert spark.sql(f"SELECT {string_literal_sql(text)}").select(
        "*", expr(string_literal_sql(text))
    ).first() == (text, text)
