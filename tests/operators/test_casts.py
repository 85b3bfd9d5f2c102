import pytest
from pyspark.errors import PySparkException

from siltflow.operators.casts import select_and_cast
from tests.support import utc_time, create_df, collect_tuples

SCHEMA = "unused int, id string, time string, amount bigint"
TYPES = {"amount": "double", "id": "bigint", "time": "timestamp"}


def test_invalid_values_cast_to_null_without_dropping_rows(spark):
    df = create_df(
        spark, SCHEMA, [(0, "7", "2025-03-08T01:00:00", 5), (0, "7.5", "soon", 6)]
    )
    typed = select_and_cast(df, TYPES)
    assert typed.dtypes == list(TYPES.items())
    assert collect_tuples(typed) == [(5.0, 7, utc_time(1)), (6.0, None, None)]


def test_strict_mode_raises_on_invalid_value_but_allows_nulls(spark):
    null_df = create_df(spark, SCHEMA, [(0, None, None, None)])
    invalid_df = create_df(spark, SCHEMA, [(0, "7", "soon", 5)])
    assert collect_tuples(select_and_cast(null_df, TYPES, strict=True)) == [
        (None, None, None)
    ]
    with pytest.raises(PySparkException, match="time is not a valid timestamp: soon"):
        select_and_cast(invalid_df, TYPES, strict=True).collect()
