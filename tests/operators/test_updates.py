from pyspark.sql.functions import col

from siltflow.operators.updates import update_where
from tests.support import create_df, collect_tuples


def test_assignments_use_pre_update_values_and_preserve_column_types(spark):
    df = create_df(spark, "a int, b bigint", [(1, 2), (5, 6), (None, 7)])
    swapped = update_where(df, col("a") < 3, {"a": col("b"), "b": col("a")})
    assert swapped.dtypes == df.dtypes
    assert collect_tuples(swapped) == [(2, 1), (5, 6), (None, 7)]
