import numpy as np
import pytest
from pyspark.sql.functions import lit

from siltflow.llm.training import balanced_sample, fit_logistic, sigmoid
from tests.support import collect_tuples


def test_balanced_sample_is_capped_per_class_deduplicated_and_independent_of_partitioning(
    spark,
):
    df = spark.range(9000).selectExpr(
        "int(id < 30) AS label", "string(if(id > 6000, 6000, id)) AS text"
    )
    sample = sorted(collect_tuples(balanced_sample(df, 100, lit(1))))
    assert [
        sum(label == target_label for label, _, _ in sample) for target_label in (0, 1)
    ] == [50, 30]
    assert len({text for _, text, _ in sample}) == 80
    assert (
        sorted(collect_tuples(balanced_sample(df.repartition(3), 100, lit(1))))
        == sample
    )


def test_logistic_regression_recovers_true_weights():
    features = np.random.default_rng(0).standard_normal((500, 3))
    assert fit_logistic(
        features, sigmoid(features @ [2.0, -1.0, 0.0])
    ) == pytest.approx([2, -1, 0], abs=1e-3)
