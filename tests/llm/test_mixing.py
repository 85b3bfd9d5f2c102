from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from siltflow.llm import jobs
from siltflow.llm.mixing import MixLevel, MixConfig, allocate_leaf_budgets, mix
from tests.support import create_df, collect_tuples

LEVELS = (
    MixLevel("domain", {"news": 3, "spam": 0}),
    MixLevel("lang", {"en": 2, "web/en": 4}),
    MixLevel("source"),
)


def compute_budgets(spark, leaves, total_tokens):
    leaves_df = create_df(
        spark,
        "path array<string>, tokens long",
        [(path.split("/"), size) for path, size in leaves.items()],
    )
    return {
        "/".join(path): budget
        for path, _, budget in collect_tuples(
            allocate_leaf_budgets(leaves_df, MixConfig(LEVELS, total_tokens))
        )
    }


def test_unused_budget_is_reallocated_to_siblings_first(spark):
    leaves = {
        "news/en/a": 50,
        "news/en/b": 9000,
        "news/de/c": 9000,
        "web/en/d": 9000,
        "web/de/e": 9000,
        "spam/en/f": 9,
    }
    assert compute_budgets(spark, leaves, 1200) == dict(
        zip(leaves, [50, 550, 300, 240, 60, 0])
    )
    assert compute_budgets(spark, leaves | {"news/en/b": 150}, 1200) == dict(
        zip(leaves, [50, 150, 700, 240, 60, 0])
    )
    reduced_leaves = leaves | {"news/en/b": 150, "news/de/c": 99}
    assert compute_budgets(spark, reduced_leaves, 1200) == dict(
        zip(leaves, [50, 150, 99, 721, 180, 0])
    )
    assert compute_budgets(spark, reduced_leaves, 10**15) == reduced_leaves | {
        "spam/en/f": 0
    }


def test_leaf_samples_full_epochs_then_prefix_closest_to_budget(spark, as_if_large):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "'' AS text", "if(id < 100, 'small', 'hot') AS source"
    )
    config = MixConfig([MixLevel("source")], total_tokens=2400, max_epochs=3, seed=5)
    token_count = col("doc_id") % 9 + 1

    def collect_sample(config, df=docs):
        return sorted(
            collect_tuples(
                mix(df, config, token_count).select(
                    "source", "epoch", "position", "doc_id"
                )
            )
        )

    expected, cumulative_tokens = [], Counter()
    for row in collect_sample(replace(config, total_tokens=10**9)):
        source, tokens = row[0], row[3] % 9 + 1
        expected += [row] * (cumulative_tokens[source] + tokens / 2 <= 1200)
        cumulative_tokens[source] += tokens
    assert collect_sample(config, docs.repartition(3)) == expected
    assert {row[:2] for row in expected} == {
        ("hot", 0),
        ("small", 0),
        ("small", 1),
        ("small", 2),
    }
    ids_by_epoch = [
        [row[3] for row in expected if row[:2] == ("small", epoch)] for epoch in (0, 1)
    ]
    assert ids_by_epoch[0] != ids_by_epoch[1] and sorted(ids_by_epoch[0]) == sorted(
        ids_by_epoch[1]
    ) == list(range(100))


def test_edge_case_rows_are_sampled_unless_they_have_no_words(odd):
    config = MixConfig([MixLevel("lang"), MixLevel("source")])
    sample_counts = Counter(
        doc_id
        for (doc_id,) in collect_tuples(
            mix(odd, config).filter("path = tokens").select("doc_id")
        )
    )
    assert sample_counts == Counter([0, *range(20), None, 103, 104, 105, 106])
    assert mix(odd.limit(0), config).collect() == []


def test_rejects_invalid_mix_config():
    with pytest.raises(ValueError, match="weights of lang"):
        MixLevel("lang", {"en": -1})
    with pytest.raises(ValueError, match="epochs"):
        MixConfig(LEVELS, max_epochs=0)


def test_training_mix_matches_domain_weights(spark, corpus):
    word_counts = Counter()
    for domain, text in collect_tuples(
        jobs.training_mix(spark, corpus).select("domain", "text")
    ):
        word_counts[domain] += len(text.split())
    shares = {
        domain: count / word_counts.total() for domain, count in word_counts.items()
    }
    assert shares == pytest.approx(jobs.TRAINING_MIX.levels[0].weights, abs=0.015)
