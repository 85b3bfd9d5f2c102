import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from siltflow.llm import jobs, jobs_sql
from siltflow.llm.quality_rules import QualityRules, apply_quality_rules, fit_log_ratios
from tests.llm.corpora import make_documents, run_sql
from tests.support import assert_same_rows, get_executed_plan, collect_tuples

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "A\n", "\n", "\r\n", "\x0b", "\xa0", "#|", "😀"]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)),
    ]
    metrics = apply_quality_rules(make_documents(spark, texts), [0.0]).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_same_rows(
        metrics,
        [(doc_id, *reference_metrics(text or "")) for doc_id, text in enumerate(texts)],
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    trusted = ["the cat sat"] * 30
    raw = ["the cat sat"] * 40 + ["buy now buy", "the cat"] * 30

    def extract_ngrams(text):
        return [*text.split(), *pairwise(text.split())]

    trusted_counts, raw_counts = (
        Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for texts in (trusted, raw)
    )
    scale = trusted_counts.total() / raw_counts.total()
    ngram_scores = {
        ngram: math.log((trusted_counts[ngram] + 10) / (count * scale + 10))
        for ngram, count in raw_counts.items()
    }
    expected = {
        text: sum(map(ngram_scores.get, extract_ngrams(text)))
        / len(extract_ngrams(text))
        for text in raw
    }

    log_ratios = fit_log_ratios(
        make_documents(spark, raw), make_documents(spark, trusted)
    )
    scored = apply_quality_rules(
        make_documents(spark, list(expected)), log_ratios, QualityRules(min_words=3)
    )
    assert dict(collect_tuples(scored.select("text", "log_ratio"))) == pytest.approx(
        expected, abs=1e-3
    )
    assert collect_tuples(scored.filter("kept").select("text")) == [("the cat sat",)]


def test_quality_filter_avoids_repeated_splits_and_python_udfs(odd):
    scored = apply_quality_rules(odd, [0.0])
    assert get_executed_plan(scored.filter("kept")).count(
        "split("
    ) == get_executed_plan(scored).count("split(")
    assert not re.search("Python|Arrow", get_executed_plan(scored))


def test_only_base_rules_apply_when_trusted_corpus_is_empty(odd):
    scored = apply_quality_rules(odd, fit_log_ratios(odd, odd.limit(0), buckets=64))
    assert_same_rows(
        scored.filter("NOT kept").select("doc_id"),
        [(100,), (101,), (102,), (103,), (105,)],
    )
    assert (
        apply_quality_rules(
            odd.limit(0), fit_log_ratios(odd.limit(0), odd.limit(0), buckets=4)
        ).collect()
        == []
    )


def test_quality_job_matches_sql_metrics_and_keeps_high_quality_documents(
    spark, corpus
):
    scored = jobs.rule_verdicts(spark, corpus)
    assert_same_rows(
        scored.drop("kept", "log_ratio"), run_sql(corpus, jobs_sql.TEXT_METRICS_SQL)
    )
    labelled = scored.filter("NOT base_failed").join(
        jobs.read_table(spark, corpus, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.3


def test_keeps_high_quality_held_out_documents(spark, corpus):
    docs, labels = (
        jobs.read_table(spark, corpus, name) for name in ("documents", "labels")
    )
    trusted = docs.join(
        labels.filter("quality = 1").filter(~jobs.is_held_out()), "doc_id", "left_semi"
    )
    scored = apply_quality_rules(
        docs.filter(jobs.is_held_out()), fit_log_ratios(docs, trusted)
    )
    labelled = scored.filter("NOT base_failed").join(labels, "doc_id")
    keep_rates = dict(
        labelled.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.3
