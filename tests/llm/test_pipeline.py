"""End-to-end tests for the corpus pipeline. The injected email address and duplicates are synthetic."""

import pytest
from pyspark.sql.functions import col, concat, lit, when

import corpus_pipeline
from siltflow.llm.tokenizing import PieceModel, decode_ids
from siltflow.runtime.scratch import checkpoint_to_parquet
from tests.llm.corpora import DOCUMENT_SCHEMA
from tests.support import assert_same_rows, create_df, collect_tuples
from tests.test_retries import inject_one_time_task_failure


@pytest.fixture(scope="module")
def given(odd):
    suffixes = {2: " edow", 4: " to someone@mail.example"}
    near_duplicate = odd.filter("doc_id = 2").withColumns(
        {"doc_id": lit(200), "text": concat("text", lit(suffixes[2]))}
    )
    text = when(col("doc_id") == 4, concat("text", lit(suffixes[4]))).otherwise(
        col("text")
    )
    return odd.withColumn("text", text).union(near_duplicate)


@pytest.fixture(scope="module")
def results(spark, given):
    docs, results = given, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = checkpoint_to_parquet(stage(spark, docs, ""))
    return results


def collect_doc_ids(docs):
    return {doc_id for (doc_id,) in collect_tuples(docs.select("doc_id"))}


def test_intermediate_stages_preserve_input_columns(odd, results):
    *intermediate_dfs, _ = results.values()
    assert all(docs.dtypes == odd.dtypes for docs in intermediate_dfs)
    assert collect_tuples(
        intermediate_dfs[-1].select("row", "lang_pred", "domain", "epoch").distinct()
    ) == [("the caller's",) * 4]


def test_filters_drop_unidentified_languages_then_duplicates(results):
    assert collect_doc_ids(results["language_id"]) == {
        *range(20),
        None,
        104,
        105,
        106,
        200,
    }
    assert results["language_id"].filter("doc_id = 104").first().lang == "en"
    assert collect_doc_ids(results["near_duplicates"]) == {*range(20), None, 104, 105}


def test_pii_stage_redacts_email_and_preserves_other_text(results):
    before, after = (
        dict(collect_tuples(results[name].select("doc_id", "text")))
        for name in ("near_duplicates", "pii")
    )
    assert after == before | {4: before[4].replace("someone@mail.example", "[EMAIL]")}
    assert results["pii"].filter("n_chars != length(text)").isEmpty()


def test_token_ids_decode_to_mixing_stage_output(results):
    mixed = results["mixing"].select("doc_id", "text")
    assert mixed.count() > mixed.distinct().count()
    assert_same_rows(
        decode_ids(results["sentencepiece"], PieceModel()).select("doc_id", "text"),
        mixed,
    )


def test_stages_are_deterministic_under_task_retries(spark, given, results):
    for (name, stage), docs in zip(corpus_pipeline.STAGES, [given, *results.values()]):
        renamed = docs.toDF(*(f"column_{i}" for i in range(len(docs.columns))))
        assert_same_rows(
            stage(spark, inject_one_time_task_failure(renamed).toDF(*docs.columns), ""),
            results[name],
        )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_df(spark, DOCUMENT_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
