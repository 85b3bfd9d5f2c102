import random

from pyspark.sql.functions import col, lit

from siltflow.llm import jobs
from siltflow.llm.compression import fit_compression_model, score_quality
from tests.llm.corpora import prose
from tests.support import create_df


def junk(draw, words):
    """Generate synthetic low-quality text: uppercase words with trailing symbols."""
    return " ".join(
        word.upper() + draw.choice(["!!", "$$$", " |"])
        for word in prose(draw, words).split()
    )


def test_unseen_texts_are_scored_on_full_content(spark):
    rng = random.Random(0)
    labelled = [
        (make_text(rng, 100), quality)
        for make_text, quality in [(junk, 0), (prose, 1), (prose, None)] * 60
    ]
    model = fit_compression_model(
        create_df(spark, "text string, quality int", labelled)
    )
    assert max(model.score(junk(rng, 80)) for _ in range(20)) < 0.1
    assert min(model.score(prose(rng, 80)) for _ in range(20)) > 0.9
    assert model.score(f"{prose(rng, 20)} {junk(rng, 200)}") < 0.5


def test_scores_are_valid_for_edge_case_rows_and_few_or_no_labels(odd):
    for quality in (col("doc_id") % 2, lit(1)):
        model = fit_compression_model(
            odd.withColumn("quality", quality), sample_bytes=3000
        )
        assert (
            score_quality(odd, model).where("quality_score BETWEEN 0 AND 1").count()
            == odd.count()
        )
    assert (
        fit_compression_model(odd.withColumn("quality", lit(1)).limit(0)).score(
            "anything"
        )
        == 0.5
    )


def test_held_out_labels_are_predicted_with_calibrated_scores(spark, corpus):
    scored = jobs.compression_quality(spark, corpus).join(
        jobs.read_table(spark, corpus, "labels"), "doc_id"
    )
    held_out = scored.where("held_out").toArrow().to_pandas()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().mean() > 0.85
    assert abs(held_out.score.mean() - held_out.quality.mean()) < 0.05
