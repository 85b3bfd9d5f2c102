import random

import pytest

from siltflow.llm import jobs
from siltflow.llm.language import fit_language_model, identify_languages
from tests.llm.corpora import SYLLABLES, prose
from tests.support import create_df, collect_tuples


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labelled = [(prose(rng, 40, lang), lang) for lang in [*SYLLABLES] * 40] + [
        ("猫が好き", "ja"),
        ("", "xx"),
    ]
    return fit_language_model(create_df(spark, "text string, lang string", labelled))


def test_model_has_one_classifier_per_language_family(model):
    languages_by_family = {
        family: classifier.names for family, classifier in model.languages.items()
    }
    assert languages_by_family == {
        "germanic": ["de", "en", "nl"],
        "romance": ["es", "fr"],
        "only ja": ["ja"],
    }
    assert len(model.families.weights) == len(model.languages["germanic"].weights) == 3


def test_distinguishes_related_languages_in_short_unseen_texts(model):
    rng = random.Random(1)
    is_correct = [
        model.predict(prose(rng, 6, lang).upper())[0] == lang
        for lang in [*SYLLABLES] * 40
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_prediction_uses_full_text_and_mixed_languages_lower_confidence(model):
    rng = random.Random(2)
    french = prose(rng, 2000, "fr")
    german = prose(rng, 20_000, "de")
    assert model.predict(f"{french} {german}")[0] == "de"
    assert (
        model.predict(f"{french} {german[: len(french)]}")[1] < model.predict(german)[1]
    )


def test_texts_without_letters_are_undetermined(odd):
    predictions = identify_languages(odd, fit_language_model(odd))
    undetermined = predictions.filter("lang_pred = 'und'").select(
        "doc_id", "lang_score"
    )
    assert dict(collect_tuples(undetermined)) == dict.fromkeys(
        [100, 101, 102, 103], 0.0
    )
    assert (
        predictions.filter(
            "lang_pred = coalesce(lang, 'en') AND lang_score BETWEEN 0.5 AND 1"
        ).count()
        == odd.count() - 4
    )


def test_model_fitted_on_empty_input_predicts_undetermined(odd):
    assert fit_language_model(odd.limit(0)).predict("words") == ("und", 0.0)


def test_held_out_documents_are_classified_accurately(spark, corpus):
    predictions = jobs.predicted_languages(spark, corpus).join(
        jobs.read_table(spark, corpus, "documents"), "doc_id"
    )
    count, accuracy = (
        predictions.filter("held_out")
        .selectExpr("count(*)", "avg(int(lang = lang_pred))")
        .first()
    )
    assert count > 250 and accuracy > 0.98
