"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed character n-grams. An SVM that only
has to separate two related languages can concentrate its weights on the few n-grams that distinguish them.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, posexplode

from siltflow.llm.columns import stash_input_columns, restore_input_columns
from siltflow.llm.training import balanced_sample, fit_logistic, smoothed_targets
from siltflow.llm.workers import map_texts
from siltflow.operators.sizes import repartition_if_small
from siltflow.runtime.scratch import staged

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any other language is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_FEATURE_BITS = 12
_MAX_NGRAM_LENGTH = 3
_HASH_FACTOR = np.uint32(0x9E3779B1)
_OTHER, _MARK, _LETTER = range(3)
# Augment each sampled text with an excerpt of up to this many words, so that training also covers short texts.
_EXCERPT_WORDS = 8
# Hold out every fifth sampled text from SVM training to calibrate margins into probabilities.
_CALIBRATION_INTERVAL = 5
_SVM_COST, _SVM_EPOCHS = 1.0, 10
# Training profiles are serialized as 16-bit multiples of this step.
_QUANTIZATION_STEP = np.float32(2**-15)


@cache
def _build_character_classes() -> np.ndarray:
    class_by_category = {"L": _LETTER, "M": _MARK}
    char_classes = (
        class_by_category.get(unicodedata.category(chr(code_point))[0], _OTHER)
        for code_point in range(sys.maxunicode + 1)
    )
    return np.fromiter(char_classes, np.uint8)


def _compute_ngram_profile(text: str) -> np.ndarray | None:
    """Return the square roots of hashed character n-gram frequencies (a unit vector), or None if there are no letters."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    char_classes = _build_character_classes()[code_points]
    if char_classes.max() != _LETTER:
        return None
    in_word = char_classes != _OTHER
    code_points = np.where(in_word, code_points, np.uint32(ord(" ")))[
        in_word | np.append(True, in_word[:-1])
    ]
    ngram_hashes = [code_points * _HASH_FACTOR]
    for length in range(1, _MAX_NGRAM_LENGTH):
        ngram_hashes.append(
            ((ngram_hashes[-1] ^ (ngram_hashes[-1] >> 15))[:-1] + code_points[length:])
            * _HASH_FACTOR
        )
    buckets = np.concatenate(ngram_hashes) >> (32 - _FEATURE_BITS)
    return np.sqrt(
        np.bincount(buckets, minlength=1 << _FEATURE_BITS).astype(np.float32)
        / len(buckets)
    )


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One-vs-one SVMs for all pairs of ``names``, scaled to output the log odds of the first class in each pair."""

    names: Sequence[str]
    weights: np.ndarray

    def winner(self, profile: np.ndarray) -> tuple[str, float]:
        """Return the most likely class and its probability, using pairwise coupling (Price et al. 1994)."""
        odds_against = [0.0] * len(self.names)
        pairwise_odds = np.exp(np.clip(self.weights @ profile, -50, 50)).tolist()
        for (first, second), odds in zip(
            combinations(range(len(self.names)), 2), pairwise_odds
        ):
            odds_against[first] += 1 / odds
            odds_against[second] += odds
        min_odds_against, name = min(zip(odds_against, self.names))
        return name, 1 / (1 + min_odds_against)


@dataclass(frozen=True)
class LanguageModel:
    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, text: str) -> tuple[str, float]:
        profile = _compute_ngram_profile(text)
        if profile is None or not self.languages:
            return UNDETERMINED, 0.0
        family, family_prob = self.families.winner(profile)
        language, language_prob = self.languages[family].winner(profile)
        return language, family_prob * language_prob


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    sample_size: int = 4000,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows where either is missing or the text has no letters.

    Uses at most ``sample_size`` distinct texts, balanced across languages. Each SVM is trained in its own task,
    which holds 16 KB per text in its two classes. Only the weights are collected to the driver.
    """
    sample = balanced_sample(
        labelled_docs.select(col("lang").alias("label"), "text"), sample_size, lit(1)
    )
    profiles = map_texts(
        labelled_docs.sparkSession,
        _encode_training_profiles,
        "array<binary>",
        col("text"),
    )
    examples = sample.withColumn("views", profiles).select(
        "label", "draw", posexplode("views").alias("view", "profile")
    )

    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    with staged(examples) as examples:
        languages_by_family = defaultdict(list)
        for (language,) in sorted(examples.select("label").distinct().collect()):
            languages_by_family[
                family_by_language.get(language, f"only {language}")
            ].append(language)
        # For each classifier, map its class names to the languages that make up each class.
        family_classes = {
            family: tuple(languages_by_family[family])
            for family in sorted(languages_by_family)
        }
        language_classes = {
            family: {language: (language,) for language in languages_by_family[family]}
            for family in languages_by_family
        }
        class_pairs = [
            pair
            for classes in (family_classes, *language_classes.values())
            for pair in combinations(classes.values(), 2)
        ]
        weights_by_pair = dict(
            zip(class_pairs, _fit_pairwise_svms(examples, class_pairs))
        )

    def build_classifier(classes: Mapping[str, tuple[str, ...]]) -> OneVsOneClassifier:
        weights = np.array(
            [weights_by_pair[pair] for pair in combinations(classes.values(), 2)],
            np.float32,
        )
        return OneVsOneClassifier(
            list(classes), weights.reshape(-1, 1 << _FEATURE_BITS)
        )

    return LanguageModel(
        build_classifier(family_classes),
        {
            family: build_classifier(classes)
            for family, classes in language_classes.items()
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``lang_score`` to ``docs``, using the full ``text`` as the only input.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no languages.
    Ties are broken alphabetically.
    """
    prediction = map_texts(
        docs.sparkSession,
        model.predict,
        "lang_pred string, lang_score double",
        col("text"),
    )
    return restore_input_columns(
        stash_input_columns(repartition_if_small(docs), guess=prediction).select(
            "*", "guess.*"
        ),
        "lang_pred",
        "lang_score",
    )


def _encode_training_profiles(text: str) -> list[bytes]:
    words = text.split()
    middle = len(words) // 2
    excerpt = " ".join(words[middle : middle + 1 + len(text) % _EXCERPT_WORDS])
    profiles = (
        profile
        for profile in map(_compute_ngram_profile, (text, excerpt))
        if profile is not None
    )
    return [
        (profile / _QUANTIZATION_STEP).astype(np.uint16).tobytes()
        for profile in profiles
    ]


def _fit_pairwise_svms(
    examples: DataFrame, class_pairs: Sequence[tuple[Sequence[str], Sequence[str]]]
) -> list[np.ndarray]:
    """Fit one SVM per class pair, with the first class as positive, and return their weights."""
    pair_labels = [
        {"label": language, "duel": pair_id, "sign": sign}
        for pair_id, pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), pair)
        for language in languages
    ]
    if not pair_labels:
        return []
    pair_examples = examples.join(
        broadcast(
            examples.sparkSession.createDataFrame(pa.Table.from_pylist(pair_labels))
        ),
        "label",
    )
    svm_rows = (
        pair_examples.groupBy("duel")
        .applyInArrow(_fit_binary_svm, "duel long, weights binary")
        .collect()
    )
    return [np.frombuffer(weights, np.float32) for _, weights in sorted(svm_rows)]


def _fit_binary_svm(examples: pa.Table) -> pa.Table:
    """Fit a hinge-loss SVM on unit vectors and calibrate it on held-out rows.

    Uses dual coordinate descent (Hsieh et al. 2008).
    """
    sorted_indices = pc.sort_indices(
        examples, [(name, "ascending") for name in ("label", "draw", "view")]
    ).to_numpy()
    holdout_mask = (
        examples["draw"].to_numpy()[sorted_indices] % _CALIBRATION_INTERVAL == 0
    )
    signs = examples["sign"].to_numpy().astype(np.float32)
    encoded_profiles = examples["profile"]

    def decode_profile(row: int) -> np.ndarray:
        return (
            np.frombuffer(encoded_profiles[row].as_buffer(), np.uint16)
            * _QUANTIZATION_STEP
        )

    weights, duals = np.zeros(1 << _FEATURE_BITS, np.float32), np.zeros(
        len(sorted_indices), np.float32
    )
    rng = np.random.default_rng(0)
    for _ in range(_SVM_EPOCHS):
        for row in rng.permutation(sorted_indices[~holdout_mask]):
            signed_profile = signs[row] * decode_profile(row)
            dual = min(max(duals[row] + 1 - signed_profile @ weights, 0), _SVM_COST)
            weights += (dual - duals[row]) * signed_profile
            duals[row] = dual

    calibration_indices = (
        sorted_indices[holdout_mask] if holdout_mask.any() else sorted_indices
    )
    margins = np.array([[decode_profile(row) @ weights] for row in calibration_indices])
    [slope] = fit_logistic(margins, smoothed_targets(signs[calibration_indices] > 0))
    return pa.table(
        {
            "duel": examples["duel"][:1],
            "weights": [(weights * np.float32(max(slope, 1))).tobytes()],
        }
    )
