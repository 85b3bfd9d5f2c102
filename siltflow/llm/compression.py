"""A compression-based text quality classifier.

One Zstandard dictionary is trained on good text and one on bad. A text compresses better with the dictionary of the
class it resembles. The difference in compressed size is normalised and calibrated into a probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from siltflow.llm.training import balanced_sample, fit_logistic, sigmoid
from siltflow.llm.workers import map_texts
from siltflow.operators.sizes import repartition_if_small

_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 4
_NUM_FEATURES = 5
# Dictionary training needs many short samples, and evaluates segments of _SEGMENT_BYTES as candidate entries.
_CHUNK_BYTES, _SEGMENT_BYTES = 2048, 256


@dataclass(frozen=True)
class CompressionDictionaries:
    bad: bytes
    good: bytes

    def features(self, text: bytes) -> tuple[float, ...]:
        """Return the bytes saved by the good dictionary over the bad, normalised by compressed size and by raw size.

        Repetitive text compresses well with any dictionary, which only the second ratio captures. Positive and
        negative savings differ widely in scale, so each gets its own coefficient.
        """
        bad_size, good_size = (
            len(_build_compressor(dictionary).compress(text))
            for dictionary in (self.bad, self.good)
        )
        savings = (bad_size - good_size) / max(bad_size, good_size), (
            bad_size - good_size
        ) / max(len(text), bad_size, good_size)
        return 1.0, *(clamp(saving, 0.0) for saving in savings for clamp in (min, max))


@dataclass(frozen=True)
class CompressionModel:
    dictionaries: CompressionDictionaries
    weights: np.ndarray

    def score(self, text: str) -> float:
        return float(sigmoid(self.weights @ self.dictionaries.features(text.encode())))


def fit_compression_model(
    labelled_df: DataFrame,
    *,
    sample_bytes: int = 16 << 20,
    dictionary_bytes: int = 110 << 10,
) -> CompressionModel:
    """Fit the model on ``text`` and ``quality`` (1 for good, 0 for bad). Rows with other labels are ignored.

    Collects up to ``sample_bytes`` of distinct, untruncated texts to the driver, half for each class. Calibration
    compresses each text with out-of-fold dictionaries and weights the samples to match the class distribution of
    ``labelled_df``. If there is no labelled text, every score is 0.5.
    """
    train_df = labelled_df.filter(col("quality").isin(0, 1)).select(
        col("quality").cast("int").alias("label"), "text"
    )
    class_counts = dict(train_df.groupBy("label").count().collect())
    sample = balanced_sample(train_df, sample_bytes, octet_length("text") + 1)
    sample = sorted(
        sample.select("label", "draw", col("text").cast("binary")).collect()
    )

    def train_dictionaries(held_out_fold: int | None) -> CompressionDictionaries:
        train_examples = [
            (label, bytes(text))
            for label, draw, text in sample
            if draw % _NUM_FOLDS != held_out_fold
        ]
        texts_by_class = [
            [text for label, text in train_examples if label == class_label]
            for class_label in (0, 1)
        ]
        return CompressionDictionaries(
            *(_train_dictionary(texts, dictionary_bytes) for texts in texts_by_class)
        )

    out_of_fold_dicts = [train_dictionaries(fold) for fold in range(_NUM_FOLDS)]
    features = np.array(
        [
            out_of_fold_dicts[draw % _NUM_FOLDS].features(text)
            for _, draw, text in sample
        ]
    ).reshape(-1, _NUM_FEATURES)
    labels = np.array([label for label, _, _ in sample], int)
    priors = np.array(
        [class_counts[label] / sum(class_counts.values()) for label in labels.tolist()]
    )
    sample_weights = priors * len(labels) / np.bincount(labels, minlength=2)[labels]
    return CompressionModel(
        train_dictionaries(None),
        fit_logistic(features, labels, sample_weights, ridge=1e-4),
    )


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Add ``quality_score``, the probability that a document's full ``text`` is of good quality.

    Null text is treated as empty and scored as text that neither dictionary helps compress.
    """
    score = map_texts(docs.sparkSession, model.score, "double", col("text"))
    return repartition_if_small(docs).withColumn("quality_score", score)


def _train_dictionary(texts: Sequence[bytes], dictionary_bytes: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw text if there is too little training data."""
    chunks = [
        text[start : start + _CHUNK_BYTES]
        for text in texts
        for start in range(0, len(text), _CHUNK_BYTES)
    ]
    try:
        dictionary = zstandard.train_dictionary(
            dictionary_bytes,
            chunks,
            k=_SEGMENT_BYTES,
            d=6,
            split_point=1.0,
            level=_COMPRESSION_LEVEL,
        )
    except zstandard.ZstdError:
        return b"\n".join(texts)
    return dictionary.as_bytes()


@lru_cache(maxsize=2 * _NUM_FOLDS)
def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )
