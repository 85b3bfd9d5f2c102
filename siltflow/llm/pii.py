"""PII detection with weak supervision (Ratner et al., "Data Programming", 2016).

No hand-labelled spans are needed. The :mod:`labelers <siltflow.llm.pii_labelers>` vote on candidate spans across the
corpus. Expectation-maximisation uses their agreement to estimate each labeler's reliability per PII kind, which turns
the votes into soft labels. A logistic span classifier is trained on those labels, with added span shape features.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode

from siltflow.llm.pii_labelers import PII_KINDS
from siltflow.llm.training import fit_logistic, sigmoid
from siltflow.llm.workers import map_texts
from siltflow.operators.sizes import repartition_if_small

LABELERS = ("regex", "gazetteer", "context")

# Prior reliability per labeler and its pseudo-count. Estimates are clipped to stay above chance and below certainty.
_PRIOR_RELIABILITY = np.array([0.9, 0.7, 0.8])
_PRIOR_VOTES = 20
_RELIABILITY_RANGE = (0.6, 0.99)
_EM_STEPS = 200
_DIGIT = re.compile("[0-9]")
_CHARACTER_CLASSES = [
    re.compile(pattern) for pattern in ("[0-9]", "[A-Z]", "[a-z]", r"\W")
]
_LENGTH_CLASSES = 4
# One-hot offsets within each kind's weights: any positive vote, each labeler's vote, shape, length, preceding : or =.
_OFFSETS = np.array(
    [0, *accumulate([2, 3, 3, 3, 1 << len(_CHARACTER_CLASSES), _LENGTH_CLASSES, 2])]
)


class SpanFeatures(NamedTuple):
    """Categorical features of a candidate span. There are fewer than 40,000 distinct combinations."""

    kind: int
    regex: int
    gazetteer: int
    context: int
    shape: int
    length: int
    after_sign: int

    def features(self) -> np.ndarray:
        """Return the indices of the active one-hot features."""
        votes = self.regex, self.gazetteer, self.context
        values = (
            1 in votes,
            *(vote + 1 for vote in votes),
            self.shape,
            self.length,
            self.after_sign,
        )
        return self.kind * _OFFSETS[-1] + _OFFSETS[:-1] + values


@dataclass(frozen=True)
class PiiModel:
    """Fitted PII span classifier. ``reliabilities`` has shape ``(len(PII_KINDS), len(LABELERS))``."""

    reliabilities: np.ndarray
    weights: np.ndarray

    def spans(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Return (kind, start, end, is_base) tuples sorted by start and kind. Only base spans can overlap."""
        base_spans, predicted_spans = [], []
        for start, end, span_features in _find_candidate_spans(text):
            if PII_KINDS[span_features.kind].base and span_features.regex > 0:
                base_spans.append((start, span_features.kind, end, True))
            elif (logit := self.weights[span_features.features()].sum()) > 0:
                predicted_spans.append((-logit, start, span_features.kind, end))
        selected = list(base_spans)
        covered = bytearray(len(text) if predicted_spans else 0)
        for start, _, end, _ in base_spans if predicted_spans else ():
            covered[start:end] = b"\1" * (end - start)
        for _, start, kind, end in sorted(predicted_spans):
            if not any(covered[start:end]):
                covered[start:end] = b"\1" * (end - start)
                selected.append((start, kind, end, False))
        return [
            (PII_KINDS[kind].name, start, end, is_base)
            for start, kind, end, is_base in sorted(selected)
        ]

    def redact(self, text: str) -> str | None:
        """Replace each PII span with a placeholder such as ``[EMAIL]``. Return None if there are no spans."""
        segments, cursor = [], 0
        for kind, start, end, _ in self.spans(text):
            if start >= cursor:
                segments += text[cursor:start], f"[{kind.upper()}]"
            cursor = max(cursor, end)
        return "".join([*segments, text[cursor:]]) if segments else None


def fit_pii_model(docs: DataFrame) -> PiiModel:
    """Fit a model on the candidate spans in each full ``text``. Only :class:`SpanFeatures` counts are collected."""
    features_col = map_texts(
        docs.sparkSession, _extract_span_features, "array<array<int>>", col("text")
    )
    features_df = repartition_if_small(docs.select("text")).select(
        features_col.alias("found")
    )
    rows = sorted(
        features_df.select(explode("found").alias("evidence"))
        .groupBy("evidence")
        .count()
        .collect()
    )
    observed = [SpanFeatures(*values) for values, _ in rows]
    counts = np.array([count for _, count in rows], float)
    reliabilities = _estimate_reliabilities(observed, counts)

    # Add every vote combination once, so the classifier also handles combinations missing from this corpus.
    vote_combos = [np.array(votes) - 1 for votes in np.ndindex(3, 3, 3)]
    forms = {(example.kind, *example[4:]) for example in observed} | {
        (kind, 0, 0, 0) for kind in range(len(PII_KINDS))
    }
    examples = observed + [
        SpanFeatures(kind, *votes, *form)
        for kind, *form in sorted(forms)
        for votes in vote_combos
    ]
    counts = np.append(counts, np.ones(len(examples) - len(observed)))
    return PiiModel(reliabilities, _fit_classifier(examples, counts, reliabilities))


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Scan the full ``text`` and add ``pii_spans``, an array of (``kind``, ``start``, ``end``, ``base``) structs.

    Offsets are zero-based code points, and ``end`` is exclusive. Base spans are well-formed email addresses, IPv4
    addresses, card numbers and international phone numbers; they are reported regardless of the classifier score.
    Null text yields no spans.
    """
    return_type = "array<struct<kind: string, start: long, end: long, base: boolean>>"
    spans = map_texts(docs.sparkSession, model.spans, return_type, col("text"))
    return repartition_if_small(docs).withColumn("pii_spans", spans)


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder. Overlapping spans are merged and nulls are preserved."""
    redacted = map_texts(docs.sparkSession, model.redact, "string", col("text"))
    return repartition_if_small(docs).withColumn("text", coalesce(redacted, "text"))


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int, SpanFeatures]]:
    has_digit = _DIGIT.search(text)
    for kind_index, kind in enumerate(PII_KINDS):
        for start, end in kind.find(text) if has_digit or not kind.needs_digit else ():
            shape = sum(
                bool(pattern.search(text, start, end)) << bit
                for bit, pattern in enumerate(_CHARACTER_CLASSES)
            )
            length = min((end - start) // 8, _LENGTH_CLASSES - 1)
            after_sign = (
                text[max(start - 4, 0) : start].rstrip(" \"'").endswith((":", "="))
            )
            yield start, end, SpanFeatures(
                kind_index,
                *kind.votes(text, start, end),
                shape,
                length,
                int(after_sign),
            )


def _extract_span_features(text: str) -> list[SpanFeatures]:
    return [span_features for _, _, span_features in _find_candidate_spans(text)]


def _extract_kinds_and_votes(
    examples: list[SpanFeatures],
) -> tuple[np.ndarray, np.ndarray]:
    matrix = np.array(examples, int).reshape(-1, len(SpanFeatures._fields))
    return matrix[:, 0], matrix[:, 1 : 1 + len(LABELERS)]


def _compute_soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability that each span is PII, assuming independent labeler errors."""
    return sigmoid((votes * np.log(reliabilities / (1 - reliabilities))).sum(axis=1))


def _estimate_reliabilities(
    examples: list[SpanFeatures], counts: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy per PII kind using expectation-maximisation."""
    kinds, votes = _extract_kinds_and_votes(examples)
    kind_counts = (kinds == np.arange(len(PII_KINDS))[:, None]) * counts
    reliabilities = np.tile(_PRIOR_RELIABILITY, (len(PII_KINDS), 1))
    for _ in range(_EM_STEPS):
        probs = _compute_soft_labels(votes, reliabilities[kinds])[:, None]
        correct = (
            kind_counts @ ((votes > 0) * probs + (votes < 0) * (1 - probs))
            + _PRIOR_VOTES * _PRIOR_RELIABILITY
        )
        reliabilities = np.clip(
            correct / (kind_counts @ (votes != 0) + _PRIOR_VOTES), *_RELIABILITY_RANGE
        )
    return reliabilities


def _fit_classifier(
    examples: list[SpanFeatures], counts: np.ndarray, reliabilities: np.ndarray
) -> np.ndarray:
    """Fit one logistic regression per kind on the soft labels. Spans with no positive vote are treated as non-PII."""
    kinds, votes = _extract_kinds_and_votes(examples)
    targets = _compute_soft_labels(votes, reliabilities[kinds]) * (votes > 0).any(
        axis=1
    )
    features = np.zeros((len(examples), _OFFSETS[-1]))
    np.put_along_axis(
        features,
        np.array([example.features() for example in examples]) % _OFFSETS[-1],
        1,
        axis=1,
    )
    kind_masks = (kinds == kind for kind in range(len(PII_KINDS)))
    return np.concatenate(
        [
            fit_logistic(features[mask], targets[mask], counts[mask], ridge=0.1)
            for mask in kind_masks
        ]
    )
