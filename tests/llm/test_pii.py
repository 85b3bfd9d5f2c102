"""Tests for PII detection and redaction. All addresses, numbers, names and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from siltflow.llm import jobs, pii
from siltflow.llm.pii import SpanFeatures, find_pii, fit_pii_model, redact_pii
from tests.llm.corpora import make_documents
from tests.support import assert_same_rows, collect_tuples


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    doubled = [2 * digit - 9 * (digit > 4) for digit in extract_digits(value)[-2::-2]]
    return (
        14 <= len(extract_digits(value)) <= 19
        and sum(extract_digits(value)[::-2] + doubled) % 10 == 0
    )


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_pii_model(jobs.read_table(spark, corpus, "documents"))


def test_base_spans_match_reference_regexes_on_random_text(model):
    rng = random.Random(0)
    fragments = [
        *"@@..+- ()é\n",
        "a",
        "b.c",
        "1",
        "007",
        "255",
        "256",
        "1.2.3",
        "4111111111111111",
        "+49 30 123456",
        "😀",
    ]
    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert [
            span[:3] for span in model.spans(text) if span[3]
        ] == reference_base_spans(text), text


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        (
            "Dear John Smith, write to js@mail.example.org",
            "Dear [NAME], write to [EMAIL]",
        ),
        ("please call (212) 555-0187 today", "please call [LOCAL_PHONE] today"),
        (
            "ssn 219-09-9999, account DE89 3704 0044 0532 0130 00.",
            "ssn [SSN], account [IBAN].",
        ),
        ('token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"', 'token = "[SECRET]"'),
        (
            "born 1984-02-29, lives at 12 Example Street",
            "born [BIRTH_DATE], lives at [STREET]",
        ),
        ("from 1.2.3.4@host.example", "from [EMAIL]"),
        ("commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9 of 2020-01-31", None),
        ("the General Public License, order 1234567812345678, Blue Monday", None),
    ],
)
def test_classifier_adds_only_spans_supported_by_labeling_functions(
    model, text, redacted
):
    assert model.redact(text) == redacted


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.65, 0.95, 0.8])
    votes = rng.choice([-1, 1], (30_000, 1)) * np.where(
        rng.random((30_000, 3)) < true_reliabilities, 1, -1
    )
    patterns, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    estimated = pii._estimate_reliabilities(
        [SpanFeatures(0, *pattern, 0, 0, 0) for pattern in patterns], counts
    )
    assert estimated[0] == pytest.approx(true_reliabilities, abs=0.02)


def test_span_offsets_count_code_points_in_long_text(spark, model):
    text = "😀" + "x" * 300_000 + " " + "7" * 100_000 + " a@b.example"
    (spans,) = (
        find_pii(make_documents(spark, [text]), model).select("pii_spans").first()
    )
    assert [text[span.start : span.end] for span in spans] == ["a@b.example"]


def test_edge_case_rows_without_pii_are_unchanged(odd):
    model = fit_pii_model(odd.limit(0))
    assert redact_pii(odd, model).columns == odd.columns
    assert_same_rows(redact_pii(odd, model).drop("odd.name"), odd.drop("odd.name"))
    assert find_pii(odd, model).filter("size(pii_spans) = 0").count() == odd.count()


def test_pii_job_counts_and_hashes_base_spans(spark, corpus):
    expected = []
    for doc_id, text in collect_tuples(
        jobs.read_table(spark, corpus, "documents").select("doc_id", "text")
    ):
        spans = reference_base_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in BASE_DETECTORS),
                digest,
            )
        )
    assert_same_rows(jobs.personal_data_spans(spark, corpus).drop("spans"), expected)
