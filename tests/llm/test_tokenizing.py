"""Test tokenization against the SentencePiece library, using edited (not retrained) variants of the public model."""

import os
import random
from itertools import cycle, islice
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from siltflow.llm import jobs, tokenizing
from siltflow.llm.tokenizing import (
    DEFAULT_MODEL_FILE,
    PieceModel,
    decode_ids,
    encode_texts,
)
from siltflow.llm.viterbi import Segmenter
from tests.llm.corpora import make_documents
from tests.support import assert_same_rows, create_df, collect_tuples


@pytest.fixture
def proto():
    return ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE).read_bytes()
    )


def as_unigram(proto):
    """Convert to a unigram model in place. Scores are multiples of 1/8, so sums and ties are exact in any precision."""
    rng = random.Random(0)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.randrange(16, 120) / 8


def without_bytes_or_extra_spaces(proto):
    proto.trainer_spec.byte_fallback, proto.normalizer_spec.remove_extra_whitespaces = (
        False,
        True,
    )
    for piece in proto.pieces:
        piece.type = piece.CONTROL if piece.type == piece.BYTE else piece.type


def random_texts():
    rng = random.Random(0)
    fragments = [
        *"etaoin.\n\t1é猫𐍈\0",
        " ",
        " ",
        " " * 19,
        "the",
        "tion",
        "international",
        "=" * 21,
        "<s>",
        "<0x41>",
        "при",
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)
    ] + ["ab" * 3000, "-" * 5001]


@pytest.mark.parametrize("edit", [None, as_unigram, without_bytes_or_extra_spaces])
def test_token_ids_match_sentencepiece(proto, tmp_path, monkeypatch, edit):
    if edit:
        edit(proto)
    (tmp_path / "edited.model").write_bytes(proto.SerializeToString())
    monkeypatch.setattr(tokenizing, "_ENCODED_BYTES", 4000)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 30_000)
    model = PieceModel(str(tmp_path / "edited.model"))
    reference = SentencePieceProcessor(str(tmp_path / "edited.model"))
    assert pa.chunked_array(
        model.encode(pa.array(random_texts(), pa.binary()))
    ).to_pylist() == reference.encode(random_texts())


@pytest.mark.parametrize("edit", [None, as_unigram])
def test_segmenter_uses_bounded_lookahead_on_infinite_stream(proto, edit):
    if edit:
        edit(proto)
    segmenter = Segmenter(proto.SerializeToString())
    consumed_chars = []
    emitted_length = 0
    stream = (
        consumed_chars.append(char) or char
        for char in cycle("thereisnospaceinthisinternationalstream")
    )
    for piece in islice(segmenter.pieces(stream), 3000):
        emitted_length += len(piece)
        assert len(consumed_chars) - emitted_length <= 2 * segmenter.window_size


def test_encode_decode_round_trips_edge_case_rows(spark, odd):
    model = PieceModel()
    docs = odd.unionByName(
        make_documents(spark, ["a▁b ▁", "  </s> ", "\r\n"]), allowMissingColumns=True
    )
    decoded = decode_ids(encode_texts(docs, model), model, into="again")
    assert (
        decoded.filter(
            "again = coalesce(text, '') AND NOT array_contains(ids, 2)"
        ).count()
        == docs.count()
    )
    assert encode_texts(odd.limit(0), model).collect() == []


def test_decode_skips_control_and_invalid_token_ids(spark):
    df = create_df(
        spark,
        "ids array<int>",
        [(None,), ([],), ([1, 264, None, -1, 10**6, 2],), ([3 + 0xFF],)],
    )
    assert_same_rows(
        decode_ids(df, PieceModel()).select("text"), [(None,), ("",), ("a",), ("�",)]
    )


def test_tokenization_job_matches_sentencepiece(spark, corpus, proto):
    reference = SentencePieceProcessor(model_proto=proto.SerializeToString())
    texts = collect_tuples(
        jobs.read_table(spark, corpus, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, ids := reference.encode(text), len(ids), True)
        for doc_id, text in texts
    ]
    assert sorted(collect_tuples(jobs.piece_ids(spark, corpus))) == sorted(expected)
