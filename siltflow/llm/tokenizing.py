"""SentencePiece encoding and decoding of a corpus. Both are row-wise transformations that require no shuffle."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from siltflow.llm.columns import stash_input_columns, restore_input_columns
from siltflow.llm.viterbi import SPACE_MARK, Segmenter
from siltflow.llm.workers import decoded, map_batches
from siltflow.operators.sizes import repartition_if_small

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Batches are processed in chunks of these sizes to bound memory usage.
_ENCODED_BYTES, _DECODED_TEXTS = 4 << 20, 256
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
_REMEMBERED_BYTES = 32 << 20


class _WordIdCache:
    """Arrow-backed cache of token ids per word, cleared when it reaches its size limit."""

    def __init__(self, serialized_model: bytes):
        self.segmenter = Segmenter(serialized_model)
        self._nothing = pa.array([], pa.binary()), pa.array([], pa.list_(pa.int32()))
        self._known = self._nothing

    def of(self, distinct: pa.BinaryArray) -> pa.ListArray:
        words, ids = self._known
        input_indices = pc.index_in(words, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(distinct.take(misses))]
        cache_indices[misses] = len(words) + np.arange(len(misses))

        new_ids, offsets = self.segmenter.encode_each(
            distinct.take(misses).cast(pa.string()).to_numpy(False)
        )
        new_ids = pa.ListArray.from_arrays(
            np.frombuffer(offsets, np.int32), np.frombuffer(new_ids, np.int32)
        )
        words = pa.concat_arrays([words, distinct.take(misses)])
        ids = pa.concat_arrays([ids, new_ids])
        self._known = (
            (words, ids)
            if words.nbytes + ids.nbytes < _REMEMBERED_BYTES
            else self._nothing
        )
        return ids.take(cache_indices)


# Reuse the cache across tasks in the same worker process.
_get_word_id_cache = lru_cache(maxsize=1)(_WordIdCache)


class PieceModel:
    """A SentencePiece model, loaded from ``TOKENIZER_DIR`` by default. Executors do not need the model file."""

    def __init__(self, path: str | None = None):
        self._serialized = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        ).read_bytes()
        model = ModelProto.FromString(self._serialized)
        piece_types = ModelProto.SentencePiece
        decoders = {
            piece_types.NORMAL: lambda piece: piece.replace(SPACE_MARK, " ").encode(),
            piece_types.BYTE: lambda piece: bytes([int(piece[1:-1], 16)]),
            piece_types.UNKNOWN: lambda _: model.trainer_spec.unk_surface.encode(),
            piece_types.CONTROL: lambda _: b"",
        }
        if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise ValueError("only unigram and BPE models can be searched")
        if model.trainer_spec.treat_whitespace_as_suffix or any(
            piece.type not in decoders for piece in model.pieces
        ):
            raise ValueError(
                "models with trailing spaces, user-defined or unused pieces are not supported"
            )
        self._surfaces = pa.array(
            [decoders[piece.type](piece.piece) for piece in model.pieces]
        )
        spec = model.normalizer_spec
        self._added = " " * spec.add_dummy_prefix
        needs_normalizer = spec.precompiled_charsmap or spec.remove_extra_whitespaces
        self._normalizer = (
            SentencePieceProcessor(model_proto=self._serialized)
            if needs_normalizer
            else None
        )

    def encode(self, texts: pa.BinaryArray) -> Iterator[pa.ListArray]:
        return map(self._encode, self._normalized(texts))

    def decode(self, sequences: pa.ListArray) -> Iterator[pa.StringArray]:
        for start in range(0, len(sequences), _DECODED_TEXTS):
            yield self._decode(sequences.slice(start, _DECODED_TEXTS))

    def encode_and_verify(self, texts: pa.BinaryArray) -> Iterator[pa.StructArray]:
        offset = 0
        for ids in self.encode(texts):
            decoded_texts = pa.concat_arrays(list(self.decode(ids))).cast(pa.binary())
            matches_input = pc.equal(
                decoded_texts, texts.slice(offset, len(ids)).fill_null(b"")
            )
            yield pa.StructArray.from_arrays(
                [ids, matches_input], ["ids", "round_trip"]
            )
            offset += len(ids)

    def _normalized(self, texts: pa.BinaryArray) -> Iterator[list[bytes]]:
        chunk, chunk_bytes = [], 0
        for text in map(decoded, texts):
            if self._normalizer is not None:
                text = self._normalizer.normalize(text).replace(SPACE_MARK, " ")
            elif text:
                text = self._added + text
            chunk.append(text.encode())
            if (chunk_bytes := chunk_bytes + len(chunk[-1])) >= _ENCODED_BYTES:
                yield chunk
                chunk, chunk_bytes = [], 0
        if chunk:
            yield chunk

    def _encode(self, texts: list[bytes]) -> pa.ListArray:
        """Encode each distinct word once. Viterbi paths converge at word boundaries unless pieces span words."""
        cache = _get_word_id_cache(self._serialized)
        if not cache.segmenter.pieces_span_words:
            texts = [
                text.replace(b" ", _SEPARATOR + b" ").replace(b" " + _SEPARATOR, b" ")
                for text in texts
            ]
        words = pc.split_pattern(pa.array(texts, pa.binary()), _SEPARATOR)
        distinct = words.values.dictionary_encode()
        ids_per_word = cache.of(distinct.dictionary).take(distinct.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def _decode(self, sequences: pa.ListArray) -> pa.StringArray:
        ids = sequences.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._surfaces))),
            ids,
            None,
        )
        offsets = np.append(0, np.cumsum(sequences.value_lengths().fill_null(0)))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._surfaces.take(valid_ids).fill_null(b"")
            ),
            b"",
        )
        texts = pa.array(
            [decoded(text).removeprefix(self._added) for text in joined], pa.string()
        )
        return pc.if_else(sequences.is_valid(), texts, None)


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize the full ``text`` into an ``ids`` column using :mod:`streaming Viterbi <siltflow.llm.viterbi>`.

    Null or empty text yields no ids, and no BOS or EOS tokens are added. Strings such as ``<s>`` are encoded as
    literal text. Unlike in the SentencePiece library, so is the model's whitespace marker U+2581, which makes the
    round trip lossless for models with byte fallback and no normalisation.
    """
    ids = map_batches(
        docs.sparkSession, model.encode, "array<int>", col("text").cast("binary")
    )
    return repartition_if_small(docs).withColumn("ids", ids)


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode like :func:`encode_texts`, decode in the same task, and flag lossless results in ``round_trip``."""
    return_type = "ids array<int>, round_trip boolean"
    text = col("text").cast("binary")
    df = stash_input_columns(
        repartition_if_small(docs),
        both=map_batches(docs.sparkSession, model.encode_and_verify, return_type, text),
    )
    return restore_input_columns(df.select("*", "both.*"), "ids", "round_trip")


def decode_ids(rows: DataFrame, model: PieceModel, into: str = "text") -> DataFrame:
    """Decode ``ids`` to text in the column named by ``into``. A null array decodes to null.

    Control, null and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return rows.withColumn(
        into, map_batches(rows.sparkSession, model.decode, "string", col("ids"))
    )
