"""SentencePiece tokenization using a streaming Viterbi search.

The search reads one character at a time and records, for each position, the last piece of the best path ending there.
Only positions within the maximum piece length can still be extended. Once their backpointers converge on a single
position, the token ids before it are final, so they are emitted and removed from the window.

The best path depends on the model type. A unigram model maximises the sum of its piece scores. A BPE model uses
merge ranks instead and has exactly one valid path: the one in which every adjacent pair of pieces is the BPE encoding
of their concatenation (see Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). In both cases the token
ids match those of the SentencePiece library.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from operator import add, itemgetter

from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

SPACE_MARK = "▁"

_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_PAIRS = 1_000_000

# One entry per position since the last emitted piece: the last piece of the best path ending there, the score of that
# path, and the longest suffix of the text so far that is a prefix of some piece.
_Window = list[tuple[str, float, str]]
_START = "", 0.0, ""


class Segmenter:
    """A SentencePiece model indexed for Viterbi search. Pieces are stored with spaces in place of ``SPACE_MARK``."""

    def __init__(self, serialized_model: bytes):
        model = ModelProto.FromString(serialized_model)
        piece_types = ModelProto.SentencePiece
        self._choose = (
            self._mergeable
            if model.trainer_spec.model_type == TrainerSpec.BPE
            else self._likeliest
        )
        texts = [piece.piece.replace(SPACE_MARK, " ") for piece in model.pieces]
        self._ids = {
            texts[id_]: id_
            for id_, piece in enumerate(model.pieces)
            if piece.type == piece_types.NORMAL
        }
        self._byte_ids = {
            int(texts[id_][1:-1], 16): id_
            for id_, p in enumerate(model.pieces)
            if p.type == piece_types.BYTE
        }
        self._scores = {
            text: model.pieces[id_].score for text, id_ in self._ids.items()
        }
        self._unknown_id, self._unknown_score = (
            model.trainer_spec.unk_id,
            min(self._scores.values()) - _UNKNOWN_PENALTY,
        )

        # Map every piece prefix to the pieces that are suffixes of it, longest first.
        self._endings = {
            prefix: [
                texts[self._ids[suffix]]
                for start in range(len(prefix))
                if (suffix := prefix[start:]) in self._ids
            ]
            for prefix in {
                text[:length] for text in self._ids for length in range(len(text) + 1)
            }
        }
        self.window_size = 2 * max(map(len, self._ids))
        self.pieces_span_words = any(" " in text.lstrip(" ") for text in self._ids)
        self._may_follow: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self._known_pairs = 0

    def pieces(
        self, characters: Iterable[str], window: _Window | None = None
    ) -> Iterator[str]:
        """Yield the best segmentation of a character stream. Out-of-vocabulary characters are yielded as is.

        When the window fills up, all pieces before the convergence point are emitted. The window exceeds
        ``window_size`` only while competing paths take longer than that to converge.
        """
        suffix_pieces = self._endings
        choose_piece = self._choose
        window = window or [_START]
        prefix = window[-1][2]
        flush_threshold = self.window_size
        for character in characters:
            prefix += character
            while (candidates := suffix_pieces.get(prefix)) is None:
                prefix = prefix[1:]
            piece, score = choose_piece(candidates, character, window)
            window.append((piece, score, prefix))
            if len(window) > flush_threshold:
                convergence_point = _find_convergence_point(window)
                yield from _backtrack(window, convergence_point)
                del window[:convergence_point]
                flush_threshold = max(2 * len(window), self.window_size)
        yield from _backtrack(window, len(window) - 1)

    def encode_each(self, texts: Iterable[str]) -> tuple[array, array]:
        """Return the concatenated token ids of all texts and the offsets that delimit them.

        Search state is reused for the prefix shared with the previous text, so sort the input for best performance.
        """
        ids = array("i")
        offsets = array("i", [0])
        window = [_START]
        common_prefix = ""
        for text in texts:
            while not text.startswith(common_prefix):
                common_prefix = common_prefix[:-1]
            window[0], window[len(common_prefix) + 1 :] = _START, ()
            for piece in self.pieces(text[len(common_prefix) :], window):
                if (id_ := self._ids.get(piece)) is not None:
                    ids.append(id_)
                elif self._byte_ids:
                    ids.extend([self._byte_ids[byte] for byte in piece.encode()])
                elif len(ids) == offsets[-1] or ids[-1] != self._unknown_id:
                    ids.append(self._unknown_id)
            offsets.append(len(ids))
            common_prefix = text if len(text) < self.window_size else ""
        return ids, offsets

    def _likeliest(
        self, candidates: list[str], character: str, window: _Window
    ) -> tuple[str, float]:
        paths = [
            (piece, window[-len(piece)][1] + self._scores[piece])
            for piece in candidates
        ]
        if character not in self._scores:
            paths.append((character, window[-1][1] + self._unknown_score))
        return max(paths, key=itemgetter(1))

    def _mergeable(
        self, candidates: list[str], character: str, window: _Window
    ) -> tuple[str, float]:
        for piece in candidates:
            previous_piece = window[-len(piece)][0]
            is_valid_pair = self._may_follow[piece].get(previous_piece)
            if (
                is_valid_pair
                or is_valid_pair is None
                and self._stay_apart(previous_piece, piece)
            ):
                return piece, 0.0
        return character, 0.0

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE (highest score first, leftmost on ties) encodes ``left + right`` as these two pieces."""
        symbols, scores = [*left, *right], self._scores
        while True:
            pairs = list(map(add, symbols, symbols[1:]))
            best_pair = max(
                filter(scores.__contains__, pairs), key=scores.get, default=None
            )
            if best_pair is None:
                break
            index = pairs.index(best_pair)
            symbols[index : index + 2] = [best_pair]
        self._known_pairs = (self._known_pairs + 1) % _MAX_CACHED_PAIRS
        if not self._known_pairs:
            self._may_follow.clear()
        return self._may_follow[right].setdefault(
            left, symbols == ([left, right] if left else [right])
        )


def _find_convergence_point(window: _Window) -> int:
    """Return the last position shared by the paths to the current position and to any start of an unfinished piece."""
    positions = set(range(len(window) - 1 - len(window[-1][2]), len(window)))
    while len(positions) > 1:
        positions.remove(latest := max(positions))
        positions.add(latest - len(window[latest][0]))
    return positions.pop()


def _backtrack(window: _Window, end: int) -> list[str]:
    pieces = []
    while end:
        pieces.append(piece := window[end][0])
        end -= len(piece)
    return pieces[::-1]
