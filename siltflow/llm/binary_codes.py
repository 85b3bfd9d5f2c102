"""Per-task data structures for nearest-neighbour search: binary codes and a multi-index over their substrings.

The codes come from iterative quantisation (Gong and Lazebnik 2011). The index follows Norouzi, Punjani and Fleet,
"Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ROTATION_STEPS = 20
# The substring length in bits should be about log2 of the number of codes.
_LONG_SUBSTRING_THRESHOLD = 1 << 12


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes a unit vector as the sign bits of its centred and rotated coordinates."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int, seed: int) -> BinaryEncoder:
        """Rotate the PCA axes to minimise quantisation error, stacking rotations if there are more bits than axes."""
        centre = sample.mean(axis=0)
        centred = sample - centre
        rng = np.random.default_rng(seed)
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -bits:]
        reduced, projections = centred @ axes, []
        while len(projections) * axes.shape[1] < bits:
            rotation = np.linalg.qr(rng.standard_normal((axes.shape[1],) * 2)).Q
            for _ in range(_ROTATION_STEPS):
                u, _, vt = np.linalg.svd(reduced.T @ np.sign(reduced @ rotation))
                rotation = u @ vt
            projections.append(axes @ rotation)
        return cls(centre, np.hstack(projections)[:, :bits])

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of packed 64-bit words."""
        return np.packbits(
            (unit_vectors - self.centre) @ self.projection > 0, axis=1
        ).view(np.uint64)


class MultiIndex:
    """A Hamming-distance index with one hash table per code substring.

    Two codes with ``tables`` substrings that differ in fewer than ``tables * (radius + 1)`` bits have a substring that
    differs in at most ``radius`` bits. Probing all tables with up to ``radius`` bits flipped finds every such code.
    """

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._substring = (
            np.uint16 if len(codes) >= _LONG_SUBSTRING_THRESHOLD else np.uint8
        )
        values = np.arange(np.iinfo(self._substring).max + 1)
        self._masks = [
            values[np.bitwise_count(values) == radius]
            for radius in range(np.iinfo(self._substring).bits + 1)
        ]
        # CSR-style layout: all tables share one flat bucket array, and row indices are stored by bucket in another.
        self._table_starts = np.arange(codes.view(self._substring).shape[1]) * len(
            values
        )
        buckets = (codes.view(self._substring) + self._table_starts).ravel()
        self._rows = (np.argsort(buckets) // len(self._table_starts)).astype(np.int32)
        self._sizes = np.bincount(
            buckets, minlength=len(self._table_starts) * len(values)
        ).astype(np.int32)
        self._ends = np.cumsum(self._sizes, dtype=np.int32)

    def nearest(self, query_code: np.ndarray, k: int) -> np.ndarray:
        """Return all row indices within the smallest Hamming radius of ``query_code`` that contains ``k`` rows."""
        distances = np.full(len(self._codes), np.iinfo(np.int32).max, np.int32)
        seen = np.zeros(len(self._codes), bool)
        k = min(k, len(self._codes))
        for radius, masks in enumerate(self._masks):
            previously_seen = seen.copy()
            seen[self._probe(query_code, masks)] = True
            new_rows = np.flatnonzero(seen != previously_seen)
            distances[new_rows] = np.bitwise_count(
                self._codes[new_rows] ^ query_code
            ).sum(axis=1)
            if (
                np.count_nonzero(distances < len(self._table_starts) * (radius + 1))
                >= k
                or seen.all()
            ):
                break
        return np.flatnonzero(distances <= np.partition(distances, k - 1)[k - 1])

    def _probe(self, query_code: np.ndarray, masks: np.ndarray) -> np.ndarray:
        buckets = (
            (query_code.view(self._substring) + self._table_starts)[:, None] ^ masks
        ).ravel()
        buckets = buckets[self._sizes[buckets] > 0]
        sizes = self._sizes[buckets]
        return self._rows[
            np.repeat(self._ends[buckets] - np.cumsum(sizes), sizes)
            + np.arange(sizes.sum())
        ]
