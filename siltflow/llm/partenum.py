"""Per-task computations for the Jaccard join: shingle sets, PartEnum signatures and exact overlaps.

See Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (VLDB 2006). Similar sets of similar size
have a small Hamming distance. The shingle hash space is partitioned into more groups than half that distance,
and each group into parts. At least one group then contains at most one differing element, so the two sets match on
all but one of its parts. A signature hashes a set's elements in such a subset of parts; all subsets are enumerated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache
from itertools import combinations

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_NUM_PARTS = 3
_SUBSETS = np.array(list(combinations(range(_NUM_PARTS), _NUM_PARTS - 1)))
_BAND_RATIO = Fraction(3, 2)
# 1/2 is sufficient. With more groups, similar sets share many signatures, so each can prune its most frequent ones.
_GROUPS_PER_DIFFERENCE = Fraction(3, 5)
# Shingles found in more than _RARE_UP_TO sets are counted by matrix multiplication, in blocks of _SLAB shingles.
_RARE_UP_TO, _SLAB = 8, 2048


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme in which two sets with Jaccard similarity >= ``threshold`` always share a signature."""

    shingle_words: int
    threshold: Fraction

    def shingles(self, text: str) -> np.ndarray:
        """Return sorted, distinct 64-bit hashes of ``shingle_words``-word shingles. A shorter text is one shingle."""
        words = text.encode().lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(words))):
            hashes = (hashes ^ (hashes >> 29))[:-1] * _HASH_FACTOR + word_hashes[
                offset:
            ]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signatures(self, shingles: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (band, pruning budget, signatures) for each size band in which the set can have a match.

        Matching sets share more signatures than either may prune. As in prefix filtering, if all sets prune from the
        end of one global ordering, matches still share a signature. Empty subsets sort last and are pruned here.
        """
        prefix_sums = np.zeros(len(shingles) + 1, np.uint64)
        np.cumsum(shingles, out=prefix_sums[1:])
        for band, num_groups, prune_budget in _get_size_bands(
            len(shingles), self.threshold
        ):
            boundaries, salts = _build_signature_layout(band, num_groups)
            boundary_sums = np.append(
                prefix_sums[shingles.searchsorted(boundaries)], prefix_sums[-1]
            )
            part_sums = (boundary_sums[1:] - boundary_sums[:-1]).reshape(
                num_groups, _NUM_PARTS
            )
            subset_sums = part_sums[:, _SUBSETS].sum(axis=2).ravel()
            is_empty = subset_sums == 0
            signatures = (subset_sums + salts)[
                ~is_empty | (is_empty.cumsum() > prune_budget)
            ]
            yield band, prune_budget - (
                len(subset_sums) - len(signatures)
            ), signatures.view(np.int64)

    def linked(self, overlaps: np.ndarray) -> np.ndarray:
        """Return a mask of the :func:`overlap_matrix` pairs that meet the threshold, using integer arithmetic."""
        sizes = overlaps.diagonal().astype(np.int64)
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlaps * np.int64(numerator + denominator)
            >= numerator * sizes[:, None] + numerator * sizes
        )


@lru_cache(maxsize=1 << 16)
def _get_size_bands(size: int, threshold: Fraction) -> list[tuple[int, int, int]]:
    """Return (band, group count, pruning budget) tuples for a set size. Pairs are joined in the smaller set's band."""
    bands, band, min_size = [], 0, 1
    while min_size <= size:
        max_size = math.floor(min_size * _BAND_RATIO)
        if max_size >= size * threshold:
            num_groups = (
                math.floor(
                    max_size * (1 - threshold) / threshold * _GROUPS_PER_DIFFERENCE
                )
                + 1
            )
            max_match_size = size / threshold if size <= max_size else max_size
            max_distance = math.floor(
                (size + max_match_size) * (1 - threshold) / (1 + threshold)
            )
            # The first differing element in a group changes all but one of its signatures; a second can change the last.
            max_mismatches = max_distance + min(max_distance, num_groups) * (
                _NUM_PARTS - 2
            )
            bands.append(
                (band, num_groups, num_groups * _NUM_PARTS - max_mismatches - 1)
            )
        band, min_size = band + 1, max_size + 1
    return bands


@lru_cache(maxsize=128)
def _build_signature_layout(
    band: int, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each part's lower hash boundary, and a salt per subset to avoid signature collisions between subsets."""
    boundaries = np.arange(num_groups * _NUM_PARTS, dtype=np.uint64) * np.uint64(
        2**64 // (num_groups * _NUM_PARTS)
    )
    salts = (
        xxh3_64_intdigest(f"{band} {subset}")
        for subset in range(num_groups * len(_SUBSETS))
    )
    return boundaries, np.fromiter(salts, np.uint64)


def overlap_matrix(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets concatenated in ``shingles``."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_run_start = np.append(True, shingles[1:] != shingles[:-1])
    shingle_ids = np.cumsum(is_run_start) - 1
    doc_freqs = np.bincount(shingle_ids)[shingle_ids]
    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)

    is_rare = (doc_freqs > 1) & (doc_freqs <= _RARE_UP_TO)
    rare_shingle_ids = shingle_ids[is_rare]
    rare_set_ids = set_ids[is_rare]
    for lag in range(1, doc_freqs[is_rare].max(initial=1)):
        same_shingle = rare_shingle_ids[lag:] == rare_shingle_ids[:-lag]
        np.add.at(
            overlaps,
            (rare_set_ids[lag:][same_shingle], rare_set_ids[:-lag][same_shingle]),
            np.int32(1),
        )
    overlaps += overlaps.T

    is_common = doc_freqs > _RARE_UP_TO
    col_indices = np.cumsum(is_run_start[is_common]) - 1
    common_set_ids = set_ids[is_common]
    for block_start in range(0, col_indices.max(initial=-1) + 1, _SLAB):
        block = slice(*col_indices.searchsorted([block_start, block_start + _SLAB]))
        incidence = np.zeros(
            (len(sizes), col_indices[block][-1] - block_start + 1), np.float32
        )
        incidence[common_set_ids[block], col_indices[block] - block_start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(overlaps, sizes)
    return overlaps


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
