"""Myers' bit-parallel edit distance (1999), vectorized over many (pattern, text) pairs.

Each column of the dynamic programming matrix is encoded as two bit vectors, holding its positive
and negative vertical deltas. Each iteration advances all pairs by one column. Patterns of up to 64
symbols use machine words; longer ones use Python's arbitrary-precision integers.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shortlist.kernels.arrays import (
    parent_indices,
    positions_in_list,
    splitmix64,
    list_offsets,
)

WORD_BITS = 64


class SymbolSequences(NamedTuple):
    """Slices of an array of 64-bit ``symbols``, read forwards or backwards from ``firsts``."""

    symbols: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    step: int = 1

    def take(self, indices: np.ndarray | slice) -> SymbolSequences:
        return self._replace(firsts=self.firsts[indices], lengths=self.lengths[indices])

    def reversed(self) -> SymbolSequences:
        return self._replace(
            firsts=self.firsts + self.step * (self.lengths - 1), step=-self.step
        )

    def flat(self) -> np.ndarray:
        positions = np.repeat(
            self.firsts, self.lengths
        ) + self.step * positions_in_list(self.lengths)
        return self.symbols[positions]


def find_best_match_ends(
    patterns: SymbolSequences, texts: SymbolSequences
) -> np.ndarray:
    """Return each pair's minimum edit distance from the pattern to any substring of the text, and
    the earliest end position of such a substring. Patterns and texts must be non-empty.
    """
    results = np.empty((2, len(patterns.firsts)), np.int64)
    fits_in_word = patterns.lengths <= WORD_BITS
    for mask, dtype in ((fits_in_word, np.uint64), (~fits_in_word, object)):
        pair_idx = np.flatnonzero(mask)
        pair_idx = pair_idx[np.argsort(-texts.lengths[pair_idx])]
        results[:, pair_idx] = _sweep(
            patterns.take(pair_idx), texts.take(pair_idx), dtype
        )
    return results


def _sweep(
    patterns: SymbolSequences, texts: SymbolSequences, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Run Myers' algorithm. Texts must be sorted longest first, so active pairs form a prefix."""
    match_vectors = _build_match_vectors(patterns, texts, dtype)
    starts = list_offsets(texts.lengths)
    high_bit = 1 << (patterns.lengths - 1).astype(dtype)
    vert_pos = mask = high_bit | (high_bit - 1)
    vert_neg, distance = np.zeros_like(vert_pos), patterns.lengths.copy()
    min_distance = distance.copy()
    ends = np.zeros_like(distance)
    active_counts = np.searchsorted(
        -texts.lengths, -np.arange(texts.lengths.max(initial=0))
    )
    for column, num_active in enumerate(active_counts.tolist()):
        vert_pos, vert_neg, high_bit, mask, distance = (
            arr[:num_active] for arr in (vert_pos, vert_neg, high_bit, mask, distance)
        )
        match_bits = match_vectors[starts[:num_active] + column]
        diag_zero = (
            (((match_bits & vert_pos) + vert_pos) ^ vert_pos) | match_bits | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += horiz_pos & high_bit != 0
        distance -= horiz_neg & high_bit != 0
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | (horiz_pos << 1))) & mask
        vert_neg = (horiz_pos << 1) & diag_zero & mask
        improved = np.flatnonzero(distance < min_distance[:num_active])
        min_distance[improved], ends[improved] = distance[improved], column
    return min_distance, ends


def _build_match_vectors(
    patterns: SymbolSequences, texts: SymbolSequences, dtype: type
) -> np.ndarray:
    """Return, for each text symbol, a bitmask of its positions in the corresponding pattern."""
    _, unique_idx, pattern_idx = np.unique(
        patterns.firsts, return_index=True, return_inverse=True
    )
    unique_patterns = patterns.take(unique_idx)
    salts = splitmix64(np.arange(len(unique_idx), dtype=np.uint64))
    pattern_keys = pa.array(
        unique_patterns.flat() ^ salts[parent_indices(unique_patterns.lengths)]
    ).dictionary_encode()
    vectors = np.zeros(len(pattern_keys.dictionary) + 1, dtype)
    np.bitwise_or.at(
        vectors,
        pattern_keys.indices,
        1 << positions_in_list(unique_patterns.lengths).astype(dtype),
    )
    text_keys = texts.flat() ^ np.repeat(salts[pattern_idx], texts.lengths)
    return vectors[pc.index_in(text_keys, pattern_keys.dictionary).fill_null(-1)]
