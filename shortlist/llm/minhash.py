"""MinHash signatures and exact Jaccard similarity for sets of word shingles."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shortlist.kernels.arrays import (
    parent_indices,
    positions_in_list,
    splitmix64,
    batch_slices,
)
from shortlist.llm.words import WordSpans

SYMBOL_DTYPE = np.dtype("<u2")
SHINGLES_PER_BATCH = 4096


class ShingleSets:
    """One shingle set per word sequence, given by its start index and length.

    A sequence shorter than ``width`` forms a single shingle, and an empty one gives an empty set.
    ``hashes`` holds the concatenated sets, each sorted in ascending order.
    """

    def __init__(
        self, words: WordSpans, firsts: np.ndarray, lengths: np.ndarray, width: int
    ):
        widths = np.minimum(lengths, width)
        counts = np.where(lengths > 0, lengths - widths + 1, 0)
        starts = np.repeat(firsts, counts) + positions_in_list(counts)
        hashes = words.run_hashes(starts, np.repeat(widths, counts))
        bounds = np.concatenate([[0], np.cumsum(counts)])
        for start, stop in pairwise(bounds.tolist()):
            hashes[start:stop].sort()
        is_first_occurrence = np.ones(len(hashes), bool)
        is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
        is_first_occurrence[bounds[:-1][counts > 0]] = True
        self.hashes = hashes[is_first_occurrence]
        self._bounds = bounds - np.searchsorted(
            np.flatnonzero(~is_first_occurrence), bounds
        )
        self.sizes = np.diff(self._bounds)

    @classmethod
    def of_texts(cls, texts: list[bytes], width: int) -> ShingleSets:
        words = WordSpans(texts)
        return cls(words, words.firsts, words.counts, width)

    def signatures(self, length: int, bits: int = 16) -> np.ndarray:
        """Return each set's MinHash values under ``length`` permutations, masked to the low ``bits``."""
        values = self.hashes.astype(np.uint32)
        min_hashes = [
            self._reduce(np.minimum, values * multiplier)
            for multiplier in odd_multipliers(length).astype(np.uint32)
        ]
        return (np.stack(min_hashes, axis=1) & (2**bits - 1)).astype(SYMBOL_DTYPE)

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint that identifies each set."""
        halves = [
            self._reduce(np.add, self.hashes),
            self._reduce(np.add, splitmix64(self.hashes)),
        ]
        return np.stack(halves, axis=1)

    def similar(self, set_range: slice, threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix of pairs in ``set_range`` with Jaccard similarity >= ``threshold``."""
        sizes = self.sizes[set_range]
        hashes = self.hashes[
            self._bounds[set_range.start] : self._bounds[set_range.stop]
        ]
        _, shingle_ids, frequencies = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        # A shingle found in only one set contributes to no intersection, so it needs no column.
        is_shared = frequencies > 1
        shared_mask = is_shared[shingle_ids]
        row = parent_indices(sizes)[shared_mask]
        column = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
        intersection = np.zeros((len(sizes), len(sizes)), np.int64)
        for batch in batch_slices(int(is_shared.sum()), SHINGLES_PER_BATCH):
            in_batch = (column >= batch.start) & (column < batch.stop)
            incidence = np.zeros((len(sizes), batch.stop - batch.start), np.float32)
            incidence[row[in_batch], column[in_batch] - batch.start] = 1
            intersection += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(intersection, sizes)
        union = sizes[:, None] + sizes - intersection
        return threshold.denominator * intersection >= threshold.numerator * union

    def _reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        non_empty = self.sizes > 0
        result = np.zeros(len(self.sizes), values.dtype)
        result[non_empty] = operation.reduceat(values, self._bounds[:-1][non_empty])
        return result


@dataclass(frozen=True)
class SignatureBuckets:
    """LSH buckets: signatures collide if they match at all positions in some row of ``masks``,
    and are close if their Hamming distance is at most ``max_distance``."""

    masks: np.ndarray
    max_distance: int

    def keys(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return one ``key, node`` row per mask for each ``node, signature`` input row."""
        signatures = to_signatures(batch["signature"])
        keys = np.tile(odd_multipliers(len(self.masks)), (len(batch), 1))
        for positions in self.masks.T:
            keys = splitmix64(keys + signatures[:, positions])
        nodes = np.repeat(batch["node"].to_numpy(), len(self.masks))
        return pa.record_batch({"key": keys.ravel().view(np.int64), "node": nodes})

    def close(self, values: pa.Array) -> Callable[[int], np.ndarray]:
        signatures = to_signatures(values)
        return lambda i: (signatures != signatures[i]).sum(axis=1) <= self.max_distance


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudorandom odd multipliers; each permutes fixed-width integers."""
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def distance_tail_probability(distance: int, length: int, similarity: float) -> float:
    """Return P(signature Hamming distance > ``distance``) for two sets with this ``similarity``."""
    return sum(
        math.comb(length, mismatches)
        * (1 - similarity) ** mismatches
        * similarity ** (length - mismatches)
        for mismatches in range(distance + 1, length + 1)
    )


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix to one binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    values = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
    return values.cast(pa.binary())


def to_signatures(values: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), SYMBOL_DTYPE).reshape(
        len(values), -1
    )
