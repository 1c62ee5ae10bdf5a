"""Parity sketches of shingle sets, which give a lower bound on their symmetric difference.

A sketch is a sequence of chunks of 2^32 bits, and each shingle flips the bit selected by its hash.
Shared shingles cancel out, so the Hamming distance of two sketches is at most the size of the sets'
symmetric difference. If that size is d, then by the pigeonhole principle at most d chunks differ.

Chunks are this wide so that unrelated sets share none, even among billions of sets. They are never
materialized: a chunk is joined on a hash of its set bits, and compared after folding it to 16 bits.
Both are XORs of one value per shingle, and folding never increases a distance.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from shortlist.kernels.arrays import (
    from_ragged,
    parent_indices,
    positions_in_list,
    splitmix64,
    list_offsets,
)
from shortlist.llm.minhash import ShingleSets

FOLDED_DTYPE = np.dtype("<u2")
SIZE_BYTES = 8
DIFFERENCES_PER_SPARE_CHUNK = 8


@dataclass(frozen=True)
class ParitySketcher:
    """Builds sketches that match every pair of sets with Jaccard similarity >= ``threshold``.

    A *size band* holds the sets whose sketches have the same number of chunks, a power of two.
    A pair is matched in the band of its smaller set, so each set also emits keys for the lower
    bands that could contain a similar set.
    """

    threshold: Fraction

    def max_difference(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of each size and a similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return sizes * (denominator - numerator) // numerator

    def chunks(self, sizes: np.ndarray) -> np.ndarray:
        """Return each size's chunk count: a power of two above ``max_difference`` plus a margin."""
        max_diff = self.max_difference(sizes)
        _, exponents = np.frexp(max_diff + 1 + max_diff // DIFFERENCES_PER_SPARE_CHUNK)
        return 2 ** exponents.astype(np.int64)

    def keys(self, sets: ShingleSets) -> pa.ListArray:
        """Return each set's join keys. Any two similar sets share at least one key.

        Chunks are ordered by descending shingle count. Only differing chunks can precede the first
        one that two sets agree on, so a prefix of ``max_difference + 1`` chunks is enough. This
        excludes the nearly empty chunks, which would match by chance.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        min_chunks = self.chunks(-(-sets.sizes * numerator // denominator))
        num_chunks = self.chunks(sets.sizes)
        index_arrays, key_arrays = [], []
        while len(active_sets := np.flatnonzero(num_chunks >= min_chunks)):
            hashes = sets.hashes[np.repeat(num_chunks >= min_chunks, sets.sizes)]
            set_indices, band_keys = self._band_keys(
                hashes, sets.sizes[active_sets], num_chunks[active_sets]
            )
            index_arrays.append(active_sets[set_indices])
            key_arrays.append(band_keys)
            num_chunks = num_chunks // 2
        set_indices = np.concatenate(index_arrays)
        keys_by_set = np.concatenate(key_arrays)[np.argsort(set_indices, kind="stable")]
        return from_ragged(np.bincount(set_indices), keys_by_set.view(np.int64))

    def signatures(self, sets: ShingleSets) -> pa.Array:
        """Serialize each set's size and folded sketch into a binary signature."""
        num_chunks = self.chunks(sets.sizes)
        bit_flips = FOLDED_DTYPE.type(1) << (
            _bit_masks(sets.hashes) % (8 * FOLDED_DTYPE.itemsize)
        ).astype(FOLDED_DTYPE)
        folded = _compute_parities(
            _chunk_indices(sets.hashes, sets.sizes, num_chunks),
            bit_flips,
            num_chunks.sum(),
        )
        sizes_and_sketches = zip(
            sets.sizes.tolist(), np.split(folded, np.cumsum(num_chunks))
        )
        values = (
            size.to_bytes(SIZE_BYTES, "little") + sketch.tobytes()
            for size, sketch in sizes_and_sketches
        )
        return pa.array(values, pa.binary())

    def close(self, signatures: pa.Array) -> Callable[[int], np.ndarray]:
        """Return a function from a signature's index to a mask of the possibly similar ones."""
        values, (numerator, denominator) = (
            signatures.to_pylist(),
            self.threshold.as_integer_ratio(),
        )
        sizes = np.array(
            [int.from_bytes(value[:SIZE_BYTES], "little") for value in values]
        )
        sketches = [
            np.frombuffer(value, FOLDED_DTYPE, offset=SIZE_BYTES) for value in values
        ]
        min_chunks = min(map(len, sketches))
        # XORing the two halves of a sketch gives the set's sketch in the next lower band.
        folded = np.array(
            [
                np.bitwise_xor.reduce(sketch.reshape(-1, min_chunks))
                for sketch in sketches
            ]
        )

        def compute_candidate_mask(index: int) -> np.ndarray:
            hamming_distance = np.bitwise_count(folded ^ folded[index]).sum(
                axis=1, dtype=np.int64
            )
            min_diff = np.maximum(hamming_distance, np.abs(sizes - sizes[index]))
            return min_diff * (denominator + numerator) <= (sizes + sizes[index]) * (
                denominator - numerator
            )

        return compute_candidate_mask

    def _band_keys(
        self, hashes: np.ndarray, sizes: np.ndarray, num_chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        chunk_indices = _chunk_indices(hashes, sizes, num_chunks)
        set_indices = parent_indices(num_chunks)
        positions = positions_in_list(num_chunks)
        digests = _compute_parities(
            chunk_indices, splitmix64(~_bit_masks(hashes)), len(set_indices)
        )
        by_count_desc = np.lexsort(
            (-np.bincount(chunk_indices, minlength=len(set_indices)), set_indices)
        )
        prefix_chunks = by_count_desc[
            positions <= self.max_difference(sizes)[set_indices]
        ]
        band_and_position = (
            num_chunks[set_indices[prefix_chunks]] + positions[prefix_chunks]
        ).astype(np.uint64)
        return set_indices[prefix_chunks], digests[prefix_chunks] ^ splitmix64(
            band_and_position
        )


def _chunk_indices(
    hashes: np.ndarray, sizes: np.ndarray, num_chunks: np.ndarray
) -> np.ndarray:
    """Return each shingle's chunk index, with chunks numbered consecutively across all sets."""
    local_indices = hashes.view(np.int64) & np.repeat(num_chunks - 1, sizes)
    return np.repeat(list_offsets(num_chunks), sizes) + local_indices


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    """Return each shingle's bit position within its chunk."""
    return hashes >> np.uint64(32)


def _compute_parities(
    chunk_indices: np.ndarray, values: np.ndarray, total_chunks: int
) -> np.ndarray:
    parities = np.zeros(total_chunks, values.dtype)
    np.bitwise_xor.at(parities, chunk_indices, values)
    return parities
