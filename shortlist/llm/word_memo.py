"""A fixed-size, direct-mapped cache from words to token ids, with vectorized batch lookups.

Each word hashes to one slot and evicts its previous entry. The slot stores the word's bytes, so
hash collisions never cause false hits, and the cost of a batch lookup does not depend on the number
of cached words.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from shortlist.kernels.arrays import splitmix64, list_offsets

SLOT_BITS = 20
POOL_IDS = 2**23
KEY_LANES = 3
KEY_BYTES = 8 * KEY_LANES
# Row n pads an n-byte word with 0xFF, which never occurs in valid UTF-8.
PADDING_MASKS = np.triu(np.full((KEY_BYTES + 1, KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
HASH_MULTIPLIERS = splitmix64(np.arange(1, KEY_LANES + 1, dtype=np.uint64)) | np.uint64(
    1
)

RaggedArray = tuple[np.ndarray, np.ndarray]


class WordTokenCache:
    """Cache for ``encode``, which maps distinct words to their token counts and concatenated ids.

    Words too long for a slot are not cached and are encoded once per batch they appear in.
    """

    def __init__(self, encode: Callable[[pa.Array], RaggedArray]):
        self._encode = encode
        self._forget(POOL_IDS)

    def look_up(self, data: np.ndarray, boundaries: np.ndarray) -> RaggedArray:
        """Return token counts and ids for the words of UTF-8 ``data`` split at ``boundaries``."""
        if self._used + len(data) > len(self._pool):
            self._forget(max(POOL_IDS, len(data)))
        keys = _keys(data, boundaries)
        is_cacheable = np.diff(boundaries) < KEY_BYTES
        slots = (splitmix64(keys @ HASH_MULTIPLIERS) >> np.uint64(64 - SLOT_BITS)).view(
            np.int64
        )
        is_hit = is_cacheable.copy()
        for lane_matches in (self._keys.take(slots, axis=0) == keys).T:
            is_hit &= lane_matches
        spans = self._spans.take(slots, axis=0)
        misses = np.flatnonzero(~is_hit)
        if len(misses):
            spans[misses] = self._pooled(
                split_at_offsets(data, boundaries).take(misses)
            )
            to_cache = misses[is_cacheable[misses]]
            unique_slots, first_indices = np.unique(slots[to_cache], return_index=True)
            self._keys[unique_slots], self._spans[unique_slots] = (
                keys[to_cache[first_indices]],
                spans[to_cache[first_indices]],
            )
        starts, lengths = spans.T
        pool_shifts = np.repeat(starts - list_offsets(lengths), lengths)
        return lengths, self._pool[pool_shifts + np.arange(len(pool_shifts))]

    def _forget(self, pool_size: int) -> None:
        self._keys = np.zeros((2**SLOT_BITS, KEY_LANES), np.uint64)
        self._spans = np.zeros((2**SLOT_BITS, 2), np.int32)
        self._pool, self._used = np.empty(pool_size, np.uint32), 0

    def _pooled(self, words: pa.Array) -> np.ndarray:
        """Encode the distinct words into the pool and return each word's pool offset and length."""
        dict_encoded = words.dictionary_encode()
        lengths, ids = self._encode(dict_encoded.dictionary)
        spans = np.column_stack([self._used + list_offsets(lengths), lengths])
        self._pool[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        return spans[dict_encoded.indices.to_numpy()]


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _keys(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return each word's cache key: its bytes, truncated or padded to ``KEY_BYTES``."""
    padded = np.concatenate([data, np.zeros(KEY_BYTES, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, KEY_BYTES)
    return windows[boundaries[:-1]].view(np.uint64) | PADDING_MASKS.take(
        np.diff(boundaries), axis=0, mode="clip"
    )
