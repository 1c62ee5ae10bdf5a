"""Vectorized word splitting for batches of texts, with 64-bit hashes of words and n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from shortlist.kernels.arrays import (
    parent_indices,
    positions_in_list,
    splitmix64,
    list_offsets,
)

HASH_BASE = 0x9E3779B97F4A7C15
SPACE = ord(" ")


def build_normalization_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps separators to spaces."""
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_SPLIT_TABLE = build_normalization_table(b" \t\n\v\f\r")
PUNCTUATION_SPLIT_TABLE = build_normalization_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class WordSpans:
    """Word positions in a batch of texts, with words indexed consecutively across the batch.

    ``firsts`` and ``counts`` hold each text's first word index and word count. ``data`` is the
    texts joined by newlines. ``begins`` and ``ends`` are the words' byte offsets into ``data``, and
    ``origins`` holds the byte offset where each text starts.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        normalization_table: bytes = WHITESPACE_SPLIT_TABLE,
    ):
        self.data = b"\n".join(texts)
        self.origins = list_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        )
        self._folded = b" %b        " % self.data.translate(normalization_table)
        is_word_byte = np.frombuffer(self._folded, np.uint8) != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.begins = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.firsts = np.searchsorted(self.begins, self.origins)
        self.counts = np.diff(self.firsts, append=len(self.begins))

    def __len__(self) -> int:
        return len(self.begins)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """One hash per word, computed by summing the hashes of its 8-byte blocks."""
        lengths = self.ends - self.begins
        hashes = self._hash_eight(self.begins, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        block_offsets = 8 * positions_in_list(extra_blocks) + 8
        block_hashes = self._hash_eight(
            self.begins[word_indices] + block_offsets,
            lengths[word_indices] - block_offsets,
        )
        hashes[long_words] += np.add.reduceat(block_hashes, list_offsets(extra_blocks))
        return splitmix64(hashes)

    def spellings(self) -> pa.Array:
        """Return the normalized words as an Arrow string array."""
        word_bytes = pa.py_buffer(self._folded.replace(b" ", b""))
        offsets = pa.py_buffer(
            np.concatenate([[0], np.cumsum(self.ends - self.begins)])
        )
        return pa.LargeStringArray.from_buffers(len(self), offsets, word_bytes)

    def run_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return rolling hashes of word n-grams; equal n-grams hash the same at any position."""
        prefix_sums, inverse_powers = self._polynomial
        return splitmix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that lies within a single text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(self.firsts, counts) + positions_in_list(counts)

    def byte_spans(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> tuple[np.ndarray, ...]:
        """Return the start and end byte offsets of each word n-gram, relative to its text."""
        text_offsets = self.origins[self.owners[starts]]
        begins = self.begins[starts] - text_offsets
        ends = self.ends[starts + lengths - 1] - text_offsets
        return begins.astype(np.int32), ends.astype(np.int32)

    def _hash_eight(self, offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        blocks = np.ndarray(len(self.data), "<u8", self._folded, offset=1, strides=1)
        remaining_bytes = remaining.astype(np.uint64)
        excess_bits = 64 - 8 * np.minimum(remaining_bytes, 8)
        return splitmix64(
            (blocks[offsets] << excess_bits) + remaining_bytes * np.uint64(HASH_BASE)
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers = np.cumprod(np.full(len(self), HASH_BASE, np.uint64))
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        return prefix_sums, np.cumprod(
            np.full(len(self), pow(HASH_BASE, -1, 2**64), np.uint64)
        )
