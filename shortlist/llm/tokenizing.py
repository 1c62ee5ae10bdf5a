"""Batch text encoding with a word cache, so the ``tokenizers`` library only sees cache misses."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from shortlist.kernels.arrays import batch_slices, list_offsets, to_ragged
from shortlist.llm.word_memo import RaggedArray, WordTokenCache, split_at_offsets

WORDS_PER_CHUNK = 32
CHUNKS_PER_CALL = 64


class BatchEncoder:
    """Batch tokenizer that never adds special tokens and encodes their strings as plain text."""

    def __init__(self, definition: bytes):
        self.tokenizer = tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._by_word = _is_plain_byte_level_bpe(tokenizer)
        self._memo = WordTokenCache(self._encode_words)

    @property
    def largest_id(self) -> int:
        return len(self._token_bytes) - 1

    def encode(self, texts: list[bytes]) -> RaggedArray:
        """Return the token count of each text and the concatenated token ids."""
        if not self._by_word:
            id_lists = [self._library_ids(text) for text in texts]
            return to_ragged(pa.array(id_lists, pa.list_(pa.uint32())))
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        is_boundary = _find_safe_boundaries(data)
        is_boundary[0] = is_boundary[text_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        lengths, ids = self._memo.look_up(data, boundaries)
        token_offsets = np.concatenate([[0], np.cumsum(lengths)])
        return (
            np.diff(token_offsets[np.searchsorted(boundaries, text_ends)], prepend=0),
            ids,
        )

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode words in chunks, since the library is faster on fewer, longer inputs. Words are
        joined only where it is guaranteed to split them again; token byte lengths then determine
        where each word's ids end."""
        data = np.frombuffer(b"".join(words.to_numpy(zero_copy_only=False)), np.uint8)
        word_ends = np.cumsum(pc.binary_length(words).to_numpy())
        is_chunk_end = ~_find_safe_boundaries(data)[word_ends]
        is_chunk_end[::WORDS_PER_CHUNK] = True
        chunks = split_at_offsets(data, np.append(0, word_ends[is_chunk_end]))
        ids = []
        for batch_slice in batch_slices(len(chunks), CHUNKS_PER_CALL):
            batch = [chunks[batch_slice].cast(pa.large_string()).to_pylist()]
            ids += self.tokenizer.encode_batch_fast(
                batch, True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.uint32)
        id_ends = np.searchsorted(list_offsets(self._token_bytes[ids]), word_ends)
        return np.diff(id_ends, prepend=0), ids

    def _library_ids(self, text: bytes) -> list[int]:
        return self.tokenizer.encode(text.decode(), add_special_tokens=False).ids


@functools.lru_cache(maxsize=1)
def batch_encoder(definition: bytes) -> BatchEncoder:
    """Return this worker's shared encoder, so its word cache is reused across tasks."""
    return BatchEncoder(definition)


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where the pre-tokenizer splits regardless of context."""
    is_visible = (data > ord(" ")) & (data < 127)
    is_boundary = np.zeros(len(data) + 1, bool)
    # An ASCII letter, or the last byte of a lowercase Latin letter in U+00E0 to U+00F6.
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0xA0) & (data[1:] <= 0xB6)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    is_boundary[1:-1] |= is_visible[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    # Two-byte characters from U+00C0 upward are never whitespace.
    is_boundary[2:-1] |= (
        (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF) & (data[2:] == ord(" "))
    )
    return is_boundary


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether this is plain byte-level BPE, where words can be encoded independently."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.end_of_word_suffix or model.continuing_subword_prefix
        )
        and all(
            tokenizer.token_to_id(symbol) is not None
            for symbol in pre_tokenizer.alphabet()
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
