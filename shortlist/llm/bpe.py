"""Byte-level BPE as a monoid: encode two halves, then re-encode around the boundary to join them.

The recursion has two levels. Pre-tokenization splits a text at its midpoint, and joins the halves
by rescanning around the boundary until the matches realign with the right half. Encoding splits the
bytes of each pre-token in half, and joins them by re-encoding a growing window around the boundary
until the tokens outside it provably cannot change. Subtree results are memoized per task.
"""

from __future__ import annotations

import base64
import functools
import heapq
from collections.abc import Callable
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col

from shortlist import workers
from shortlist.kernels.arrays import from_ragged
from shortlist.llm.character_classes import CharacterMask, tiktoken_mask
from shortlist.llm.documents import select_id_and_text, map_text_batches
from shortlist.llm.vocabulary import broadcast_vocabulary

# The pre-tokenization pattern of GPT-2 style vocabularies. Merges never cross match boundaries.
PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Appending text can change only the last two matches, as in "'" "l" + "l".
OPEN_PIECES = 2
LEAF_CHARS = 2048
LEAF_TOKENS = 4096
MAX_CACHE_KEY_LENGTH = 48

# Token ids stored as code points: strings are the fastest sequences to slice, join and look up.
Tokens = str


def encode(
    documents: DataFrame, ranks_path: str, and_decode: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``, using a file of base64 tokens and ranks.

    ``and_decode`` adds the ``decoded`` column of ``decode`` without a second round trip to Python.
    There are no special tokens. Null and empty texts produce no ids, and texts are never truncated.
    Rows are encoded independently, regardless of their id. Other columns are ignored, and empty
    input gives empty output. No shuffle is needed. Letters and digits follow the Unicode version
    of the installed tiktoken.
    """
    task_state = _TaskLocal(documents.sparkSession, ranks_path)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = [task_state.codec.encode(text) for text in batch["text"].to_pylist()]
        id_lists = from_ragged(
            np.array([len(token_ids) for token_ids in ids]), np.concatenate(ids)
        )
        columns = {"doc_id": batch["doc_id"], "ids": id_lists}
        if and_decode:
            columns["decoded"] = _decode_lists(task_state.codec, id_lists)
        return pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + (", decoded binary" if and_decode else "")
    return map_text_batches(select_id_and_text(documents), encode_batch, schema)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the ``decoded`` bytes.

    The bytes may contain partial characters. A null list is treated as empty and null ids are
    skipped. An out-of-vocabulary id raises an error.
    """
    task_state = _TaskLocal(encoded.sparkSession, ranks_path)

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        decoded = _decode_lists(task_state.codec, batch["ids"])
        return pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids = coalesce(array_compact("ids"), array())
    ids_df = encoded.select(col("doc_id").cast("long"), ids.alias("ids"))
    return workers.map_batches(ids_df, decode_batch, "doc_id long, decoded binary")


class Codec:
    def __init__(
        self,
        ranks: dict[bytes, int],
        mask: CharacterMask | None = None,
        leaf_chars: int = LEAF_CHARS,
    ):
        self._mask = mask or tiktoken_mask()
        self._leaf_chars = leaf_chars
        self._tokens = {data: chr(rank) for data, rank in ranks.items()}
        self._bytes = {token: data for data, token in self._tokens.items()}
        bytes_by_id = map(self._bytes.get, map(chr, range(max(ranks.values()) + 1)))
        self._bytes_by_id = pa.array(bytes_by_id, pa.large_binary())
        self._pieces = _BoundedCache(self._encode_piece, 500_000)
        self._halves = _BoundedCache(self._encode_bytes, 150_000)
        self._windows = _BoundedCache(self._encode_again, 150_000)

    def encode(self, text: str) -> np.ndarray:
        tokens = "".join(map(self._pieces.__getitem__, self._matches(text)))
        return np.frombuffer(np.array(tokens), np.int32, len(tokens))

    def decode(self, ids: pa.Array) -> bytes:
        if len(ids) <= LEAF_TOKENS:
            token_bytes = self._bytes_by_id.take(ids)
            return token_bytes.buffers()[2][
                : token_bytes.total_values_length
            ].to_pybytes()
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Return the encoding of two concatenated byte strings, given the encoding of each.

        A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the
        encoding of its own bytes. This already holds inside and outside the re-encoded window, so
        the result is correct once it also holds for the two pairs that cross the window's edges.
        """
        left_size = 1
        right_size = 1
        window_cache = self._windows
        while left and right:
            window = left[-left_size:] + right[:right_size]
            if (reencoded := window_cache[window]) == window:
                break
            edge_pair = left[-left_size - 1 : -left_size] + reencoded[0]
            left_stable = left_size >= len(left) or window_cache[edge_pair] == edge_pair
            edge_pair = reencoded[-1] + right[right_size : right_size + 1]
            right_stable = (
                right_size >= len(right) or window_cache[edge_pair] == edge_pair
            )
            if left_stable and right_stable:
                return left[:-left_size] + reencoded + right[right_size:]
            left_size = left_size if left_stable else 2 * left_size
            right_size = right_size if right_stable else 2 * right_size
        return left + right

    def _matches(self, text: str) -> list[str]:
        """Pre-tokenize the masked text, then split the original at the same offsets."""
        masked = self._mask(text)
        pieces = self._split(masked, 0, len(masked))
        if masked == text:
            return pieces
        offsets = accumulate(map(len, pieces), initial=0)
        return [text[start:stop] for start, stop in pairwise(offsets)]

    def _split(self, text: str, start: int, stop: int) -> list[str]:
        """Return the matches of the pre-tokenization pattern in ``text[start:stop]``."""
        if stop - start <= self._leaf_chars:
            return PRETOKENIZE_PATTERN.findall(text, start, stop, concurrent=False)
        middle = (start + stop) // 2
        left = self._split(text, start, middle)
        right = self._split(text, middle, stop)
        rescan_start = middle - sum(map(len, left[-OPEN_PIECES:]))
        del left[-OPEN_PIECES:]
        # The pattern has no lookbehind, so after a boundary shared with the right half, all
        # remaining matches are identical.
        num_consumed, boundary = 0, middle
        for match in PRETOKENIZE_PATTERN.finditer(text, rescan_start, stop):
            left.append(match[0])
            while boundary < match.end():
                num_consumed, boundary = num_consumed + 1, boundary + len(
                    right[num_consumed]
                )
            if boundary == match.end():
                break
        return left + right[num_consumed:]

    def _encode_piece(self, piece: str) -> Tokens:
        data = piece.encode()
        return self._tokens.get(data) or self._encode_bytes(data)

    def _encode_bytes(self, data: bytes) -> Tokens:
        if len(data) == 1:
            return self._tokens[data]
        middle = len(data) // 2
        return self.join(self._halves[data[:middle]], self._halves[data[middle:]])

    def _encode_again(self, window: Tokens) -> Tokens:
        """Re-encode a window with standard BPE: merge the lowest-rank pair, leftmost first."""
        data = b"".join(map(self._bytes.__getitem__, window))
        get_rank = self._tokens.get
        size = len(data)
        # Linked list by byte offset: the end of the part starting there, and the previous start.
        ends = [*range(1, size + 1), None]
        prev_starts = list(range(-1, size))
        pairs = ((get_rank(data[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
        heap = sorted(pair for pair in pairs if pair[0])
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if ends[start] != boundary or ends[boundary] != end:
                continue
            ends[start], ends[boundary], prev_starts[end] = end, None, start
            if start and (rank := get_rank(data[prev_starts[start] : end])):
                heapq.heappush(heap, (rank, prev_starts[start], start, end))
            if end < size and (rank := get_rank(data[start : ends[end]])):
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return "".join(
            [self._tokens[data[start:end]] for start, end in enumerate(ends) if end]
        )


class _BoundedCache(dict):
    """Memoize ``compute`` for short keys. When full, evict the newer half, whose keys are rarer."""

    __slots__ = ("_capacity", "_compute")

    def __init__(self, compute: Callable, capacity: int):
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) >= self._capacity:
            for _ in range(self._capacity // 2):
                self.popitem()
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class _TaskLocal:
    """Per-task codec. Each task unpickles its own copy, so caches do not leak into later jobs."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        self._vocabulary = broadcast_vocabulary(spark, ranks_path)
        self._mask = workers.share(spark, tiktoken_mask())

    @functools.cached_property
    def codec(self) -> Codec:
        return Codec(parse_ranks(self._vocabulary.value), self._mask.value)


@functools.lru_cache(maxsize=1)
def parse_ranks(content: bytes) -> dict[bytes, int]:
    lines = map(bytes.split, filter(None, content.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _decode_lists(codec: Codec, id_lists: pa.ListArray) -> pa.Array:
    return pa.array((codec.decode(ids.values) for ids in id_lists), pa.binary())
