"""Benchmark decontamination: fuzzy matching of benchmark items against documents.

An item that allows k word edits (substitutions, insertions or deletions) is split into k + 1
n-grams, called pieces. By the pigeonhole principle, k edits leave at least one piece intact, so
exact piece hits locate every candidate match. Candidates are then verified with Myers'
bit-parallel edit distance algorithm.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from shortlist import settings, workers
from shortlist.kernels.arrays import (
    parent_indices,
    positions_in_list,
    to_record_batch,
    list_offsets,
    to_ragged,
)
from shortlist.llm.documents import (
    select_id_and_text,
    map_text_batches,
    deduplicate_by_id,
    slice_by_budget,
    materialize_result,
    exclude_documents,
)
from shortlist.llm.edit_distance import SymbolSequences, find_best_match_ends
from shortlist.llm.pieces import cut_items, tokenize_normalized
from shortlist.llm.words import WordSpans
from shortlist.operators.skew import lookup_join, disable_broadcast

MATCH_SCHEMA = "doc_id long, item_id long, item_words long, edits long, first_word long, last_word long"
INDEX_BYTES_EXPR = "8 * size(words) + 32 * size(pieces) + 24"
FILTER_BITS_PER_PIECE = 64
HITS_PER_BATCH = 2**18
WORDS_PER_BATCH = 2**19


@dataclass(frozen=True)
class DecontaminationConfig:
    """Match tolerance: an item of n words allows ``n * edit_percent // 100`` word edits."""

    edit_percent: int = 20

    def __post_init__(self) -> None:
        if not 0 <= self.edit_percent < 100:
            raise ValueError(f"an item must keep at least one word: {self}")


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    Each row describes the closest match, with ties going to the earliest: its ``edits`` and its
    zero-based ``first_word`` and ``last_word``. All items with at least one word are searched for.
    Very short items can match by chance, so callers may want to filter on ``item_words``. Case and
    punctuation are ignored; in scripts without spaces each character is a word. If the items fit
    within the broadcast limit, they are broadcast and the documents are scanned once. Otherwise
    they are joined on piece hashes.

    Null and empty texts match nothing, and long texts are not truncated. Duplicate items count
    once. Each document row is matched independently, regardless of its id. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    return materialize_result(
        partial(_matches, select_id_and_text(documents), items, rules), "leaks"
    )


def drop_leaks(
    documents: DataFrame,
    items: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Deduplicate documents by id and drop those flagged by ``find_leaks``, keeping all columns."""
    documents = deduplicate_by_id(documents)
    return exclude_documents(documents, partial(find_leaks, documents, items, rules))


class SeedHits(NamedTuple):
    """Candidate start positions of items within texts, each implied by one exact piece hit."""

    text: np.ndarray
    item: np.ndarray
    start: np.ndarray


class PieceFilter(NamedTuple):
    """The distinct piece widths and a single-hash Bloom filter that fits the broadcast limit."""

    widths: list[int]
    bits: np.ndarray

    @classmethod
    def of_pieces(cls, pieces: DataFrame) -> PieceFilter:
        counts_by_width = dict(pieces.groupBy("width").count().collect())
        target_blocks = sum(counts_by_width.values()) * FILTER_BITS_PER_PIECE // 64
        num_blocks = (
            2
            ** min(
                target_blocks, settings.broadcast_bytes(pieces.sparkSession) // 32
            ).bit_length()
        )
        by_block = pieces.groupBy(expr(f"shiftright(hash, 6) & {num_blocks - 1}"))
        block_idx, bitmasks = by_block.agg(
            expr("bit_or(shiftleft(1L, int(hash & 63)))")
        ).toArrow()
        bits = np.zeros(num_blocks, np.int64)
        bits[block_idx.to_numpy()] = bitmasks.to_numpy()
        return cls(sorted(counts_by_width), bits)

    def likely_runs(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and hash of each n-gram matching a piece, plus a few false positives."""
        candidates = [np.empty((2, 0), np.int64)]
        for width in self.widths:
            starts = words.windows(width)
            hashes = words.run_hashes(starts, width).view(np.int64)
            in_filter = (
                self.bits[hashes >> 6 & len(self.bits) - 1] >> (hashes & 63) & 1 == 1
            )
            candidates.append([starts[in_filter], hashes[in_filter]])
        return tuple(np.hstack(candidates))


class PieceIndex:
    """An index of tokenized items, searchable by their sorted piece hashes."""

    def __init__(self, items: pa.RecordBatch):
        self.ids = items["item_id"]
        self.words = items["words"]
        hashes, offsets, _ = map(np.asarray, items["pieces"].flatten().flatten())
        item_idx = parent_indices(items["pieces"].value_lengths().to_numpy())
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = item_idx[order]
        self._offsets = offsets[order]

    def hits(
        self, words: WordSpans, starts: np.ndarray, hashes: np.ndarray
    ) -> Iterator[SeedHits]:
        lower_bounds = np.searchsorted(self._hashes, hashes, "left")
        counts = np.searchsorted(self._hashes, hashes, "right") - lower_bounds
        for chunk in slice_by_budget(counts, HITS_PER_BATCH):
            piece_idx = np.repeat(
                lower_bounds[chunk], counts[chunk]
            ) + positions_in_list(counts[chunk])
            hit_starts = np.repeat(starts[chunk], counts[chunk])
            text_idx = words.owners[hit_starts]
            yield SeedHits(
                text_idx,
                self._items[piece_idx],
                hit_starts - words.firsts[text_idx] - self._offsets[piece_idx],
            )


def _matches(
    texts: DataFrame, items: DataFrame, rules: DecontaminationConfig
) -> DataFrame:
    spark = texts.sparkSession
    items = materialize_result(
        partial(cut_items, items, rules.edit_percent), "cut-items"
    )
    piece_filter = PieceFilter.of_pieces(items.select(inline("pieces")))
    index_bytes = items.agg(F.sum(expr(INDEX_BYTES_EXPR))).first()[0] or 0
    if (num_shards := math.ceil(index_bytes / settings.broadcast_bytes(spark))) > 1:
        return _match_via_join(texts, items, piece_filter, num_shards, rules)
    broadcast_index = workers.share(
        spark, (piece_filter, PieceIndex(to_record_batch(items.toArrow())))
    )

    def match_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, (piece_filter, index) = (
            tokenize_normalized(batch["text"]),
            broadcast_index.value,
        )
        hits = index.hits(words, *piece_filter.likely_runs(words))
        return _verify_hits(batch["doc_id"], words, index.ids, index.words, hits, rules)

    return map_text_batches(texts, match_batch, MATCH_SCHEMA)


def _match_via_join(
    texts: DataFrame,
    items: DataFrame,
    piece_filter: PieceFilter,
    num_shards: int,
    rules: DecontaminationConfig,
) -> DataFrame:
    """Join each text to its candidate items and verify them, at most one item shard per row."""
    broadcast_filter = workers.share(texts.sparkSession, piece_filter)

    def list_candidate_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = tokenize_normalized(batch["text"])
        ngram_starts, hashes = broadcast_filter.value.likely_runs(words)
        text_idx = words.owners[ngram_starts]
        positions = ngram_starts - words.firsts[text_idx]
        return pa.record_batch(
            {"key": batch["key"].take(text_idx), "hash": hashes, "word": positions}
        )

    def verify_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        item_ids, item_words, starts = batch["suspects"].flatten().flatten()
        counts, starts = to_ragged(starts)
        item_idx = parent_indices(counts)
        text_idx = parent_indices(batch["suspects"].value_lengths().to_numpy())
        words = tokenize_normalized(batch["text"])
        hits = [SeedHits(text_idx[item_idx], item_idx, starts)]
        return _verify_hits(batch["doc_id"], words, item_ids, item_words, hits, rules)

    keyed_texts = texts.withColumn("key", xxhash64("doc_id", "text"))
    ngrams = map_text_batches(
        keyed_texts, list_candidate_ngrams, "key long, hash long, word long"
    )
    hits = ngrams.join(
        disable_broadcast(items.select("item_no", inline("pieces"))), "hash"
    )
    starts = hits.groupBy("key", "item_no").agg(
        expr("collect_set(word - offset) AS starts")
    )
    candidates = (
        lookup_join(starts, disable_broadcast(items.drop("pieces")), "item_no", "inner")
        .groupBy("key", pmod(xxhash64("item_no"), lit(num_shards)).alias("share"))
        .agg(collect_list(struct("item_id", "words", "starts")).alias("suspects"))
    )
    return map_text_batches(
        keyed_texts.join(disable_broadcast(candidates), "key"),
        verify_batch,
        MATCH_SCHEMA,
    )


def _verify_hits(
    doc_ids: pa.Array,
    words: WordSpans,
    item_ids: pa.Array,
    item_words: pa.ListArray,
    hits: Iterable[SeedHits],
    rules: DecontaminationConfig,
) -> pa.RecordBatch:
    """Verify seed hits by edit distance and return the matches as ``MATCH_SCHEMA`` rows."""
    lengths, symbols = to_ragged(item_words)
    items = SymbolSequences(symbols.view(np.uint64), list_offsets(lengths), lengths)
    max_edits = lengths * rules.edit_percent // 100
    matches = [np.empty((5, 0), np.int64)]
    for hit_batch in hits:
        text_idx, item_idx, windows = _build_search_windows(
            words, lengths, max_edits, hit_batch
        )
        for chunk in slice_by_budget(
            windows.lengths + lengths[item_idx], WORDS_PER_BATCH
        ):
            pair_idx, *match_fields = _find_closest_matches(
                items.take(item_idx[chunk]),
                windows.take(chunk),
                max_edits[item_idx[chunk]],
            )
            matches.append(
                _best_per_pair(
                    np.stack(
                        [
                            text_idx[chunk][pair_idx],
                            item_idx[chunk][pair_idx],
                            *match_fields,
                        ]
                    )
                )
            )
    text_idx, item_idx, edits, last_word, first_word = _best_per_pair(
        np.hstack(matches)
    )
    positions = first_word - words.firsts[text_idx], last_word - words.firsts[text_idx]
    columns = [
        doc_ids.take(text_idx),
        item_ids.take(item_idx),
        lengths[item_idx],
        edits,
        *positions,
    ]
    return pa.record_batch(
        columns, [field.split()[0] for field in MATCH_SCHEMA.split(",")]
    )


def _build_search_windows(
    words: WordSpans, lengths: np.ndarray, max_edits: np.ndarray, hits: SeedHits
) -> tuple[np.ndarray, np.ndarray, SymbolSequences]:
    """Return text indices, item indices and word windows to search; nearby hits share a window."""
    text_idx, item_idx, start = np.stack(hits)[:, np.lexsort(hits[::-1])]
    group_starts = _run_starts(
        np.stack([text_idx, item_idx, start // lengths[item_idx]])
    )
    text_idx = text_idx[group_starts]
    item_idx = item_idx[group_starts]
    max_start = np.maximum.reduceat(start, group_starts)
    begin = np.maximum(start[group_starts] - max_edits[item_idx], 0)
    size = (
        np.minimum(
            max_start + lengths[item_idx] + max_edits[item_idx], words.counts[text_idx]
        )
        - begin
    )
    long_enough = size >= lengths[item_idx] - max_edits[item_idx]
    return (
        text_idx[long_enough],
        item_idx[long_enough],
        SymbolSequences(words.hashes, words.firsts[text_idx] + begin, size).take(
            long_enough
        ),
    )


def _find_closest_matches(
    items: SymbolSequences, windows: SymbolSequences, max_edits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the index, edit count, last word and first word of each pair within ``max_edits``."""
    edits, ends = find_best_match_ends(items, windows)
    pair_idx = np.flatnonzero(edits <= max_edits)
    reversed_windows = windows._replace(lengths=ends + 1).take(pair_idx).reversed()
    _, offsets_from_end = find_best_match_ends(
        items.take(pair_idx).reversed(), reversed_windows
    )
    return (
        pair_idx,
        edits[pair_idx],
        reversed_windows.firsts,
        reversed_windows.firsts - offsets_from_end,
    )


def _best_per_pair(matches: np.ndarray) -> np.ndarray:
    sorted_matches = matches[:, np.lexsort(matches[::-1])]
    return sorted_matches[:, _run_starts(sorted_matches[:2])]


def _run_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(keys, prepend=keys[:, :1] - 1).any(axis=0))
