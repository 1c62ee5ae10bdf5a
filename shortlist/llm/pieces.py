"""Select the pieces (word n-grams) of benchmark items that minimize candidate matches.

Any k + 1 non-overlapping pieces suffice for a budget of k edits; they need not be equally long or
cover the item. A piece's cost is its expected frequency in text similar to the benchmark. A prefix
shared by thousands of questions is therefore either skipped or combined with item-specific words.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, monotonically_increasing_id, struct

from shortlist.kernels.arrays import from_ragged, parent_indices, positions_in_list
from shortlist.llm.documents import (
    map_text_batches,
    materialize,
    to_utf8_bytes,
    sanitize_text,
)
from shortlist.llm.words import PUNCTUATION_SPLIT_TABLE, WordSpans
from shortlist.operators.skew import lookup_join, disable_broadcast

NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"
UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
SPLIT_ITEM_SCHEMA = (
    "item_no long, item_id long, words array<long>,"
    " pieces array<struct<hash: long, offset: long, width: long>>"
)
# Each width costs one scan of the documents' words, and 5-grams are selective enough.
PIECE_WIDTHS = (5, 4, 3, 2, 1)
PIECES_PER_SECTION = 64
ITEM_BYTES_PER_BATCH = 2**17


def tokenize_normalized(texts: pa.Array) -> WordSpans:
    """Split into lowercase words without punctuation; unspaced scripts get one word per character."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), NON_ASCII_PUNCTUATION, " ")
    return WordSpans(
        to_utf8_bytes(pc.replace_substring_regex(texts, UNSPACED_SCRIPTS, r" \0 ")),
        PUNCTUATION_SPLIT_TABLE,
    )


def cut_items(items: DataFrame, edit_percent: int) -> DataFrame:
    """Split each distinct item into pieces, dropping items that have no words.

    Returns ``SPLIT_ITEM_SCHEMA`` rows with a unique ``item_no``.
    """
    distinct_df = items.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    with_ids_df = materialize(
        distinct_df.withColumn("item_no", monotonically_increasing_id()), "items"
    )
    ngrams_df = materialize(
        map_text_batches(
            with_ids_df, _list_ngrams, "item_no long, run long, width long"
        ),
        "item-runs",
    )
    repeated_df = ngrams_df.groupBy("run").count().filter("count > 1")
    repeated_by_item = lookup_join(ngrams_df, repeated_df, "run", "inner").groupBy(
        "item_no"
    )
    counts_df = repeated_by_item.agg(
        collect_set(struct("run", "count")).alias("counts")
    )
    split_batch = partial(
        _split_items, edit_percent, ngrams_df.filter("width = 1").count()
    )
    with_counts_df = with_ids_df.join(disable_broadcast(counts_df), "item_no", "left")
    return map_text_batches(
        with_counts_df, split_batch, SPLIT_ITEM_SCHEMA, ITEM_BYTES_PER_BATCH
    ).filter("size(words) > 0")


def select_min_cost_pieces(
    costs: np.ndarray, num_pieces: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and widths of the cheapest ``num_pieces`` disjoint pieces per section.

    Sections are word sequences of equal length. ``costs[w, section, end]`` is the cost of the
    piece of ``PIECE_WIDTHS[w]`` words whose last word is at ``end``.
    """
    _, num_sections, length = costs.shape
    min_costs = np.zeros((num_sections, length + 1))
    backpointers = []
    for _ in range(num_pieces):
        totals = np.full((len(PIECE_WIDTHS), num_sections, length + 1), np.inf)
        for total, cost, width in zip(totals, costs, PIECE_WIDTHS):
            total[:, width:] = min_costs[:, :-width] + cost[:, width - 1 :]
        cost_by_end = totals.min(axis=0)
        min_costs = np.minimum.accumulate(cost_by_end, axis=1)
        stops = np.maximum.accumulate(
            (cost_by_end == min_costs) * np.arange(length + 1), axis=1
        )
        backpointers.append((stops, np.take(PIECE_WIDTHS, totals.argmin(axis=0))))
    section_indices = np.arange(num_sections)
    offset = length
    pieces = []
    for stops, widths in reversed(backpointers):
        stop = stops[section_indices, offset]
        offset = stop - widths[section_indices, stop]
        pieces.append((offset, stop - offset))
    return tuple(np.transpose(pieces[::-1], (1, 2, 0)))


def _list_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = tokenize_normalized(batch["text"])
    starts_by_width = [words.windows(width) for width in PIECE_WIDTHS]
    starts = np.concatenate(starts_by_width)
    widths = np.repeat(PIECE_WIDTHS, list(map(len, starts_by_width)))
    ngram_hashes = words.run_hashes(starts, widths).view(np.int64)
    item_nos = batch["item_no"].take(words.owners[starts])
    return pa.record_batch({"item_no": item_nos, "run": ngram_hashes, "width": widths})


def _compute_piece_costs(
    words: WordSpans, ngram_counts: pa.StructArray, total_words: int
) -> np.ndarray:
    """Return n-gram costs, indexed by width and last word.

    The cost is the number of other occurrences plus the count expected under a unigram model.
    """

    def lookup_counts(width: int) -> np.ndarray:
        ngram_hashes = words.run_hashes(np.arange(len(words) - width + 1), width).view(
            np.int64
        )
        count_indices = pc.index_in(ngram_hashes, ngram_counts.field("run"))
        return ngram_counts.field("count").take(count_indices).fill_null(1).to_numpy()

    cumulative_surprisal = np.r_[0, np.cumsum(np.log(total_words / lookup_counts(1)))]
    costs = np.full((len(PIECE_WIDTHS), len(words)), np.inf)
    for cost, width in zip(costs, PIECE_WIDTHS):
        expected_counts = total_words * np.exp(
            cumulative_surprisal[:-width] - cumulative_surprisal[width:]
        )
        cost[width - 1 :] = lookup_counts(width) - 1 + expected_counts
    return costs


def _split_items(
    edit_percent: int, total_words: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Split items into pieces. Long items are processed in sections to keep the work linear."""
    words = tokenize_normalized(batch["text"])
    costs = _compute_piece_costs(words, batch["counts"].flatten(), total_words)
    pieces_per_item = np.where(
        words.counts > 0, words.counts * edit_percent // 100 + 1, 0
    )
    item_indices = parent_indices(pieces_per_item)
    piece_positions = positions_in_list(pieces_per_item)
    first_pieces = np.flatnonzero(piece_positions % PIECES_PER_SECTION == 0)
    piece_counts = np.diff(first_pieces, append=len(item_indices))
    section_starts = (
        words.firsts[item_indices]
        + piece_positions * words.counts[item_indices] // pieces_per_item[item_indices]
    )[first_pieces]
    section_lengths = np.diff(section_starts, append=len(words))

    piece_starts, widths = np.empty((2, len(item_indices)), np.int64)
    for length, num_pieces in set(zip(section_lengths.tolist(), piece_counts.tolist())):
        same_shape = (section_lengths == length) & (piece_counts == num_pieces)
        starts = section_starts[same_shape, None]
        piece_indices = first_pieces[same_shape, None] + np.arange(num_pieces)
        offsets, widths[piece_indices] = select_min_cost_pieces(
            costs[:, starts + np.arange(length)], num_pieces
        )
        piece_starts[piece_indices] = starts + offsets
    fields = (
        words.run_hashes(piece_starts, widths).view(np.int64),
        piece_starts - words.firsts[item_indices],
        widths,
    )
    selected_pieces = pa.StructArray.from_arrays(fields, ["hash", "offset", "width"])
    return pa.record_batch(
        {
            **{name: batch[name] for name in ("item_no", "item_id")},
            "words": from_ragged(words.counts, words.hashes.view(np.int64)),
            "pieces": from_ragged(pieces_per_item, selected_pieces),
        }
    )
