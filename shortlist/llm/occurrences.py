"""Phrase occurrence tables, stored in sorted blocks of whole documents.

A block is one row with two compressed tables. ``occurrences`` holds ``piece`` (the text segment),
``position`` and ``group``, sorted by the first two. ``groups`` holds the block's distinct phrases
with their ``count``, so only one row per phrase and block is shuffled, however common the phrase.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from shortlist import workers
from shortlist.kernels.arrays import positions_in_list
from shortlist.llm.documents import map_text_batches, materialize, to_utf8_bytes
from shortlist.llm.words import WordSpans, build_normalization_table
from shortlist.operators.skew import repartition_by_keys

# Phrases never span these bytes; spaces and tabs only separate words.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_FOLDING = build_normalization_table(SEGMENT_DELIMITERS + b" \t")
TEXT_BYTES_PER_BLOCK = 4 * 2**20
BLOCK_SCHEMA = "occurrences binary, groups binary"
WORD_KEY_SCHEMA = "lang string, phrase string"
# A multi-word phrase is keyed by the ids of its head (last word dropped) and tail (first dropped).
EXTENSION_KEY_SCHEMA = "head long, tail long"
# Parquet would otherwise buffer at least a hundred of these large rows.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 8 * 2**20,
}


def build_word_occurrences(texts_df: DataFrame) -> DataFrame:
    """Materialize the word occurrences of ``lang, text`` rows, grouped by ``WORD_KEY_SCHEMA``."""
    return _materialize_blocks(
        map_text_batches(
            texts_df, _build_word_block, BLOCK_SCHEMA, TEXT_BYTES_PER_BLOCK
        )
    )


def read_groups(blocks_df: DataFrame, key_schema: str) -> DataFrame:
    """Return each group's ``key_schema`` columns, ``count``, ``block`` and ``group``."""

    def deserialize_groups(batches: workers.Batches) -> workers.Batches:
        for block_id, serialized in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            groups = _deserialize_batch(serialized)
            group_ids = pa.array(np.arange(len(groups), dtype=np.int32))
            with_block_id = groups.append_column(
                "block", pa.repeat(block_id, len(groups))
            )
            yield with_block_id.append_column("group", group_ids)

    schema = f"{key_schema}, count long, block long, group int"
    return workers.map_partitions(
        blocks_df.select("block", "groups"), deserialize_groups, schema
    )


def extend_phrases(blocks_df: DataFrame, frequent: DataFrame) -> DataFrame:
    """Materialize the occurrences of phrases one word longer, grouped by ``EXTENSION_KEY_SCHEMA``.

    ``frequent`` gives the ``block`` and ``group`` of the occurrences to keep, and their phrase id
    in ``number``. Those are merge-joined with themselves on the segment and the next position. This
    needs no shuffle or sort, because a segment lies in one block and the sort order is preserved.
    """
    # Materializing frees the semi-join's shuffle files before the next shuffle is written.
    frequent_groups_df = materialize(
        frequent.selectExpr("block AS home", "group", "number"), "frequent-groups"
    )
    grouped_blocks = repartition_by_keys(
        blocks_df.select("block", "occurrences"), "block"
    ).groupBy("block")
    cogrouped = grouped_blocks.cogroup(
        repartition_by_keys(frequent_groups_df, "home").groupBy("home")
    )
    return _materialize_blocks(cogrouped.applyInArrow(_extend_block, BLOCK_SCHEMA))


def _materialize_blocks(blocks_df: DataFrame) -> DataFrame:
    with_ids_df = blocks_df.withColumn("block", monotonically_increasing_id())
    return materialize(with_ids_df, "occurrences", SMALL_ROW_GROUP_OPTIONS)


def _build_word_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = WordSpans(to_utf8_bytes(batch["text"]), WORD_FOLDING)
    is_delimiter = np.isin(np.arange(256), list(SEGMENT_DELIMITERS))
    segment_ends = np.flatnonzero(is_delimiter[np.frombuffer(words.data, np.uint8)])
    segment_ids = np.searchsorted(segment_ends, words.begins)
    langs = batch["lang"].dictionary_encode()
    tokens = words.spellings().dictionary_encode()
    codes = langs.indices.to_numpy()[words.owners], tokens.indices.to_numpy()
    group_ids, lang_codes, token_codes = _factorize_pairs(*codes)
    key_columns = {
        "lang": langs.dictionary.take(lang_codes).cast(pa.string()),
        "phrase": tokens.dictionary.take(token_codes).cast(pa.string()),
    }
    return _block(
        segment_ids, positions_in_list(np.bincount(segment_ids)), group_ids, key_columns
    )


def _extend_block(block: pa.Table, frequent: pa.Table) -> pa.Table:
    segment_ids, positions, group_ids = map(
        np.asarray, _deserialize_batch(block["occurrences"][0]).columns
    )
    row_by_group = np.full(group_ids.max(initial=0) + 1, -1, np.int32)
    row_by_group[frequent["group"].to_numpy()] = np.arange(len(frequent))
    is_frequent = row_by_group[group_ids] >= 0
    segment_ids = segment_ids[is_frequent]
    positions = positions[is_frequent]
    rows = row_by_group[group_ids[is_frequent]]
    left = np.flatnonzero(
        (segment_ids[:-1] == segment_ids[1:]) & (positions[:-1] + 1 == positions[1:])
    )
    group_ids, head_rows, tail_rows = _factorize_pairs(rows[left], rows[left + 1])
    phrase_ids = frequent["number"].to_numpy()
    key_columns = {"head": phrase_ids[head_rows], "tail": phrase_ids[tail_rows]}
    return pa.table(_block(segment_ids[left], positions[left], group_ids, key_columns))


def _factorize_pairs(
    left_codes: np.ndarray, right_codes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Factorize pairs of 32-bit codes, returning each pair's id and each id's left and right code.

    Ids are assigned in sorted order, which compresses far better on disk and in a shuffle.
    """
    unique_pairs, pair_ids = np.unique(
        left_codes.astype(np.int64) << 32 | right_codes, return_inverse=True
    )
    return pair_ids.astype(np.int32), unique_pairs >> 32, unique_pairs & (2**32 - 1)


def _block(
    segment_ids: np.ndarray,
    positions: np.ndarray,
    group_ids: np.ndarray,
    key_columns: dict,
) -> pa.RecordBatch:
    location_columns = {
        "piece": segment_ids.astype(np.int32),
        "position": positions.astype(np.int32),
    }
    occurrences = location_columns | {"group": group_ids}
    groups = key_columns | {"count": np.bincount(group_ids)}
    return pa.record_batch(
        {
            "occurrences": [_serialize_columns(occurrences)],
            "groups": [_serialize_columns(groups)],
        }
    )


def _serialize_columns(columns: dict) -> bytes:
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(serialized: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(serialized.as_buffer(), options=options).read_next_batch()
