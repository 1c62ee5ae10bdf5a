"""Candidate pair generation for passages duplicated across documents, ignoring line breaks.

Each window of ``length`` words is keyed by the MinHash of its first three quarters, using shingles
a quarter of a window long. An edited copy is guaranteed to collide if three quarters of a window
are intact, and is likely to with less. Consecutive windows with the same key are collapsed into one
*run*, giving about one row per dozen words. Identical runs are matched by fingerprint, and only the
distinct versions of a run are compared window by window. The number of pairs is therefore linear,
not quadratic, in the number of documents that share a passage.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lag, struct, xxhash64

from shortlist.kernels.arrays import (
    parent_indices,
    positions_in_list,
    to_record_batch,
    to_ragged,
)
from shortlist.llm.documents import (
    map_text_batches,
    materialize,
    materialize_result,
    to_utf8_bytes,
)
from shortlist.llm.words import WordSpans
from shortlist.operators.skew import disable_broadcast, salted_join, repartition_by_keys

# ``begin`` and ``end`` are the byte offsets of a run, including its surrounding context.
RUN_SCHEMA = "doc_id long, begin int, end int, key long, fingerprint long"
WINDOW_SCHEMA = "doc_id long, begin int, end int, fingerprint long"
CONTEXT_WINDOWS = 2
EXCERPT_BYTES = 2**18


def find_excerpt_pairs(texts: DataFrame, length: int) -> DataFrame:
    """Return the ``doc_id``, ``begin`` and ``text`` of each candidate excerpt and its ``source``.

    Every window that also occurs in an earlier document is covered by an excerpt paired with that
    occurrence. Each run is also paired with the first run that has the same key, which is how
    edited copies are detected.
    """
    runs = materialize_result(
        partial(_find_colliding_runs, texts, length), "colliding-runs"
    )
    versions = materialize(
        _find_first_occurrences(runs, F.min("key").alias("key")), "versions"
    )
    candidates = _find_candidate_texts(texts, runs, versions)
    pairs = materialize_result(
        partial(_find_span_pairs, runs, versions, candidates, length), "paired-spans"
    )

    candidates = disable_broadcast(candidates.drop("keys"))
    source_spans = pairs.select("source", "source.*").distinct()
    sources = source_spans.join(candidates, "doc_id").select(
        "source", extract_excerpt().alias("source_text")
    )
    with_source_text = salted_join(
        pairs, materialize(sources, "sources"), ["source"], xxhash64("doc_id")
    )
    with_both_texts = repartition_by_keys(with_source_text, "doc_id").join(
        candidates, "doc_id"
    )
    return with_both_texts.withColumn("text", extract_excerpt()).drop("end")


def extract_excerpt() -> Column:
    """Return the bytes of ``text`` from ``begin`` to ``end``."""
    return (
        col("text").cast("binary").substr(col("begin") + 1, col("end") - col("begin"))
    )


def _find_colliding_runs(texts: DataFrame, length: int) -> DataFrame:
    runs = materialize(
        map_text_batches(texts, partial(_list_runs, length), RUN_SCHEMA), "runs"
    )
    return _filter_shared_keys(runs)


def _filter_shared_keys(rows: DataFrame) -> DataFrame:
    """Keep the rows whose key occurs in more than one document."""
    key_stats = rows.groupBy("key").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    shared_keys = materialize(key_stats.filter("is_shared").select("key"), "shared")
    return rows.join(shared_keys.hint("shuffle_hash"), "key", "left_semi")


def _find_first_occurrences(rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    source = F.min(struct("doc_id", "begin", "end")).alias("source")
    return rows.groupBy("fingerprint").agg(
        source, F.max("doc_id").alias("last"), *extra_aggs
    )


def _find_later_occurrences(rows: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    duplicated = first_occurrences.filter("source.doc_id < last").hint("shuffle_hash")
    later_occurrences = rows.join(duplicated, "fingerprint").filter(
        "doc_id > source.doc_id"
    )
    return later_occurrences.select("doc_id", "begin", "end", "source")


def _find_candidate_texts(
    texts: DataFrame, runs: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return texts with a colliding run, and the ``keys`` whose runs differ between documents."""
    variant_keys = _filter_shared_keys(versions.select("key", "source.doc_id"))
    candidates = variant_keys.unionByName(
        runs.select("doc_id").distinct(), allowMissingColumns=True
    )
    candidates = candidates.groupBy("doc_id").agg(collect_set("key").alias("keys"))
    return materialize(
        texts.join(candidates.hint("shuffle_hash"), "doc_id"), "suspects"
    )


def _find_span_pairs(
    runs: DataFrame, versions: DataFrame, suspects: DataFrame, length: int
) -> DataFrame:
    variant_texts = suspects.filter("size(keys) > 0")
    windows = materialize(
        map_text_batches(variant_texts, partial(_list_windows, length), WINDOW_SCHEMA),
        "windows",
    )
    seeds = _find_later_occurrences(runs, versions).union(
        _find_later_occurrences(windows, _find_first_occurrences(windows))
    )
    return _merge_overlapping_spans(seeds.distinct())


def _merge_overlapping_spans(seeds: DataFrame) -> DataFrame:
    """Merge span pairs that overlap in both documents, up to about ``EXCERPT_BYTES``."""
    partition_cols = ["doc_id", "source_id", "section"]
    window_spec = Window.partitionBy(*partition_cols).orderBy("begin", "end", "source")
    overlaps_previous = (
        (col("begin") <= lag("end").over(window_spec))
        & (col("source.begin") <= lag("source.end").over(window_spec))
        & (col("source.end") >= lag("source.begin").over(window_spec))
    )
    chain_id = count_if("is_break").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    source = struct(
        col("source_id").alias("doc_id"),
        F.min("source.begin").alias("begin"),
        F.max("source.end").alias("end"),
    )
    return (
        seeds.selectExpr(
            "*", "source.doc_id AS source_id", f"begin div {EXCERPT_BYTES} AS section"
        )
        .withColumn("is_break", ~overlaps_previous)
        .withColumn("chain", chain_id)
        .groupBy(*partition_cols, "chain")
        .agg(
            F.min("begin").alias("begin"),
            F.max("end").alias("end"),
            source.alias("source"),
        )
        .select("doc_id", "begin", "end", "source")
    )


def _runs(words: WordSpans, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's first word index, window count and MinHash key."""
    firsts = words.windows(length)
    shingle_width = math.ceil(length / 4)
    min_hashes = words.run_hashes(
        np.arange(len(words) - shingle_width + 1), shingle_width
    )
    covered = 1
    num_shingles = math.ceil(3 * length / 4) - shingle_width + 1
    while covered < num_shingles:
        step = min(covered, num_shingles - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    keys = min_hashes[firsts].view(np.int64)
    is_run_start = np.ones(len(firsts), bool)
    is_run_start[1:] = (keys[1:] != keys[:-1]) | (np.diff(words.owners[firsts]) > 0)
    return (
        firsts[is_run_start],
        np.diff(np.flatnonzero(is_run_start), append=len(firsts)),
        keys[is_run_start],
    )


def _list_runs(length: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = WordSpans(to_utf8_bytes(batch["text"]))
    return _build_run_batch(batch, words, length, *_runs(words, length))


def _list_windows(length: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """For each run whose key is in its text's ``keys``, emit a row for the key and one per window.

    Windows are deduplicated per run, since repetitive text yields one long run with few distinct
    windows.
    """
    words = WordSpans(to_utf8_bytes(batch["text"]))
    firsts, counts, keys = _runs(words, length)
    entries, variant_keys = to_ragged(batch["keys"])
    # Offset each key by its text's index so that keys only match within the same text.
    is_variant = pc.is_in(
        keys + words.owners[firsts], pa.array(variant_keys + parent_indices(entries))
    )
    firsts, counts, keys = (
        column[np.asarray(is_variant)] for column in (firsts, counts, keys)
    )
    runs = _build_run_batch(batch, words, length, firsts, counts, keys).select(
        ["doc_id", "begin", "end"]
    )
    window_hashes = words.run_hashes(
        np.repeat(firsts, counts) + positions_in_list(counts), length
    )
    entries = {
        "run": np.r_[parent_indices(counts), np.arange(len(runs))],
        "fingerprint": np.r_[window_hashes.view(np.int64), keys],
    }
    run_idx, fingerprint = to_record_batch(
        pa.table(entries).group_by(list(entries), use_threads=False).aggregate([])
    ).columns
    return runs.take(run_idx).append_column("fingerprint", fingerprint)


def _build_run_batch(
    batch: pa.RecordBatch,
    words: WordSpans,
    length: int,
    firsts: np.ndarray,
    window_counts: np.ndarray,
    keys: np.ndarray,
) -> pa.RecordBatch:
    text_idx = words.owners[firsts]
    run_lengths = window_counts + length - 1
    context_words = CONTEXT_WINDOWS * length
    starts = np.maximum(firsts - context_words, words.firsts[text_idx])
    stops = np.minimum(
        firsts + run_lengths + context_words,
        words.firsts[text_idx] + words.counts[text_idx],
    )
    begins, ends = words.byte_spans(starts, stops - starts)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(text_idx),
            "begin": begins,
            "end": ends,
            "key": keys,
            "fingerprint": words.run_hashes(firsts, run_lengths).view(np.int64),
        }
    )
