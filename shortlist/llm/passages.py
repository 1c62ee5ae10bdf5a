"""Remove repeated passages from documents using paragraph-level MinHash banding.

Paragraphs have at least ``min_words`` words and are extracted in two ways:

- A *line-based* paragraph is a long line, or a block of shorter lines up to a blank or long one. It
  uses as many bands as needed to find near-duplicates with the target recall.
- A *floating* paragraph may start at any word, since a passage is often pasted into the middle of a
  line, or rewrapped with the surrounding text. Its windows use one band, which finds all exact
  duplicates and most near-duplicates. On a collision, it is extracted by aligning the two texts.

In both cases, colliding paragraphs are linked only if their exact Jaccard similarity reaches the
threshold, and the connected components of those links determine what is removed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    length,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    zip_with,
)

from shortlist.functions.columns import evaluate_once
from shortlist.llm.alignment import AlignedSpan, find_fuzzy_spans, find_exact_spans
from shortlist.llm.components import connected_components
from shortlist.llm.documents import (
    select_id_and_text,
    map_text_batches,
    deduplicate_by_id,
    materialize,
    materialize_result,
    to_utf8_bytes,
    sanitize_text,
)
from shortlist.llm.excerpts import extract_excerpt, find_excerpt_pairs
from shortlist.llm.minhash import (
    ShingleSets,
    SignatureBuckets,
    distance_tail_probability,
    to_binary,
)
from shortlist.llm.similarity import (
    confirmed_links,
    exact_ratio,
    find_minhash_candidates,
)
from shortlist.llm.words import WordSpans
from shortlist.operators.skew import lookup_join

PARAGRAPH_SCHEMA = "doc_id long, begin int, end int, fingerprint binary"
SIGNED_PARAGRAPH_SCHEMA = f"{PARAGRAPH_SCHEMA}, signature binary"
ALIGNED_PAIR_SCHEMA = (
    f"copy struct<{PARAGRAPH_SCHEMA}>, source struct<{PARAGRAPH_SCHEMA}>"
)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for passage deduplication.

    ``recall`` is the probability that two paragraphs exactly at ``threshold`` share a band.
    A floating paragraph extends across edits of up to ``edit_words`` words; 0 means exact matches.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 64
    edit_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words <= self.min_words:
            raise ValueError(f"a paragraph must hold at least one shingle: {self}")

    def bands(self) -> np.ndarray:
        """Return signature indices by band, for the longest, then fewest, bands reaching ``recall``."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - (1 - self.threshold**rows_per_band) ** num_bands >= self.recall:
                    return np.arange(num_bands * rows_per_band).reshape(
                        num_bands, rows_per_band
                    )
        raise ValueError(f"no banding reaches this recall: {self}")

    def max_distance(self) -> int:
        """Return the signature distance above which a collision is skipped as a false positive."""
        num_hashes = self.bands().size
        max_miss_rate = (1 - self.recall) / 10
        distances = range(num_hashes + 1)
        return next(
            distance
            for distance in distances
            if distance_tail_probability(distance, num_hashes, self.threshold)
            <= max_miss_rate
        )


def remove_repeated_passages(
    documents: DataFrame, rules: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, remaining ``text`` and ``removed`` spans.

    A paragraph is removed if a document with a smaller id has a paragraph in the same cluster, so
    any ``min_words`` consecutive words that also occur in such a document are always removed.
    Repeats within one document are kept. Spans are merged and sorted; each has ``begin`` and
    ``end`` as UTF-8 byte offsets, and the first document it repeats in ``source_doc_id``. Words are
    compared with A-Z lowercased, ignoring differences in whitespace.

    Null, empty and short texts are returned unchanged, and long texts are never truncated. Null
    and duplicate ids are handled by ``deduplicate_by_id``, other columns are ignored, and empty
    input gives empty output.
    """
    with_spans_df = _with_removed_spans(
        deduplicate_by_id(documents.select("doc_id", "text")), rules
    )
    removed_spans = coalesce(
        "removed", array().cast(with_spans_df.schema["removed"].dataType)
    )
    return with_spans_df.select(
        "doc_id", _remaining_text().alias("text"), removed_spans.alias("removed")
    )


def strip_repeated_passages(
    documents: DataFrame, rules: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Clean ``text`` as in ``remove_repeated_passages``, keeping all columns of ``documents``.

    Documents whose words are all removed are dropped.
    """
    rows_df = _with_removed_spans(deduplicate_by_id(documents), rules)
    rows_df = rows_df.withColumn("row", col("row").withField("text", _remaining_text()))
    return rows_df.filter(
        col("removed").isNull() | col("row.text").rlike(r"\S")
    ).select("row.*")


def floating_pairs(texts: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Pair each floating paragraph (``copy``) of keyed texts with a verified, earlier ``source``."""
    excerpt_pairs_df = find_excerpt_pairs(texts, rules.min_words)
    return map_text_batches(
        excerpt_pairs_df, partial(_align_excerpts, rules), ALIGNED_PAIR_SCHEMA
    )


def _with_removed_spans(documents: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    spans_df = materialize_result(
        lambda: _merged(
            _find_repeated_paragraphs(select_id_and_text(documents), rules)
        ),
        "spans",
    )
    rows_df = documents.select(col("doc_id").cast("long"), struct("*").alias("row"))
    return rows_df.join(spans_df.hint("shuffle_hash"), "doc_id", "left")


def _find_repeated_paragraphs(texts: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Return paragraphs whose cluster first occurs in an earlier document, with that document's id."""
    pairs_df = materialize_result(
        partial(floating_pairs, texts, rules), "floating-pairs"
    )
    line_based_df = materialize(
        map_text_batches(
            texts, partial(_extract_paragraphs, rules), SIGNED_PARAGRAPH_SCHEMA
        ),
        "paragraphs",
    )
    floating_df = pairs_df.select("copy.*").union(
        pairs_df.select("source.*").distinct()
    )
    paragraphs_df = line_based_df.unionByName(floating_df, allowMissingColumns=True)
    distinct_df = _deduplicate_paragraphs(paragraphs_df)

    def build_clusters() -> DataFrame:
        links_df = _link_similar_paragraphs(texts, distinct_df, rules).union(
            _link_aligned_pairs(pairs_df, distinct_df)
        )
        return connected_components(links_df)

    clusters_df = materialize_result(build_clusters, "clusters")
    clustered_df = distinct_df.join(clusters_df, "node", "left").select(
        "fingerprint", "doc_id", coalesce("root", "node").alias("cluster")
    )
    sources_df = clustered_df.groupBy("cluster").agg(
        F.min("doc_id").alias("source_doc_id")
    )
    with_source_df = lookup_join(
        clustered_df.drop("doc_id"), sources_df, "cluster", "inner"
    )
    duplicates_df = paragraphs_df.join(with_source_df, "fingerprint").filter(
        "doc_id > source_doc_id"
    )
    return duplicates_df.select("doc_id", "begin", "end", "source_doc_id")


def _deduplicate_paragraphs(paragraphs_df: DataFrame) -> DataFrame:
    """Keep the first paragraph for each shingle set and assign it a unique ``node`` id."""
    first_occurrence = F.min(struct("doc_id", "begin", "end")).alias("first")
    distinct_df = paragraphs_df.groupBy("fingerprint").agg(
        first_occurrence, F.max("signature").alias("signature")
    )
    with_ids_df = distinct_df.select("fingerprint", "signature", "first.*").withColumns(
        {"node": monotonically_increasing_id(), "bytes": col("end") - col("begin")}
    )
    return materialize(with_ids_df, "distinct-paragraphs")


def _link_similar_paragraphs(
    texts: DataFrame, distinct_df: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    buckets = SignatureBuckets(rules.bands(), rules.max_distance())
    candidates_df = find_minhash_candidates(
        distinct_df.filter("signature IS NOT NULL"), buckets
    )
    with_offsets_df = candidates_df.join(
        distinct_df.select("node", "doc_id", "begin", "end"), "node"
    )
    with_texts_df = texts.join(with_offsets_df.hint("shuffle_hash"), "doc_id")
    candidates_df = with_texts_df.select(
        *candidates_df.columns, extract_excerpt().alias("payload")
    )
    return confirmed_links(candidates_df, rules.shingle_words, rules.threshold)


def _link_aligned_pairs(pairs_df: DataFrame, distinct_df: DataFrame) -> DataFrame:
    """Link the nodes of aligned pairs. Pairs with equal shingle sets already share a node."""
    links_df = pairs_df.select("copy.fingerprint", "source.fingerprint").toDF(
        "one", "other"
    )
    nodes_df = distinct_df.select("fingerprint", "node")
    node_links_df = links_df.filter("one <> other").join(
        nodes_df.toDF("one", "node"), "one"
    )
    node_links_df = node_links_df.join(nodes_df.toDF("other", "root"), "other")
    return materialize(node_links_df.select("node", "root"), "floating-links")


def _merged(spans_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into the sorted array ``removed``."""
    doc_window = Window.partitionBy("doc_id").orderBy("begin", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = count_if("after_gap").over(
        doc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    merged_span = struct(
        F.min("begin").alias("begin"),
        F.max("end").alias("end"),
        F.min("source_doc_id").alias("source_doc_id"),
    )
    return (
        spans_df.withColumn("after_gap", col("begin") > prev_max_end + 1)
        .withColumn("stretch", gap_count)
        .groupBy("doc_id", "stretch")
        .agg(merged_span.alias("span"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list("span")).alias("removed"))
    )


def _remaining_text() -> Column:
    def remove_spans(text_bytes: Column) -> Column:
        starts = array_prepend(col("removed.end"), 0)
        stops = array_append(col("removed.begin"), length(text_bytes))
        retained_slices = zip_with(
            starts,
            stops,
            lambda start, stop: text_bytes.substr(start + 1, stop - start),
        )
        return array_join(retained_slices.cast("array<string>"), "")

    cleaned_text = evaluate_once(sanitize_text("row.text").cast("binary"), remove_spans)
    return when(col("removed").isNull(), col("row.text")).otherwise(cleaned_text)


def _extract_paragraphs(
    rules: PassageDedupConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    words = WordSpans(to_utf8_bytes(batch["text"]))
    newline_offsets = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    line_bounds = np.r_[0, np.searchsorted(words.begins, newline_offsets), len(words)]
    is_blank_or_long = (np.diff(line_bounds) == 0) | (
        np.diff(line_bounds) >= rules.min_words
    )
    boundaries = np.unique(
        np.r_[
            words.firsts,
            line_bounds[:-1][is_blank_or_long],
            line_bounds[1:][is_blank_or_long],
        ]
    )
    lengths = np.diff(boundaries, append=len(words))
    starts = boundaries[lengths >= rules.min_words]
    lengths = lengths[lengths >= rules.min_words]
    sets = ShingleSets(words, starts, lengths, rules.shingle_words)
    offsets = np.zeros(len(batch))
    columns = _build_paragraph_columns(
        batch["doc_id"], offsets, words, starts, lengths, sets
    )
    return pa.record_batch(
        columns | {"signature": to_binary(sets.signatures(rules.bands().size))}
    )


def _align_excerpts(rules: PassageDedupConfig, batch: pa.RecordBatch) -> pa.RecordBatch:
    copy_words, source_words = (
        WordSpans(to_utf8_bytes(batch[name])) for name in ("text", "source_text")
    )
    matches = [
        (row, *span)
        for row in range(len(batch))
        for span in _find_verified_spans(rules, row, copy_words, source_words)
    ]
    rows, *span_fields = (
        np.array(matches, np.int64).reshape(-1, 1 + len(AlignedSpan._fields)).T
    )

    def build_paragraph_structs(
        excerpts: pa.RecordBatch,
        words: WordSpans,
        local_starts: np.ndarray,
        lengths: np.ndarray,
    ):
        starts = words.firsts[rows] + local_starts
        offsets = excerpts["begin"].to_numpy()
        sets = ShingleSets(words, starts, lengths, rules.shingle_words)
        columns = _build_paragraph_columns(
            excerpts["doc_id"], offsets, words, starts, lengths, sets
        )
        return pa.record_batch(columns).to_struct_array()

    source_paragraphs = build_paragraph_structs(
        pa.RecordBatch.from_struct_array(batch["source"]),
        source_words,
        *span_fields[2:],
    )
    return pa.record_batch(
        {
            "copy": build_paragraph_structs(batch, copy_words, *span_fields[:2]),
            "source": source_paragraphs,
        }
    )


def _find_verified_spans(
    rules: PassageDedupConfig, row: int, *sides: WordSpans
) -> list[AlignedSpan]:
    def hash_ngrams(width: int) -> list[list[int]]:
        starts_by_side = (
            words.firsts[row] + np.arange(words.counts[row] - width + 1)
            for words in sides
        )
        return [
            words.run_hashes(starts, width).tolist()
            for words, starts in zip(sides, starts_by_side)
        ]

    copy_hashes, source_hashes = (
        words.hashes[words.firsts[row] :][: words.counts[row]] for words in sides
    )
    if np.array_equal(copy_hashes, source_hashes):
        return [AlignedSpan(0, len(copy_hashes), 0, len(source_hashes))]
    width = rules.shingle_words
    threshold = exact_ratio(rules.threshold)
    shingles = hash_ngrams(width)

    def is_valid_match(span: AlignedSpan) -> bool:
        return (
            span.length >= rules.min_words
            and span.jaccard(*shingles, width) >= threshold
        )

    fuzzy_candidates = find_fuzzy_spans(*shingles, width, rules.edit_words, threshold)
    fuzzy_spans = (
        list(filter(is_valid_match, fuzzy_candidates)) if rules.edit_words else []
    )
    exact_spans = find_exact_spans(*hash_ngrams(rules.min_words), rules.min_words)
    uncovered_spans = (
        exact
        for exact in exact_spans
        if not any(fuzzy.covers(exact) for fuzzy in fuzzy_spans)
    )
    return [*fuzzy_spans, *filter(is_valid_match, uncovered_spans)]


def _build_paragraph_columns(
    doc_ids: pa.Array,
    offsets: np.ndarray,
    words: WordSpans,
    starts: np.ndarray,
    lengths: np.ndarray,
    sets: ShingleSets,
) -> dict[str, object]:
    """Build the ``PARAGRAPH_SCHEMA`` columns for ranges of ``words``.

    ``offsets`` gives the byte offset of each text within its document.
    """
    text_indices = words.owners[starts]
    begins, ends = (offsets[text_indices] + words.byte_spans(starts, lengths)).astype(
        np.int32
    )
    fingerprints = to_binary(sets.fingerprints())
    return {
        "doc_id": doc_ids.take(text_indices),
        "begin": begins,
        "end": ends,
        "fingerprint": fingerprints,
    }
