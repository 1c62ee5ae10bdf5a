"""Text quality filters based on repetition and divergence from per-language reference histograms.

Everything here is a Spark SQL expression. Texts are never sent to Python workers, and they are not
shuffled as long as the reference table fits within the broadcast threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    inline,
    least,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from shortlist import settings
from shortlist.functions.columns import evaluate_once
from shortlist.llm.documents import materialize, sanitize_text
from shortlist.operators.ordering import top_per_group

WINDOW_WORDS = 5
# Character classes in histogram bin order. One extra bin counts all remaining characters.
CHARACTER_CLASSES = {
    "spaces": " ",
    "small_letters": r"\p{Ll}\p{Lo}\p{M}",
    "capitals": r"\p{Lu}",
    "digits": r"\p{N}",
    "punctuation": r""".,;:!?'"()\p{Pd}\p{Pi}\p{Pf}。、，""",
    "symbols": "#*$%&|<>",
    "other_white_space": r"\t-\r",
}
CHARACTER_BINS = len(CHARACTER_CLASSES) + 1


@dataclass(frozen=True)
class QualityConfig:
    """Quality filter thresholds. Distances are base-2 Jensen-Shannon distances, between 0 and 1.

    Histograms with fewer than ``guard_chars`` characters or ``guard_words`` words are too noisy to
    evaluate. For longer texts, the threshold is relaxed by ``noise_allowance`` times the divergence
    expected from sampling noise at that length.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_character_distance: float = 0.25
    max_word_distance: float = 0.2
    guard_chars: int = 100
    guard_words: int = 30
    noise_allowance: float = 2.0


def language_references(documents: DataFrame, common_words: int = 24) -> DataFrame:
    """Build and materialize two reference histograms per ``lang`` from all of its documents.

    ``reference_chars`` counts character classes. ``reference_words`` counts each of the top
    ``common_words`` words (case-sensitive), with a final bin for all other words. Frequency ties
    are broken by byte order. Rows with a null ``lang`` are skipped, null text is treated as empty,
    duplicate rows are all counted, and languages with no words are omitted.
    """
    texts = documents.filter(col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    char_counts = texts.select(
        "lang", explode(array(_character_counts(col("text")))).alias("n")
    )
    bin_totals = array(*(F.sum(col("n")[i]) for i in range(CHARACTER_BINS)))
    char_histograms = char_counts.groupBy("lang").agg(
        bin_totals.alias("reference_chars")
    )

    words = texts.select("lang", explode(_split_words(col("text"))).alias("word"))
    word_counts = materialize(words.groupBy("lang", "word").count(), "word-counts")
    top_words = top_per_group(
        word_counts, ["lang"], [desc("count"), "word"], common_words
    )
    ranked_words = sort_array(collect_list(struct("rank_no", "word", "count"))).alias(
        "top"
    )
    other_word_count = col("all_words") - _array_sum(col("top.count"))
    references = (
        char_histograms.join(top_words.groupBy("lang").agg(ranked_words), "lang")
        .join(
            word_counts.groupBy("lang").agg(F.sum("count").alias("all_words")), "lang"
        )
        .select(
            "lang",
            "reference_chars",
            col("top.word").alias("common_words"),
            array_append("top.count", other_word_count).alias("reference_words"),
        )
    )
    return materialize(references, "language-references")


def evaluate_quality(
    documents: DataFrame,
    references: DataFrame | None = None,
    config: QualityConfig = QualityConfig(),
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for each ``doc_id``, ``text``, ``lang`` row.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in five-word windows that occur more than once.
    ``base_failed`` flags texts that are too short or too repetitive. ``character_distance`` and
    ``word_distance`` compare the text with the reference for its language, which defaults to
    ``language_references`` of the input documents.

    A distance is null, and does not fail the filter, if the text is below the minimum length for
    it or if ``lang`` is null or has no reference. Null text is treated as empty and therefore too
    short; long texts are not truncated. Rows are evaluated independently, even if ids are null or
    duplicated. Other columns are ignored, and empty input returns no rows.
    """
    references = language_references(documents) if references is None else references
    reference_bytes = (
        references.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if reference_bytes <= settings.broadcast_bytes(documents.sparkSession):
        references = broadcast(references)
    texts = documents.select("doc_id", "lang", sanitize_text().alias("text"))
    # Spark never inlines a generator's output, so later steps and filters reuse these counts.
    text_stats = texts.join(references, "lang", "left").select(
        "doc_id",
        "reference_chars",
        "reference_words",
        inline(array(_compute_text_stats(col("text"), col("common_words")))),
    )
    n_words = col("n_words")
    n_chars = _array_sum(col("chars"))
    class_counts = {name: col("chars")[i] for i, name in enumerate(CHARACTER_CLASSES)}
    metrics = text_stats.withColumns(
        {
            "base_failed": (n_words < config.min_words)
            | (100 * col("n_repeat_words") > config.max_repeat_percent * n_words),
            "character_distance": when(
                n_chars >= config.guard_chars,
                js_distance(col("chars"), col("reference_chars")),
            ),
            "word_distance": when(
                n_words >= config.guard_words,
                js_distance(col("words"), col("reference_words")),
            ),
        }
    )

    def exceeds_threshold(
        distance_col: str, histogram_col: str, threshold: float
    ) -> Column:
        noise = try_divide(
            size(histogram_col) - 1, 8 * math.log(2) * _array_sum(col(histogram_col))
        )
        return coalesce(
            col(distance_col) ** 2 > threshold**2 + config.noise_allowance * noise,
            lit(False),
        )

    is_rejected = (
        col("base_failed")
        | exceeds_threshold(
            "character_distance", "chars", config.max_character_distance
        )
        | exceeds_threshold("word_distance", "words", config.max_word_distance)
    )
    return metrics.select(
        "doc_id",
        "n_words",
        (n_chars - class_counts["spaces"] - class_counts["other_white_space"]).alias(
            "word_chars"
        ),
        class_counts["symbols"].alias("n_symbols"),
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~is_rejected).alias("kept"),
        "character_distance",
        "word_distance",
    )


def js_distance(counts: Column, reference: Column) -> Column:
    """Return the Jensen-Shannon distance between two histograms given as arrays of counts."""

    def normalize(histogram: Column) -> Column:
        return evaluate_once(
            _array_sum(histogram),
            lambda total: transform(histogram, lambda n: try_divide(n, total)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(
        normalize(counts),
        normalize(reference),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return sqrt(F.abs(aggregate(terms, lit(0.0), lambda acc, term: acc + term)) / 2)


def _compute_text_stats(text: Column, common_words: Column) -> Column:
    """Return a struct of counts and histograms. Words are compared by their 64-bit hashes."""

    def build_stats(hashes: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        return struct(
            size(hashes).cast("long").alias("n_words"),
            _count_duplicates(lines).cast("long").alias("n_dup_lines"),
            _count_repeated_words(hashes).alias("n_repeat_words"),
            _character_counts(text).alias("chars"),
            _word_counts(hashes, common_words).alias("words"),
        )

    return evaluate_once(
        transform(_split_words(text), lambda word: xxhash64(word)), build_stats
    )


def _split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"\S+"), 0)


def _character_counts(text: Column) -> Column:
    """Count characters per class, removing spaces and a-z first so slower regexes scan less text."""

    def build_histogram(without_spaces: Column, remaining: Column) -> Column:
        counts = {
            name: F.length(regexp_replace(remaining, f"[^{char_class}]+", ""))
            for name, char_class in CHARACTER_CLASSES.items()
        }
        counts["spaces"] = octet_length(text) - octet_length(without_spaces)
        counts["small_letters"] += octet_length(without_spaces) - octet_length(
            remaining
        )
        length = octet_length(text) - octet_length(remaining) + F.length(remaining)
        return _append_remainder(array(*counts.values()), length)

    def strip_lowercase_and_count(without_spaces: Column) -> Column:
        stripped = regexp_replace(without_spaces, "[a-z]+", "")
        return evaluate_once(
            stripped, lambda remaining: build_histogram(without_spaces, remaining)
        )

    return evaluate_once(replace(text, lit(" ")), strip_lowercase_and_count)


def _word_counts(hashes: Column, common_words: Column) -> Column:
    def count_occurrences(word: Column) -> Column:
        return size(hashes) - size(array_remove(hashes, xxhash64(word)))

    return _append_remainder(transform(common_words, count_occurrences), size(hashes))


def _count_repeated_words(hashes: Column) -> Column:
    """Count words in repeated windows, sorting to find duplicates unless all are distinct."""
    n_windows = size(hashes) - (WINDOW_WORDS - 1)

    def hash_window(start: Column) -> Column:
        shifted_hashes = (
            shiftleft(hashes[start + offset], offset) for offset in range(WINDOW_WORDS)
        )
        return reduce(lambda acc, x: acc.bitwiseXOR(x), shifted_hashes)

    def count_covered_words(windows: Column) -> Column:
        def start_if_repeated(window: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                get(windows, i + offset)["hash"] for offset in (-1, 1)
            )
            return when(
                (prev_hash == window["hash"]) | (next_hash == window["hash"]),
                window["start"],
            )

        def compute_union_length(starts: Column) -> Column:
            gaps = transform(starts, lambda start, i: start - get(starts, i - 1))
            return _array_sum(
                transform(gaps, lambda gap: least(gap, lit(WINDOW_WORDS)))
            )

        starts = sort_array(array_compact(transform(windows, start_if_repeated)))
        return evaluate_once(starts, compute_union_length)

    def build_window(window_hash: Column, start: Column) -> Column:
        return struct(window_hash.alias("hash"), start.alias("start"))

    def count_from_hashes(window_hashes: Column) -> Column:
        n_covered = evaluate_once(
            sort_array(transform(window_hashes, build_window)), count_covered_words
        )
        return when(_count_duplicates(window_hashes) == 0, 0).otherwise(n_covered)

    window_hashes = transform(sequence(lit(0), n_windows - 1), hash_window)
    return when(n_windows < 2, 0).otherwise(
        evaluate_once(window_hashes, count_from_hashes)
    )


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return evaluate_once(values, lambda arr: size(arr) - size(array_distinct(arr)))


def _append_remainder(counts: Column, total: Column) -> Column:
    return evaluate_once(
        counts.cast("array<long>"),
        lambda bins: array_append(bins, total - _array_sum(bins)),
    )


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)
