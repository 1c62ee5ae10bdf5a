import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from shortlist.llm import queries
from shortlist.llm.quality import js_distance, evaluate_quality, language_references
from shortlist.sources.tables import load_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_words,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Sampling noise tolerance per degree of freedom (bins - 1) for a sample of one character or word.
NOISE_SCALE = 2 / (8 * np.log(2))


def compute_base_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    ]


def character_class(char):
    category = unicodedata.category(char)
    classes = [
        char == " ",
        category in ("Ll", "Lo") or category[0] == "M",
        category == "Lu",
        category[0] == "N",
        char in """.,;:!?'"()。、，""" or category in ("Pd", "Pi", "Pf"),
        char in "#*$%&|<>",
        char in "\t\n\v\f\r",
    ]
    return [*classes, True].index(True)


def distance(p_counts, q_counts):
    p, q = (np.array(counts) / sum(counts) for counts in (p_counts, q_counts))
    return np.sqrt(
        sum((x[x > 0] * np.log2(2 * x[x > 0] / (p + q)[x > 0])).sum() for x in (p, q))
        / 2
    )


def test_js_distance_between_histograms(spark):
    pairs = [([1, 2, 0], [2, 4, 0]), ([3, 0], [0, 5]), ([1, 2, 3], [5, 0, 1])]
    histograms_df = spark.createDataFrame(
        [*pairs, ([0, 0], [1, 1]), ([1], None)], "p array<long>, q array<long>"
    )
    actual = [
        row[0]
        for row in histograms_df.select(js_distance(col("p"), col("q"))).collect()
    ]
    assert actual == pytest.approx([0, 1, distance(*pairs[2]), None, None])


def test_base_counts_for_edge_case_rows(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b\n", "#é ", "\n"], k=size))
        for size in range(4, 90)
    ]
    long_words = generate_random_words(0, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        " ".join(long_words + long_words[:7]),
        "a\r\na\na\r\n \n \n\x85\n\x85",
    ]
    rows = [(i % 50 or None, text, [None, "en"][i % 2]) for i, text in enumerate(texts)]
    actual = evaluate_quality(documents(spark, rows)).collect()
    expected = [[doc_id, *compute_base_counts(text or "")] for doc_id, text, _ in rows]
    assert sorted((list(row[:7]) for row in actual), key=str) == sorted(
        expected, key=str
    )
    assert all(
        row.kept is not None and not (row.kept and row.base_failed) for row in actual
    )


def test_query_matches_brute_force_and_uses_no_python_udfs(spark, small_dir):
    rows = load_table(spark, small_dir, "documents").collect()
    result_df = queries.quality_verdicts(spark, small_dir)
    actual = collect_by_id(result_df)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().toString()
    )
    for lang in {row.lang for row in rows}:
        word_counts = {
            row: Counter(WORD_PATTERN.findall(row.text))
            for row in rows
            if row.lang == lang
        }
        corpus_counts = Counter(
            word for counts in word_counts.values() for word in counts.elements()
        )
        top_words = sorted(
            corpus_counts, key=lambda word: (-corpus_counts[word], word.encode())
        )[:24]
        class_counts = {
            row: np.bincount([*map(character_class, row.text)], minlength=8)
            for row in word_counts
        }
        for row, counts in word_counts.items():
            assert list(actual[row.doc_id].values())[1:7] == compute_base_counts(
                row.text
            )
            top_counts = [
                [counter[word] for word in top_words]
                for counter in (counts, corpus_counts)
            ]
            word_distance = distance(
                *(
                    [*top, counter.total() - sum(top)]
                    for top, counter in zip(top_counts, (counts, corpus_counts))
                )
            )
            expected_word_distance = (
                pytest.approx(word_distance) if counts.total() >= 30 else None
            )
            assert actual[row.doc_id]["word_distance"] == expected_word_distance

            char_distance = (
                distance(class_counts[row], sum(class_counts.values()))
                if len(row.text) >= 100
                else None
            )
            assert actual[row.doc_id]["character_distance"] == pytest.approx(
                char_distance
            )
            failure_flags = [
                actual[row.doc_id]["base_failed"],
                char_distance
                and char_distance**2 > 0.25**2 + 7 * NOISE_SCALE / len(row.text),
                counts.total() >= 30
                and word_distance**2 > 0.2**2 + 24 * NOISE_SCALE / counts.total(),
            ]
            assert actual[row.doc_id]["kept"] == (not any(failure_flags))


def test_rejects_language_distribution_outliers_unless_too_short(spark, learnable_dir):
    corpus_df = load_table(spark, learnable_dir, "documents")
    high_quality_df = corpus_df.join(
        load_table(spark, learnable_dir, "labels").where("quality = 1"), "doc_id"
    )
    references = language_references(corpus_df)
    assert (
        evaluate_quality(high_quality_df, references)
        .agg(avg(col("kept").cast("int")))
        .first()[0]
        > 0.97
    )

    text = (
        high_quality_df.where("lang = 'en' AND n_chars > 2000")
        .orderBy("doc_id")
        .first()
        .text
    )
    # The text is deliberately corrupted for this test.
    rows = [
        (0, text, "en"),
        (1, text.upper(), "en"),
        (2, " ".join(map(str, range(1000, 1200))), "en"),
        (3, " ".join(word for word in text.split() if len(word) > 5), "en"),
        (4, text, "de"),
        (5, "1 2 3 4 5 6 7 8 9 10 11", "en"),
        (6, text.upper(), None),
    ]
    actual = collect_by_id(evaluate_quality(documents(spark, rows), references))
    assert sorted(doc_id for doc_id, row in actual.items() if row["kept"]) == [0, 5, 6]
    assert not any(row["base_failed"] for row in actual.values())


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
