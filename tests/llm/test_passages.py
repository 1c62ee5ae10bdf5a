import re
from fractions import Fraction
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st

from shortlist.llm import excerpts, queries
from shortlist.llm.alignment import find_fuzzy_spans, find_exact_spans
from shortlist.llm.passages import (
    PassageDedupConfig,
    floating_pairs,
    remove_repeated_passages,
    strip_repeated_passages,
)
from shortlist.sources.tables import load_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_random_words,
    shingles,
    find_similar_pairs,
    find_connected_components,
    word_spans,
)


def runs(words, width):
    return [hash(tuple(words[i : i + width])) for i in range(len(words) - width + 1)]


def find_paragraph_spans(data):
    """Yield the byte span of each long line and each block of consecutive short lines."""
    lines = re.finditer(rb"^.*$", data, re.MULTILINE)
    for is_short, group in groupby(lines, lambda line: 0 < len(line[0].split()) < 50):
        spans = [line.span() for line in group]
        yield from [(spans[0][0], spans[-1][1])] if is_short else spans


def compute_remaining_words(texts, candidate_pairs=()):
    """Return the words left in each document after brute-force passage deduplication.

    Compares all 50-word windows, all pairs of line-delimited paragraphs, and ``candidate_pairs``.
    """
    data = {doc_id: (text or "").encode() for doc_id, text in sorted(texts.items())}
    remaining = {doc_id: bytearray(content) for doc_id, content in data.items()}
    first_doc_by_window = {}

    def mask_span(doc_id, begin, end):
        remaining[doc_id][begin:end] = b" " * (end - begin)

    for doc_id, content in data.items():
        spans = word_spans(texts[doc_id])
        for i, window in enumerate(runs(content.lower().split(), 50)):
            if first_doc_by_window.setdefault(window, doc_id) < doc_id:
                mask_span(doc_id, spans[i][0], spans[i + 49][1])
    paragraphs = (
        (doc_id, *span)
        for doc_id, content in data.items()
        for span in find_paragraph_spans(content)
    )

    def get_span_text(doc_id, begin, end):
        return data[doc_id][begin:end].decode()

    sets = {
        span: shingles(get_span_text(*span), 5)
        for span in paragraphs
        if len(word_spans(get_span_text(*span))) >= 50
    }
    edges = find_similar_pairs(sets)
    first_span_by_set = {}
    for pair in candidate_pairs:
        sets |= (
            pair_sets := {span: shingles(get_span_text(*span), 5) for span in pair}
        )
        edges += find_similar_pairs(pair_sets)
    edges += [
        (span, first_span_by_set.setdefault(frozenset(shingle_set), span))
        for span, shingle_set in sets.items()
    ]
    for span, root in find_connected_components(sets, edges).items():
        if root[0] < span[0]:
            mask_span(*span)
    return {doc_id: bytes(content).split() for doc_id, content in remaining.items()}


def words_by_id(rows):
    return {
        doc_id: (row["text"] or "").encode().split() for doc_id, row in rows.items()
    }


def wrap_words(words, width):
    return "\n".join(
        " ".join(words[i : i + width]) for i in range(0, len(words), width)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("ab", max_size=40), st.text("ab", max_size=40), st.integers(1, 6))
def test_exact_spans_match_source_and_cover_all_shared_windows(copy, source, width):
    spans = list(find_exact_spans(runs(copy, width), runs(source, width), width))
    assert all(
        copy[pos:][:length] == source[source_pos:][:source_length]
        for pos, length, source_pos, source_length in spans
    )
    for start in range(len(copy) - width + 1):
        covered = any(
            pos <= start <= pos + length - width for pos, length, _, _ in spans
        )
        assert covered == (copy[start : start + width] in source)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(5, 120), st.integers(0, 5), st.integers(1, 5)), max_size=6
    )
)
def test_fuzzy_spans_meet_threshold_and_cover_full_text_when_similar(edits):
    copy, source = generate_random_words("start", 30), generate_random_words(
        "start", 30
    )
    for i, (n_unchanged, n_inserted, n_deleted) in enumerate(edits):
        copy += [
            *generate_random_words(f"new{i}", n_inserted),
            *generate_random_words(i, n_unchanged),
        ]
        source += [
            *generate_random_words(f"old{i}", n_deleted),
            *generate_random_words(i, n_unchanged),
        ]

    def is_similar(left, right):
        left = set(runs(left, 5))
        right = set(runs(right, 5))
        return 5 * len(left & right) >= 4 * len(left | right)

    spans = list(find_fuzzy_spans(runs(copy, 5), runs(source, 5), 5, 5, Fraction(4, 5)))
    assert all(
        is_similar(copy[pos:][:length], source[source_pos:][:source_length])
        for pos, length, source_pos, source_length in spans
    )
    if edits and is_similar(copy, source):
        assert spans == [(0, len(copy), 0, len(source))]


def test_removes_near_duplicate_paragraph_regardless_of_line_wrapping(
    spark, monkeypatch
):
    monkeypatch.setattr(excerpts, "EXCERPT_BYTES", 4096)
    layouts = [
        lambda *paragraphs: "\n\n".join(wrap_words(words, 12) for words in paragraphs),
        lambda before, words, after: f"{' '.join(before)}\n{wrap_words(words, 12)}\n{' '.join(after)}",
        lambda before, words, after: wrap_words(before + words + after, 7),
        lambda before, words, after: " ".join(before + words + after),
    ]
    texts, expected = [], []
    for case in range(16):
        paragraph = generate_random_words(f"paragraph{case}", 95 if case else 3000)
        edited = [*paragraph[:47], *["new"][: case % 3], *paragraph[48:]]
        for words, layout in zip((paragraph, edited), divmod(case, 4)):
            before, after = generate_random_words(
                f"a{len(texts)}", 40
            ), generate_random_words(f"b{len(texts)}", 30)
            texts.append(layouts[layout](before, words, after))
            expected.append(before + (words if words is paragraph else []) + after)
    actual = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert [actual[doc_id]["text"].split() for doc_id in range(len(texts))] == expected


def test_uses_minimum_band_count_for_target_recall():
    bands, rows = PassageDedupConfig().bands().shape
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 > 1 - (1 - 0.8**rows) ** (bands - 1)


def test_removes_only_exact_and_near_duplicate_passages(spark):
    passage = generate_random_words("p", 50)
    other_passage = generate_random_words("q", 70)
    line = generate_random_words("l", 95)
    long_words = generate_random_words("x", 50_000)

    def pad_with_filler(seed, *words):
        return " ".join(
            [
                "Größe",
                *generate_random_words(f"a{seed}", 30),
                *words,
                *generate_random_words(f"b{seed}", 30),
                "naïve",
            ]
        )

    texts = [
        pad_with_filler(0, *passage, *other_passage),
        pad_with_filler(1, *passage),
        pad_with_filler(
            2, *other_passage[:30], "\n", *(word.upper() for word in other_passage[30:])
        ),
        pad_with_filler(3, *passage[:49]),
        pad_with_filler(4, "\n", *line, "\n"),
        pad_with_filler(5, "\n", *line[:47], "changed", *line[48:], "\n"),
        pad_with_filler(6, "\n", *apply_random_edits(line, 6, 12), "\n"),
        " ".join(generate_random_words("own", 60) * 2),
        " ".join([*long_words, *passage]),
        pad_with_filler(9, *long_words[-60:], "between", *other_passage),
        *(pad_with_filler(seed, *passage) for seed in range(10, 60)),
        *EDGE_CASE_TEXTS * 2,
    ]
    actual = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert words_by_id(actual) == compute_remaining_words(dict(enumerate(texts)))
    unchanged_ids = [
        doc_id for doc_id, text in enumerate(texts) if actual[doc_id]["text"] == text
    ]
    assert unchanged_ids == [0, 3, 4, 6, 7, *range(60, len(texts))]
    assert all(actual[doc_id]["removed"] == [] for doc_id in unchanged_ids)
    spans = word_spans(texts[1])
    assert actual[1]["removed"] == [
        {"begin": spans[31][0], "end": spans[80][1], "source_doc_id": 0}
    ]
    assert [
        span["source_doc_id"] for span in actual[5]["removed"] + actual[9]["removed"]
    ] == [4, 8, 0]


def test_query_matches_brute_force(spark, small_dir):
    docs_df = load_table(spark, small_dir, "documents").select("doc_id", "text")
    texts = dict(docs_df.collect())
    actual = collect_by_id(queries.passages_removed(spark, small_dir))
    pair_rows = floating_pairs(docs_df, PassageDedupConfig()).collect()
    pairs = [(copy[:3], source[:3]) for copy, source in pair_rows]
    assert words_by_id(actual) == compute_remaining_words(texts, pairs)
    for doc_id, row in actual.items():
        assert row["removed_bytes"] == len(texts[doc_id].encode()) - len(
            row["text"].encode()
        )


def test_strip_preserves_columns_and_drops_emptied_documents(spark):
    text = " ".join(generate_random_words(0, 60))
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, text),
        (3, f"{text}\nend"),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(spark, rows)
    stripped_df = strip_repeated_passages(docs_df)
    assert stripped_df.columns == docs_df.columns
    assert sorted(stripped_df.select("doc_id", "text", "removed").collect()) == [
        (doc_id, text, "theirs")
        for doc_id, text in [(1, text), (3, "\nend"), (4, None), (5, "")]
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
