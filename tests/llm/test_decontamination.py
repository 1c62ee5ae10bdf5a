import random
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shortlist.kernels.arrays import to_record_batch, list_offsets
from shortlist.llm import queries
from shortlist.llm.decontamination import (
    DecontaminationConfig,
    PieceIndex,
    PieceFilter,
    drop_leaks,
    find_leaks,
)
from shortlist.llm.documents import materialize
from shortlist.llm.edit_distance import SymbolSequences, find_best_match_ends
from shortlist.llm.pieces import (
    PIECE_WIDTHS,
    select_min_cost_pieces,
    cut_items,
    tokenize_normalized,
)
from shortlist.settings import BROADCAST_BYTES_KEY
from shortlist.sources.tables import load_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_random_words,
)
from tests.support import assert_same_rows, session_settings

ITEMS_SCHEMA = "item_id long, text string"


def distance_table(pattern, text):
    column = list(range(len(pattern) + 1))
    last_row = []
    for symbol in text:
        previous, column = column, [0]
        for i, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[i] + (pattern_symbol != symbol),
                    previous[i + 1] + 1,
                    column[i] + 1,
                )
            )
        last_row.append(column[-1])
    return last_row


def match_by_edit_distance(item, text, max_edit_percent):
    """Return the best match as ``(item_words, edits, first_word, last_word)``, or None if no match."""
    distances = distance_table(item, text)
    if (
        not item
        or (edits := min(distances, default=len(item)))
        > len(item) * max_edit_percent // 100
    ):
        return None
    last_word = distances.index(edits)
    return (
        len(item),
        edits,
        last_word - distance_table(item[::-1], text[last_word::-1]).index(edits),
        last_word,
    )


def make_runs(strings):
    lengths = np.array(list(map(len, strings)))
    return SymbolSequences(
        np.array(list("".join(strings).encode()), np.uint64),
        list_offsets(lengths),
        lengths,
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 2, 9, 63, 64, 65, 130]), min_size=1, max_size=5),
    st.integers(),
)
def test_bit_parallel_edit_distance_matches_dp_table(lengths, seed):
    rng = random.Random(seed)
    patterns = ["".join(rng.choices("abc", k=length)) for length in lengths]
    texts = ["".join(rng.choices("abcd", k=rng.randint(1, 150))) for _ in lengths]
    distances = list(map(distance_table, patterns, texts))
    actual = find_best_match_ends(make_runs(patterns), make_runs(texts)).T.tolist()
    assert actual == [[min(row), row.index(min(row))] for row in distances]


@pytest.mark.parametrize("length, count", [(1, 1), (4, 1), (6, 6), (13, 3), (30, 7)])
def test_selected_pieces_are_disjoint_and_minimum_cost(length, count):
    costs = np.random.default_rng(length).random((len(PIECE_WIDTHS), 20, length))

    @cache
    def compute_min_cost(seq_index, start, remaining):
        candidate_costs = (
            costs[i, seq_index, end]
            + compute_min_cost(seq_index, end + 1, remaining - 1)
            for i, width in enumerate(PIECE_WIDTHS)
            for end in range(start + width - 1, length)
        )
        return min(candidate_costs, default=np.inf) if remaining else 0

    for seq_index, (offsets, widths) in enumerate(
        zip(*select_min_cost_pieces(costs, count))
    ):
        assert (np.r_[offsets, length] >= np.r_[0, offsets + widths]).all()
        selected_costs = costs[
            [PIECE_WIDTHS.index(width) for width in widths],
            seq_index,
            offsets + widths - 1,
        ]
        assert selected_costs.sum() == pytest.approx(
            compute_min_cost(seq_index, 0, count)
        )


@pytest.mark.parametrize(
    "percent, limit", [(0, 10**8), (20, 10**8), (45, 10**8), (20, 2000)]
)
def test_find_leaks_matches_brute_force(spark, percent, limit):
    rng = random.Random(percent)
    items = [rng.choices("abc", k=length) for length in [*range(20), *range(20), 70]]
    texts = [rng.choices("abc", k=length) for length in range(60)]
    items.append(generate_random_words("long", 400))
    texts += [
        apply_random_edits(items[-1], 0, 80),
        apply_random_edits(items[-1], 1, 81),
        items[-1],
        items[-2][5:] * 2,
    ]
    items_df = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
    )
    with session_settings(spark, {BROADCAST_BYTES_KEY: str(limit)}):
        leaks_df = find_leaks(
            documents(spark, map(" ".join, texts)),
            items_df,
            DecontaminationConfig(percent),
        )
    expected = [
        (doc_id, item_id, *match)
        for item_id, item in enumerate(items)
        for doc_id, text in enumerate(texts)
        if (match := match_by_edit_distance(item, text, percent))
    ]
    assert_same_rows(leaks_df, expected)


def test_prefix_shared_by_all_items_produces_no_candidates(spark):
    # The questions are synthetic.
    prefix = "which of the following statements is true".split()
    rows = [
        (i, " ".join(prefix + generate_random_words(i, 3 + i % 25)))
        for i in range(5000)
    ]
    items_df = materialize(
        cut_items(spark.createDataFrame(rows, ITEMS_SCHEMA), 20), "items"
    )
    piece_filter = PieceFilter.of_pieces(items_df.selectExpr("inline(pieces)"))
    clean_text = " ".join(
        [
            *generate_random_words("before", 150),
            *prefix,
            *generate_random_words("after", 150),
        ]
    )
    words = tokenize_normalized(pa.array([clean_text, rows[24][1]]))
    [hits] = PieceIndex(to_record_batch(items_df.toArrow())).hits(
        words, *piece_filter.likely_runs(words)
    )
    assert set(hits.text) == {1} and len(set(hits.item)) == 1


@pytest.mark.parametrize("limit", ["100000000", "300"], ids=["broadcast", "joined"])
def test_handles_edge_case_rows(spark, limit):
    item = generate_random_words("item", 20)
    cjk_text = "東京は日本の首都であり最大の都市です"
    # The benchmark items are synthetic.
    rows = [(1, " ".join(item))] * 2 + [(2, None), (3, ""), (4, "x"), (None, cjk_text)]
    items_df = spark.createDataFrame(rows, ITEMS_SCHEMA)
    texts = [
        " ".join([*generate_random_words(0, 70_000), *item]),
        "“" + ",\n".join(item).upper() + "”",
        " ".join(
            ["before", *item[:5], *item[7:12], "new", *item[12:15], "other", *item[16:]]
        ),
        " ".join(apply_random_edits(item, 0, 5)),
        f"質問：{cjk_text}か",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, [*texts, (None, texts[1]), (1, texts[1]), (3, texts[3])])
    with session_settings(spark, {BROADCAST_BYTES_KEY: limit}):
        actual = sorted(map(tuple, find_leaks(docs_df, items_df).collect()), key=str)
    assert actual == [
        (0, 1, 20, 0, 70_000, 70_019),
        *[(1, 1, 20, 0, 0, 19)] * 2,
        (2, 1, 20, 4, 1, 19),
        (4, None, 18, 0, 2, 19),
        (8, 4, 1, 0, 0, 0),
        (None, 1, 20, 0, 0, 19),
    ]
    clean_df = drop_leaks(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert sorted(collect_by_id(clean_df)) == [3, 5, 6, 7, *range(9, len(texts))]


def test_empty_inputs_return_no_rows(spark):
    items_df = spark.createDataFrame(
        [(0, " ".join(generate_random_words(0, 10)))], ITEMS_SCHEMA
    )
    assert find_leaks(documents(spark, []), items_df).collect() == []
    assert (
        find_leaks(documents(spark, ["some text"]), items_df.limit(0)).collect() == []
    )


def test_query_flags_documents_containing_benchmark_items(spark, learnable_dir):
    items = [
        row.text for row in load_table(spark, learnable_dir, "benchmark").collect()
    ]
    actual = collect_by_id(queries.benchmark_leaks(spark, learnable_dir))
    for row in load_table(spark, learnable_dir, "documents").collect():
        n_exact_matches = sum(item in row.text for item in items)
        matches = actual[row.doc_id]["matches"] or []
        assert sum(match["edits"] == 0 for match in matches) == n_exact_matches
        assert actual[row.doc_id]["contaminated"] == bool(matches)


def test_query_matches_brute_force_on_injected_edits(spark, small_dir, tmp_path):
    def load_words(table_name, count):
        rows = load_table(spark, small_dir, table_name).limit(count).collect()
        return [re.findall(r"[^\W_]+", row.text.lower()) for row in rows]

    items = load_words("benchmark", 8)
    base_docs = load_words("documents", 40)
    items.append("what is the capital of the moon".split())
    # The items are deliberately corrupted, and the last one is synthetic.
    edited_items = (
        apply_random_edits(items[i % 9], i, i % 7)[i % 5 % 3 :]
        for i in range(len(base_docs))
    )
    texts = [
        [*doc[:30], *item, *doc[30:60]] for doc, item in zip(base_docs, edited_items)
    ]
    documents(spark, map(" ".join, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    items_df = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
    )
    items_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    leaks_df = queries.benchmark_leaks(spark, str(tmp_path)).selectExpr(
        "doc_id", "inline(matches)"
    )
    expected = [
        (doc_id, item_id, *match)
        for item_id, item in enumerate(items)
        for doc_id, text in enumerate(texts)
        if (match := match_by_edit_distance(item, text, 20))
    ]
    assert {7} < {row[2] for row in expected} and max(row[3] for row in expected) > 2
    assert_same_rows(leaks_df, expected)
