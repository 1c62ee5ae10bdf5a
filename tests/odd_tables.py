"""Generate small, fully synthetic versions of the standard tables that cover edge cases.

The data is skewed: one user accounts for a third of the ratings, requests, lists and ranker rows.
It includes nulls, duplicates, ties, extreme ids, identical and zero vectors, a single-leaf tree
and a tree with more than 64 leaves.
"""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

N_FACTORS = 6
N_CLUSTERED_VECTORS = 30
HOT_USER = 7
SEEN_ALL_USER = 8
NO_VECTOR_USER = 9
TWIN_USERS = (11, 12)
ITEM_IDS = [-5, *range(1, 258), 2**40, 2**63 - 1]
ITEM_IDS_WITHOUT_VECTOR = [900, 901, 902]
USER_IDS = [-3, *range(20, 55), 2**35, 2**63 - 1]
YEAR_START = datetime(2024, 1, 1, tzinfo=timezone.utc)
GENRES = [
    "spy",
    "SPY",
    " spy",
    "kids' hour",
    "misc.",
    "féerie",
    "road",
    " ",
    "\U0001f3ac",
    "Ａ",
]
FEATURES = [
    "user_act",
    "genre_kids' hour",
    "als_score",
    "genre_spy",
    "item_pop",
    "genre_none",
]
UTC_TIMESTAMP = pa.timestamp("us", "UTC")
LONG, IDS = pa.int64(), pa.list_(pa.int64())

# Synthetic lines that are deliberately malformed for the tests.
BAD_RATING_LINES = [
    "",
    " \t\r",
    "user_id::item_id::rating::rated_at",
    "1::2::3",
    "1::2::3::4::5",
    "1:::2::3::4",
    "-1::2::3::4",
    "1::2::1e3::4",
    "1::2::3.::4",
    "1::2::.5::4",
    "1 ::2::3::4",
    "9223372036854775808::2::3::4",
    "1::2::3::4\u0085",
    "١::2::3::4",
    "\x0b1::2::3::4",
    "x" * 5000,
]
EDGE_CASE_CATALOG_LINES = [
    b"\xef\xbb\xbf1::Marked::spy",
    b" 0001::Caf\xe9: Deux (1999)::kids' hour|f\xe9erie\r",
    b'2::"Unpaired \\ quote :: spy',
    b"3::::",
    b"4:::Colon first::road:",
    b"5::Too::many::fields",
    b"6\x85::Bad id::spy",
    b"99999999999999999999::Too big::spy",
    b"7::\xff\xfe\x85\xa0::\xa0",
    b"5000::New::road",
    b"5000::Newer::",
    b"\t",
    b"item_id::title::genres",
]


def write_all_tables(output_dir: Path) -> None:
    rng = np.random.default_rng(5)
    ratings = _make_ratings(rng)
    tables = {
        "ratings": ratings,
        "rating_lines": _make_rating_lines(rng, ratings),
        "movies": _make_movies(rng),
        "movie_lines": _make_table(
            enumerate(EDGE_CASE_CATALOG_LINES), line_no=LONG, raw_bytes=pa.binary()
        ),
        "requests": _make_requests(rng),
        "ranked_lists": _make_lists(rng, ratings),
        "ranker_examples": _make_examples(rng),
        "item_factors": _make_factors(rng),
        "ranker_nodes": _make_nodes(rng),
        "ranker_features": pa.table(
            {"feature_name": FEATURES, "slot": range(len(FEATURES))}
        ),
    }
    for name, table in tables.items():
        shuffled = table.take([0, *1 + rng.permutation(table.num_rows - 1)])
        pq.write_table(shuffled, output_dir / f"{name}.parquet")


def _make_table(rows, **types) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )


def _sample(rng, values, count=None):
    if count is None:
        return values[rng.integers(len(values))]
    return [_sample(rng, values) for _ in range(count)]


def _make_ratings(rng) -> pa.Table:
    start = int(YEAR_START.timestamp())

    def make_event(user, item, day=None):
        day = int(rng.integers(360)) if day is None else day
        delay = _sample(rng, [3600, 86_400, 86_400.5, 40 * 86_400])
        rating = _sample(rng, [1.0, 3.5, 5.0, 99.0, None, float("nan")])
        return (
            user,
            item,
            rating,
            start + day * 86_400,
            YEAR_START + timedelta(day, delay),
        )

    item_pool = ITEM_IDS[:40] * 4 + ITEM_IDS + ITEM_IDS_WITHOUT_VECTOR * 3
    rows = [
        make_event(user, item)
        for user in USER_IDS
        for item in _sample(rng, item_pool, rng.integers(3, 25))
    ]
    rows += [make_event(user, ITEM_IDS_WITHOUT_VECTOR[0], 0) for user in USER_IDS]
    rows += [make_event(HOT_USER, item) for item in _sample(rng, item_pool, 300)]
    rows += [make_event(HOT_USER, 3, 364)] * 120
    rows += [
        make_event(SEEN_ALL_USER, item, 5)
        for item in ITEM_IDS + ITEM_IDS_WITHOUT_VECTOR
    ]
    rows += [make_event(SEEN_ALL_USER, 1, 6), make_event(SEEN_ALL_USER, 950, 7)]
    rows += [
        make_event(NO_VECTOR_USER, item, day)
        for day, item in enumerate([900, 901, 4, 902])
    ]
    rows += [
        make_event(user, item, item)
        for user in TWIN_USERS
        for item in (1, 2, 5, 20, 31)
    ]
    rows += [
        make_event(13, 1),
        make_event(14, 1, 3),
        make_event(14, 2, 3),
        *(make_event(15, i, 350) for i in (1, 2, 3)),
    ]
    rows += rows[:30]
    rows += [(20, 1, 2.0, 0, YEAR_START), (20, 2, 2.0, -700_000, YEAR_START)]
    rows += [(None, 1, 1.0, 5, YEAR_START), (20, None, 1.0, 5, YEAR_START)]
    rows += [(16, 1, 1.0, None, YEAR_START - timedelta(400))]
    return _make_table(
        rows,
        user_id=LONG,
        item_id=LONG,
        rating=pa.float64(),
        rated_at=LONG,
        loaded_at=UTC_TIMESTAMP,
    )


def _make_rating_lines(rng, ratings: pa.Table) -> pa.Table:
    redelivered_lines = [
        f"{row['user_id']}::{row['item_id']}::{_sample(rng, ['', '4', '2.50'])}::{row['rated_at']}"
        for row in ratings.to_pylist()[:900]
    ]
    padded_lines = [
        " 007::0010::::5\r",
        "\t1::9223372036854775807::10::0 ",
        "0" * 40 + "1::2::3::4",
    ]
    lines = [
        "﻿1::2::3::4",
        *redelivered_lines,
        *padded_lines,
        *padded_lines,
        *BAD_RATING_LINES,
    ]
    rows = [(3 * i, f"day{i % 4}.dat", line) for i, line in enumerate(lines)]
    return _make_table(rows, line_no=LONG, file_name=pa.string(), raw_line=pa.string())


def _make_movies(rng) -> pa.Table:
    rows = [
        (item, f"Film {item}", "|".join(_sample(rng, [*GENRES, ""], rng.integers(4))))
        for item in [*ITEM_IDS[5:], 900, 7000]
    ]
    return _make_table(
        [(1, None, None), *rows], item_id=LONG, title=pa.string(), genres=pa.string()
    )


def _make_requests(rng) -> pa.Table:
    users = [HOT_USER] * 20 + USER_IDS + [None, 13, 555, SEEN_ALL_USER, NO_VECTOR_USER]
    rows = [
        (
            request_id,
            YEAR_START + timedelta(366, int(rng.integers(20_000))),
            user,
            _sample(rng, [None, None, None, 1, 7, 50, 50, 0, 51]),
            _sample(rng, [None, None, 50, 50, 230, 500, 49, 2**31 - 1]),
        )
        for request_id, user in enumerate(users * 3)
    ]
    types = {"k": pa.int32(), "n_candidates": pa.int32()}
    return _make_table(
        rows + rows[:9] + [rows[0]] * 40,
        request_id=LONG,
        received_at=UTC_TIMESTAMP,
        user_id=LONG,
        **types,
    )


def _make_lists(rng, ratings: pa.Table) -> pa.Table:
    item_pool = [*ITEM_IDS[:60], *ITEM_IDS_WITHOUT_VECTOR, None, None, 7000, 8000]
    rows = []
    for list_id, event in enumerate(_sample(rng, ratings.to_pylist()[:1000], 120)):
        lead_seconds = _sample(rng, [0, 0.25, -0.25, 500, 86_399.75, 86_400, 86_400.25])
        shown_at = datetime.fromtimestamp(
            event["rated_at"] - lead_seconds, timezone.utc
        )
        items = _sample(
            rng, item_pool + [event["item_id"]] * 5, _sample(rng, [3, 15, 60, 260])
        )
        relevant_ids = _sample(rng, item_pool, _sample(rng, [0, 1, 4, 70]))
        rows.append(
            (
                list_id,
                _sample(rng, ["a", "a", "b"]),
                event["user_id"],
                shown_at,
                items,
                relevant_ids,
            )
        )
    edge_cases = [
        ("a", None, [1, 2], [2]),
        ("a", 555, [1, 1], [1]),
        ("a", 13, [1], [None]),
        ("b", 20, None, [1]),
        ("b", 20, [], [1]),
        ("b", SEEN_ALL_USER, [1, 2], None),
        ("unjudged", NO_VECTOR_USER, [None, 8000], []),
    ]
    for list_id, (recommender, user, items, relevant_ids) in enumerate(
        edge_cases, 1000
    ):
        rows.append((list_id, recommender, user, YEAR_START, items, relevant_ids))
    array_types = {"item_ids": IDS, "relevant_ids": IDS}
    return _make_table(
        rows,
        list_id=LONG,
        recommender=pa.string(),
        user_id=LONG,
        shown_at=UTC_TIMESTAMP,
        **array_types,
    )


def _make_examples(rng) -> pa.Table:
    groups = [(HOT_USER, 260), *((user, rng.integers(1, 24)) for user in USER_IDS)]
    rows = []
    for split_name in ("val", "test"):
        for user, size in groups:
            for item in _sample(rng, ITEM_IDS[: 2 * size], size):
                score = _sample(rng, [0.0, 0.1, round(rng.normal(), 2)])
                genre_spy = item % 2
                label = int(rng.random() < 0.05 + 0.4 * genre_spy)
                rows.append(
                    (
                        split_name,
                        user,
                        item,
                        label,
                        score,
                        item % 9,
                        size,
                        genre_spy,
                        item % 3 // 2,
                    )
                )
        rows += [(split_name, 99, item, 1, 0.5, 1, 1, 0, 0) for item in (1, 1, 2)]
    id_types = dict.fromkeys(["user_id", "item_id", "label"], LONG)
    feature_types = {"als_score": pa.float64(), "item_pop": LONG, "user_act": LONG}
    flag_types = dict.fromkeys(["genre_spy", "genre_NONE"], pa.int8())
    rows_with_ids = [(5 * i, *row) for i, row in enumerate(rows)]
    return _make_table(
        rows_with_ids,
        example_id=LONG,
        split_name=pa.string(),
        **id_types,
        **feature_types,
        **flag_types,
    )


def _make_factors(rng) -> pa.Table:
    vectors = rng.normal(size=(len(ITEM_IDS), N_FACTORS)) * rng.lognormal(
        -1, 1, (len(ITEM_IDS), 1)
    )
    vectors[[2, 50, 51]] = 0
    vectors[20:240:11] = vectors[20]
    vectors[100] = 2 * vectors[101]
    return _make_table(
        zip(ITEM_IDS, vectors.tolist()), item_id=LONG, factors=pa.list_(pa.float32())
    )


def _make_nodes(rng) -> pa.Table:
    thresholds = {
        "als_score": [-0.1, 0.0, 0.01, 0.1, 0.3],
        "item_pop": [1, 3, 6],
        "user_act": [5, 12],
    }
    rows = []
    for tree_no, n_leaves in enumerate([1, 90, *rng.integers(2, 12, 10)]):
        splits, leaf_nodes = {}, [0]
        while len(leaf_nodes) < n_leaves:
            feature = _sample(rng, FEATURES)
            left = 2 * len(splits) + 1
            threshold = _sample(rng, thresholds.get(feature, [0.0, 0.5]))
            parent = leaf_nodes.pop(rng.integers(len(leaf_nodes)))
            splits[parent] = feature, threshold, left, left + 1
            leaf_nodes += [left, left + 1]
        rows += [
            (tree_no, node_no, False, *split, 0.0) for node_no, split in splits.items()
        ]
        rows += [
            (tree_no, node_no, True, "", 0.0, -1, -1, rng.integers(-512, 512) / 256)
            for node_no in leaf_nodes
        ]
    split_types = {"feature_name": pa.string(), "threshold": pa.float64()}
    child_types = {"left_no": LONG, "right_no": LONG, "leaf_value": pa.float64()}
    return _make_table(
        rows,
        tree_no=LONG,
        node_no=LONG,
        is_leaf=pa.bool_(),
        **split_types,
        **child_types,
    )
