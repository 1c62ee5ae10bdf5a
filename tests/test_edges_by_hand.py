"""Test query edge cases against small, hand-computed results."""

from datetime import date, datetime, timedelta, timezone

import pytest

from shortlist.operators.features import Examples
from shortlist.operators.indexing import IdMaps
from shortlist.operators.monitoring import compute_feature_drift
from shortlist.operators.retrieval import Retriever
from shortlist.operators.splits import Splits
from shortlist.queries import features, ingest, monitoring
from shortlist.queries.history import user_item_sets
from shortlist.sources.tables import SCHEMAS, table_path
from tests.support import assert_same_rows

SECONDS_PER_DAY = 86_400
EXAMPLES_SCHEMA = (
    "example_id long, split_name string, user_id long, item_id long, label long, als_score double,"
    " genre_spy byte"
)


def at(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


@pytest.fixture
def tables(spark, tmp_path):
    def write_tables(**rows_by_table) -> str:
        for name, rows in rows_by_table.items():
            df = spark.createDataFrame(
                rows, SCHEMAS.get(name, EXAMPLES_SCHEMA)
            ).coalesce(1)
            df.write.parquet(table_path(str(tmp_path), name))
        return str(tmp_path)

    return write_tables


def history(*items):
    return [(1, item, 3.0, rated_at, at(0)) for rated_at, item in enumerate(items)]


def test_audit_counts_duplicates_on_arrival_date_and_events_over_one_day_late(
    spark, tables
):
    ratings = [
        (1, 5, 1.0, 0, at(SECONDS_PER_DAY - 1)),
        (1, 5, 2.0, 0, at(SECONDS_PER_DAY)),
        (1, 6, None, 0, at(SECONDS_PER_DAY + 0.5)),
        (None, 6, 1.0, 0, at(SECONDS_PER_DAY + 9)),
    ]
    data_dir = tables(ratings=ratings, movies=[(5, None, None)])
    expected_rows = [
        (date(1970, 1, 1), 1, 0, 0, 0, 0),
        (date(1970, 1, 2), 3, 1, 1, 1, 1),
    ]
    assert_same_rows(monitoring.ratings_audit(spark, data_dir), expected_rows)


def test_coverage_uses_top_10_and_includes_items_without_impressions(spark, tables):
    ranked_lists = [
        (1, "a", 1, at(0), [1, None, 99, 1, *[None] * 5, 2, 3], []),
        (2, "b", 1, at(0), None, []),
    ]
    movies = [(item, None, None) for item in (1, 2, 3, 4)]
    data_dir = tables(
        ranked_lists=ranked_lists, movies=movies, ratings=history(1, 1, 1, 2, 2)
    )
    # The Gini coefficient of counts 0, 0, 1, 2 is (1 * 1 + 3 * 2) / (4 * 3).
    expected_rows = [("a", 3, 2, 0.5, 2.0, 7 / 12), ("b", 0, 0, 0.0, None, None)]
    assert_same_rows(monitoring.catalog_coverage(spark, data_dir), expected_rows)


def test_bundle_check_reports_each_mismatch(spark, tables):
    data_dir = tables(
        ratings=history(1, 3, 3, 2, 2),
        movies=[(1, None, "spy|| Spy")],
        item_factors=[(1, [1.0, 0.0]), (2, [0.0, -0.0])],
        ranker_features=[
            ("als_score", 0),
            ("item_pop", 1),
            ("genre_spy", 2),
            ("genre_Spy", 3),
        ],
    )
    assert_same_rows(
        monitoring.model_bundle_check(spark, data_dir),
        [
            ("no_vector", "3", 2),
            *(
                (finding, "2", 0)
                for finding in ("zero_vector", "not_in_train", "not_in_catalog")
            ),
            ("missing_feature", "genre_Spy", None),
            *(("unused_feature", name, None) for name in ("user_act", "genre_ Spy")),
        ],
    )


def test_decode_lists_drops_unmapped_indices_and_preserves_order_and_scores(spark):
    items_df = spark.createDataFrame([(2**40,), (7,)], "item_id long")
    id_maps = IdMaps.of_ids(items_df.toDF("user_id"), items_df)
    entries = [
        (1, 1, 1, -0.5),
        (1, 2, 2, 9.0),
        (1, 3, 0, 0.0),
        (1, 4, 1, 3.0),
        (2, 1, -1, 1.0),
    ]
    lists_df = spark.createDataFrame(
        entries, "user_id long, entry_no int, item_idx long, als_score double"
    )
    expected_rows = [
        (1, 1, 1, 1, 2**40, -0.5),
        (1, 2, 3, 0, 7, 0.0),
        (1, 3, 4, 1, 2**40, 3.0),
    ]
    assert_same_rows(id_maps.decode_lists(lists_df, ["user_id"]), expected_rows)


def test_drift_is_numerically_stable_for_large_nearly_equal_counts(spark):
    rows = [(1, 1, 10**9), (2, 2, 10**9 + 2)]
    train_df = spark.createDataFrame(rows, "user_id long, item_id long, strength long")
    factors_df = spark.createDataFrame(
        [(1, [1.0]), (2, [1.0])], SCHEMAS["item_factors"]
    )
    examples = Examples.of_table(
        spark.sql("SELECT 'val' split_name, 1D als_score, 1L item_pop")
    )
    catalog_df = spark.createDataFrame([], SCHEMAS["movies"])
    drift_df = compute_feature_drift(
        examples,
        Splits(train_df, train_df, None),
        catalog_df,
        Retriever(factors_df),
        ["item_pop"],
    )
    assert drift_df.select("serve_mean", "serve_sd").collect() == [(10**9 + 1, 1.0)]


def test_read_items_splits_lines_from_the_left_and_preserves_characters(spark, tables):
    lines = [b' 007::"Caf\xe9: a\\ :::x\r', b"1::::", b"1::::", b" \t", b"2::a::b::c"]
    lines += [b"-3::a::b", b"%d::a::b" % 2**63]
    assert_same_rows(
        ingest.read_items(spark, tables(movie_lines=list(enumerate(lines)))),
        [(7, '"Café: a\\ ', ":x", None), (1, None, None, None), (1, None, None, None)]
        + [(None, None, None, line.decode()) for line in lines[4:]],
    )


def test_genres_preserve_whitespace_and_case_and_sort_by_code_point(spark, tables):
    movies = [
        (1, None, "spy|SPY| spy||spy"),
        (2, None, None),
        (3, None, ""),
        (4, None, "🙂|ﬁ| "),
    ]
    assert_same_rows(
        features.genre_vocabulary(spark, tables(movies=movies)),
        [(" ", 0), (" spy", 1), ("SPY", 2), ("spy", 3), ("ﬁ", 4), ("🙂", 5)],
    )


@pytest.fixture
def shown(tables):
    """Write ratings and ranked lists for three users.

    User 1 has train items 5 and 6, user 2 has item 8, and user 3 is a cold-start user.
    """
    other_events = [(2, 8, 0), (2, 9, 1), (2, 4, 1), (3, 5, 0), (3, None, 1)]
    ratings = history(6, 5, 6, 7, 5) + [
        (*ids, None, ts, at(0)) for *ids, ts in other_events
    ]
    lists = [
        (1, [5, None, 7, 8, 99, 8]),
        (2, [8, 5] * 101),
        (3, [5]),
        (None, [5]),
        (1, None),
    ]
    rows = [
        (i, "other", user, at(0), items, None) for i, (user, items) in enumerate(lists)
    ]
    return tables(ratings=ratings, ranked_lists=rows)


def test_item_can_appear_in_multiple_splits_for_one_user(spark, shown):
    assert_same_rows(
        user_item_sets(spark, shown),
        [("train", 1, [5, 6]), ("val", 1, [7]), ("test", 1, [5]), ("test", 3, [5])]
        + [("train", 2, [8]), ("val", 2, [4]), ("test", 2, [9])],
    )


def test_lists_are_truncated_after_filtering_seen_and_unknown_items(spark, shown):
    assert_same_rows(
        features.exclude_seen(spark, shown),
        [(0, 1, True, [8, 8]), (1, 2, True, [5] * 100)]
        + [(2, 3, False, []), (3, None, False, []), (4, 1, True, [])],
    )


def test_null_entries_count_toward_position_and_seen_items_are_labeled(spark, shown):
    assert_same_rows(
        features.label_candidates(spark, shown)
        .filter("list_id <> 1")
        .drop("list_id", "user_id"),
        [(1, 5, 0, 1), (3, 7, 1, 0), (4, 8, 0, 0), (5, 99, 0, 0), (6, 8, 0, 0)],
    )


@pytest.fixture
def scored(tables):
    """Write scored ranker examples and the ranker's feature list.

    In val, user 1's last row is a positive. In test, item 3 is duplicated and ties with item 2.
    """
    rows = [("val", 1, item, int(item == 100), -float(item), 0) for item in range(101)]
    rows += [
        ("test", 1, 3, 1, 0.5, 1),
        ("test", 1, 3, 1, 0.0, 1),
        ("test", 1, 2, 0, 0.5, 0),
    ]
    rows.append(("test", 2, 1, 0, 0.0, 0))
    return tables(
        ranker_examples=[(example_id, *row) for example_id, row in enumerate(rows)],
        ranker_features=[
            ("als_score", 3),
            ("genre_SPY", 0),
            ("genre_spy", 1),
            ("label", 2),
        ],
    )


def test_align_features_matches_exact_names_and_does_not_leak_label(spark, scored):
    aligned_df = features.align_features(spark, scored).filter("example_id = 101")
    assert_same_rows(aligned_df, [(101, 1, [0.0, 1.0, 0.0, 0.5])])


def test_query_groups_counts_duplicate_items_and_keeps_groups_without_positives(
    spark, scored
):
    assert_same_rows(
        features.query_groups(spark, scored),
        [
            ("val", 1, 101, 101, 1, 100),
            ("test", 1, 3, 2, 2, 2),
            ("test", 2, 1, 1, 0, 0),
        ],
    )


def test_ground_truth_includes_items_outside_top_k(spark, scored):
    assert_same_rows(
        features.top_k_per_user(spark, scored),
        [
            ("val", 1, [*range(100)], [100]),
            ("test", 1, [2, 3, 3], [3]),
            ("test", 2, [1], []),
        ],
    )
