from shortlist.operators import hits
from tests.support import assert_same_rows


def test_explodes_only_lists_with_user_ratings_near_impression_time(spark, monkeypatch):
    lists_df = spark.range(100).selectExpr(
        "id AS list_id",
        "'charts' AS recommender",
        "1L AS user_id",
        "timestamp_seconds(id * 864000 + 80000) AS shown_at",
        "array(5L, NULL, 6L) AS item_ids",
    )
    ratings_df = spark.createDataFrame(
        [
            (1, 6, 90_000),
            (1, 5, 79_999),
            (1, 5, 166_400),
            (2, 5, 944_000),
            (1, 5, 500_000),
        ],
        "user_id long, item_id long, rated_at long",
    )
    exploded_list_ids = set()
    original_list_entries = hits.list_entries

    def spy_list_entries(impressions_df):
        exploded_list_ids.update(row.list_id for row in impressions_df.collect())
        return original_list_entries(impressions_df)

    monkeypatch.setattr(hits, "list_entries", spy_list_entries)
    hits_df = hits.attribute_hits(
        hits.impressions_by_day(lists_df), hits.ratings_by_day(ratings_df)
    )
    assert_same_rows(hits_df, [(0, 6, "charts", 3, 90_000)])
    assert exploded_list_ids == {0}
