from shortlist.operators.backfill import build_point_in_time_examples
from shortlist.operators.features import GenreEncoding
from shortlist.queries import inputs
from shortlist.sources.tables import load_table
from tests.support import session_settings, get_shuffle_columns


def test_feature_joins_do_not_shuffle_scored_rows(spark, odd_dir):
    table_names = ("ranked_lists", "ratings", "movies")
    lists_df, ratings_df, catalog_df = (
        load_table(spark, odd_dir, name) for name in table_names
    )
    genres = GenreEncoding.of_catalog(catalog_df)
    genres = GenreEncoding(
        genres.vocabulary, genres.flags.hint("broadcast"), genres.width
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        examples_df = build_point_in_time_examples(
            lists_df, ratings_df, genres, inputs.load_retriever(spark, odd_dir)
        )
        assert not any(
            {"als_score", "user_act"} & set(columns)
            for columns in get_shuffle_columns(examples_df)
        )
