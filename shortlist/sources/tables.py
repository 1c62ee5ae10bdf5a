"""The standard input tables, each stored as ``<name>.parquet`` in a single data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ratings": "user_id long, item_id long, rating double, rated_at long, loaded_at timestamp",
    "rating_lines": "line_no long, file_name string, raw_line string",
    "movies": "item_id long, title string, genres string",
    "movie_lines": "line_no long, raw_bytes binary",
    "requests": "request_id long, received_at timestamp, user_id long, k int, n_candidates int",
    "ranked_lists": (
        "list_id long, recommender string, user_id long, shown_at timestamp,"
        " item_ids array<long>, relevant_ids array<long>"
    ),
    "item_factors": "item_id long, factors array<float>",
    "ranker_nodes": (
        "tree_no long, node_no long, is_leaf boolean, feature_name string, threshold double,"
        " left_no long, right_no long, leaf_value double"
    ),
    "ranker_features": "feature_name string, slot long",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. ``ranker_examples`` has no declared schema, since its features vary."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))
