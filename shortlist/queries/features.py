"""Queries for genre encoding, external candidate lists and ranker features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shortlist.models.ranker import ordered_feature_names
from shortlist.operators import features, lists
from shortlist.operators.negatives import draw_negatives
from shortlist.queries import inputs
from shortlist.queries.shared_sql import (
    ALIGNED_FEATURES_CTE,
    ENTRIES_CTE,
    GENRE_FLAGS_EXPR,
    GENRES_CTE,
    SPLITS_CTE,
)
from shortlist.sources.tables import load_table

LIST_LENGTH = 100


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's genre tokens, indexed in genre feature order."""
    return features.build_genre_vocabulary(load_table(spark, data_dir, "movies"))


GENRE_VOCABULARY_SQL = f"""
WITH {GENRES_CTE} SELECT genre, (row_number() OVER (ORDER BY genre) - 1)::INT AS idx FROM vocabulary
"""


def genre_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode each catalog item's genres, with one flag per vocabulary entry."""
    return features.GenreEncoding.of_catalog(
        load_table(spark, data_dir, "movies")
    ).flags


GENRE_FLAGS_SQL = (
    f"WITH {GENRES_CTE} SELECT item_id, {GENRE_FLAGS_EXPR} AS genre_flags FROM movies"
)


def sample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 50 unseen train items per known user and split."""
    return draw_negatives(inputs.splits(spark, data_dir).materialized())


def exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each external list to the first 100 train items that its user has not seen."""
    ranked_lists = load_table(spark, data_dir, "ranked_lists")
    return lists.clean_lists(ranked_lists, inputs.splits(spark, data_dir), LIST_LENGTH)


UNSEEN_LISTS_SQL = f"""
WITH {SPLITS_CTE}, {ENTRIES_CTE},
kept AS (
    SELECT list_id, list(item_id ORDER BY entry_no)[:100] AS item_ids
    FROM entries SEMI JOIN activity USING (user_id) SEMI JOIN popularity USING (item_id)
        ANTI JOIN train USING (user_id, item_id)
    GROUP BY list_id
)
SELECT list_id, user_id, user_act IS NOT NULL AS known, coalesce(kept.item_ids, []) AS item_ids
FROM ranked_lists LEFT JOIN activity USING (user_id) LEFT JOIN kept USING (list_id)
"""


def label_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each external list entry against its user's val and test items."""
    ranked_lists = load_table(spark, data_dir, "ranked_lists")
    return lists.label_entries(ranked_lists, inputs.splits(spark, data_dir))


LABELLED_ENTRIES_SQL = f"""
WITH {SPLITS_CTE}, {ENTRIES_CTE}
SELECT list_id, entry_no, user_id, entries.item_id,
    count(*) FILTER (split_name = 'val' AND held.item_id = entries.item_id) AS val_label,
    count(*) FILTER (split_name = 'test' AND held.item_id = entries.item_id) AS test_label
FROM entries SEMI JOIN activity USING (user_id) JOIN held USING (user_id) GROUP BY ALL
"""


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add count and genre features to external list entries, using zeros for unknown ids."""
    ranked_lists = load_table(spark, data_dir, "ranked_lists").select(
        "list_id", "user_id", "item_ids"
    )
    entries_with_counts = features.add_count_features(
        lists.list_entries(ranked_lists), inputs.splits(spark, data_dir)
    )
    genre_encoding = features.GenreEncoding.of_catalog(
        load_table(spark, data_dir, "movies")
    )
    return genre_encoding.attach(entries_with_counts).drop("user_id")


ENTRY_FEATURES_SQL = f"""
WITH {SPLITS_CTE}, {ENTRIES_CTE}, {GENRES_CTE}
SELECT list_id, entry_no, item_id, coalesce(item_pop, 0) AS item_pop,
    coalesce(user_act, 0) AS user_act, {GENRE_FLAGS_EXPR} AS genre_flags
FROM entries LEFT JOIN popularity USING (item_id) LEFT JOIN activity USING (user_id)
    LEFT JOIN movies USING (item_id)
"""


def holdout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add count features to the holdout events, which are the ranker's positive examples."""
    splits = inputs.splits(spark, data_dir)
    return features.add_count_features(splits.holdouts, splits)


HOLDOUT_COUNTS_SQL = f"""
WITH {SPLITS_CTE}
SELECT split_name, user_id, item_id, coalesce(item_pop, 0) AS item_pop,
    coalesce(user_act, 0) AS user_act
FROM held LEFT JOIN popularity USING (item_id) LEFT JOIN activity USING (user_id)
"""


def holdout_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add genre flags to the holdout events, using all zeros for items not in the catalog."""
    genre_encoding = features.GenreEncoding.of_catalog(
        load_table(spark, data_dir, "movies")
    )
    return genre_encoding.attach(inputs.splits(spark, data_dir).holdouts)


HOLDOUT_GENRES_SQL = f"""
WITH {SPLITS_CTE}, {GENRES_CTE}
SELECT split_name, user_id, item_id, {GENRE_FLAGS_EXPR} AS genre_flags
FROM held LEFT JOIN movies USING (item_id)
"""


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix from all columns except the ids and label, in table order."""
    examples = inputs.examples(spark, data_dir)
    vector = examples.vector(list(examples.features)).alias("features")
    return examples.rows.select(
        "example_id", col("user_id").alias("qid"), "label", vector
    )


TRAINING_MATRIX_SQL = """
SELECT example_id, user_id AS qid, label,
    [*COLUMNS(* EXCLUDE (example_id, split_name, user_id, item_id, label))]::DOUBLE[] AS features
FROM ranker_examples
"""


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors in the saved ranker's feature order, zero-filling missing columns."""
    examples = inputs.examples(spark, data_dir)
    feature_names = ordered_feature_names(
        load_table(spark, data_dir, "ranker_features")
    )
    return examples.rows.select(
        "example_id", "label", examples.vector(feature_names).alias("features")
    )


ALIGNED_FEATURES_SQL = f"""
WITH {ALIGNED_FEATURES_CTE}
SELECT example_id, label, features FROM ranker_examples JOIN aligned USING (example_id)
"""


def query_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ranking group, including its number of positive-negative training pairs."""
    return inputs.examples(spark, data_dir).groups()


RANKING_GROUPS_SQL = """
SELECT split_name, user_id AS qid, count(*) AS group_size,
    count(DISTINCT item_id) AS distinct_items, count(*) FILTER (label = 1) AS positives,
    positives * count(*) FILTER (label = 0) AS pairs
FROM ranker_examples GROUP BY split_name, user_id
"""


def top_k_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's top 100 items by retrieval score, along with its ground-truth items."""
    return lists.top_k_with_ground_truth(
        inputs.examples(spark, data_dir), "als_score", LIST_LENGTH
    )


TOP_K_PER_USER_SQL = """
SELECT split_name, user_id, list(item_id ORDER BY als_score DESC, item_id)[:100] AS item_ids,
    coalesce(list(DISTINCT item_id ORDER BY item_id) FILTER (label = 1), []) AS truth_ids
FROM ranker_examples GROUP BY split_name, user_id
"""


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles 1 to 99 of the numeric features for each split."""
    return inputs.examples(spark, data_dir).percentiles(features.NUMERIC_FEATURES)
