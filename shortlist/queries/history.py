"""Queries over user interaction history: event order, id indices, item sets and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shortlist.operators import events, indexing, monitoring
from shortlist.operators.splits import select_holdout_events, exclude_holdout_events
from shortlist.queries import inputs
from shortlist.queries.shared_sql import EVENTS_CTE, SPLITS_CTE


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's events in chronological order."""
    return events.number_events(inputs.events(spark, data_dir))


NUMBERED_EVENTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rated_at, item_id) AS event_no,
    item_id, rated_at
FROM complete
"""


def point_in_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add item popularity and user activity as of just before each event, to avoid data leakage."""
    return events.add_point_in_time_counts(
        inputs.events(spark, data_dir).select(*events.EVENT_KEY)
    )


POINT_IN_TIME_COUNTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT user_id, item_id, rated_at,
    rank() OVER (PARTITION BY item_id ORDER BY rated_at) - 1 AS item_pop,
    rank() OVER (PARTITION BY user_id ORDER BY rated_at) - 1 AS user_act
FROM complete
"""


def id_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the train users and items to dense indices, in id order."""
    return indexing.IdMaps.of_train(inputs.splits(spark, data_dir)).table


ID_MAPS_SQL = f"""
WITH {SPLITS_CTE}
SELECT 'user' AS kind, user_id AS raw_id, user_idx AS idx FROM activity
UNION ALL
SELECT 'item', item_id, item_idx FROM popularity
"""


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse train interaction matrix, with both dense indices and raw ids."""
    splits = inputs.splits(spark, data_dir).materialized()
    return indexing.build_interaction_matrix(splits, indexing.IdMaps.of_train(splits))


TRAIN_MATRIX_SQL = f"""
WITH {SPLITS_CTE}
SELECT user_idx, item_idx, user_id, item_id, count(*)::DOUBLE AS strength
FROM train JOIN activity USING (user_id) JOIN popularity USING (item_id) GROUP BY ALL
"""


def encoded_holdouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode holdout events with the train matrix indices, dropping events with an unmapped id."""
    splits = inputs.splits(spark, data_dir).materialized()
    return indexing.IdMaps.of_train(splits).encode(splits.holdouts)


ENCODED_HOLDOUTS_SQL = f"""
WITH {SPLITS_CTE}
SELECT split_name, user_id, item_id, user_idx, item_idx
FROM held JOIN activity USING (user_id) JOIN popularity USING (item_id)
"""


def known_user_holdouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout events used for evaluation: those of users with train rows."""
    splits = inputs.splits(spark, data_dir)
    return splits.keep_known_users(splits.holdouts)


KNOWN_USER_HOLDOUTS_SQL = f"""
WITH {SPLITS_CTE} SELECT split_name, user_id, item_id FROM held SEMI JOIN train USING (user_id)
"""


def user_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's seen items in train and ground-truth items in val and test."""
    return inputs.splits(spark, data_dir).item_sets()


ITEM_SETS_SQL = f"""
WITH {SPLITS_CTE}
SELECT split_name, user_id, list(DISTINCT item_id ORDER BY item_id) AS item_ids
FROM labelled GROUP BY ALL
"""


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count train events per item."""
    return inputs.splits(spark, data_dir).item_popularity()


ITEM_POPULARITY_SQL = f"WITH {SPLITS_CTE} SELECT item_id, item_pop FROM popularity"


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count train events per user and flag users with at least one as ``known``."""
    return inputs.splits(spark, data_dir).all_users()


USER_ACTIVITY_SQL = f"""
WITH {SPLITS_CTE}
SELECT user_id, count(*) FILTER (split_name = 'train') AS user_act, user_act > 0 AS known
FROM labelled GROUP BY user_id
"""


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct train users per item, a count that one very active user cannot inflate."""
    event_log = inputs.events(spark, data_dir).select(*events.EVENT_KEY)
    return monitoring.estimate_reach(
        exclude_holdout_events(event_log, select_holdout_events(event_log))
    )
