"""Ingestion queries: parse raw lines, split events and merge incremental deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from shortlist.operators import events
from shortlist.plans import splits, upserts
from shortlist.queries import inputs
from shortlist.queries.shared_sql import (
    CATALOG_LINES_CTE,
    EVENTS_CTE,
    RATING_LINES_CTE,
    SPLITS_CTE,
)
from shortlist.sources import text
from shortlist.sources.scratch import scratch_folder
from shortlist.sources.tables import load_table


def read_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse rating files into typed rows, keeping malformed lines in ``bad_line``."""
    folder = inputs.text_files_dir(spark, data_dir, "rating_lines", "raw_line")
    return text.parse_ratings(text.read_rating_lines(spark, folder).select("raw_line"))


TYPED_RATING_LINES_SQL = f"""
WITH {RATING_LINES_CTE}
SELECT user_id, item_id, rating, rated_at, NULL AS bad_line FROM rating_fields WHERE good
UNION ALL
SELECT NULL, NULL, NULL, NULL, line FROM rating_fields WHERE NOT good
"""


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Latin-1 catalog files into typed rows, keeping malformed lines in ``bad_line``."""
    folder = inputs.text_files_dir(spark, data_dir, "movie_lines", "raw_bytes")
    return text.parse_catalog(
        text.read_catalog_lines(spark, folder).select("raw_bytes")
    )


TYPED_CATALOG_LINES_SQL = f"""
WITH {CATALOG_LINES_CTE}
SELECT item_id, title, genres, NULL AS bad_line FROM catalog_fields WHERE good
UNION ALL
SELECT NULL, NULL, NULL, line FROM catalog_fields WHERE NOT good
"""


def to_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert complete events to implicit feedback, with strength 1 regardless of rating."""
    return events.to_implicit(
        inputs.events(spark, data_dir).select(*splits.RATING_COLUMNS)
    )


IMPLICIT_EVENTS_SQL = f"""
WITH {EVENTS_CTE} SELECT user_id, item_id, rating, rated_at, 1::DOUBLE AS implicit FROM complete
"""


def prepare_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the rating files into train, val and test tables, write them and read them back."""
    folder = scratch_folder(spark, "splits")
    ratings_dir = inputs.text_files_dir(spark, data_dir, "rating_lines", "raw_line")
    splits.prepare_splits(spark, ratings_dir, folder)
    return splits.load_split_rows(spark, folder)


SPLIT_RATING_LINES_SQL = f"""
WITH {RATING_LINES_CTE}
SELECT user_id, item_id, rating, rated_at, 1::DOUBLE AS implicit,
    CASE row_number() OVER (
        PARTITION BY user_id ORDER BY rated_at DESC, item_id DESC, rating DESC NULLS LAST
    ) WHEN 1 THEN 'test' WHEN 2 THEN 'val' ELSE 'train' END AS split_name
FROM rating_fields WHERE good
"""


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each user's last two events in the typed log, then write and reload the splits."""
    folder = scratch_folder(spark, "splits")
    splits.store_splits(to_implicit(spark, data_dir), folder)
    return splits.load_split_rows(spark, folder)


SPLIT_EVENTS_SQL = f"""
WITH {SPLITS_CTE}
SELECT user_id, item_id, rating, rated_at, 1::DOUBLE AS implicit, split_name FROM labelled
"""


def stored_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back each stored split and report its row, user and item counts and time range."""
    return (
        time_split(spark, data_dir)
        .groupBy("split_name")
        .agg(
            count("*").alias("row_count"),
            count_distinct("user_id").alias("users"),
            count_distinct("item_id").alias("items"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )


SPLIT_SUMMARY_SQL = f"""
WITH {SPLITS_CTE}
SELECT split_name, count(*) AS row_count, count(DISTINCT user_id) AS users,
    count(DISTINCT item_id) AS items, min(rated_at) AS first_rated_at,
    max(rated_at) AS last_rated_at
FROM labelled GROUP BY split_name
"""


def update_splits(
    spark: SparkSession, data_dir: str, start: str = inputs.DELIVERY_START
) -> DataFrame:
    """Split the events loaded before ``start``, then incrementally merge in those loaded since."""
    event_log = inputs.events(spark, data_dir).drop("rating")
    folder = scratch_folder(spark, "splits")
    splits.store_splits(event_log.filter(~inputs.is_newly_loaded(start)), folder)
    splits.add_arrivals(
        event_log.filter(inputs.is_newly_loaded(start)), folder, inputs.DELIVERY
    )
    return splits.load_split_rows(spark, folder, with_old_split=True)


UPDATED_SPLITS_SQL = f"""
WITH {EVENTS_CTE},
numbered AS (
    SELECT *, loaded_at < TIMESTAMPTZ '{inputs.DELIVERY_START}' AS is_old,
        row_number() OVER (
            PARTITION BY user_id ORDER BY rated_at DESC, item_id DESC, loaded_at DESC
        ) AS place
    FROM complete
)
SELECT user_id, item_id, rated_at, loaded_at,
    CASE WHEN is_old THEN CASE row_number() OVER (PARTITION BY user_id, is_old ORDER BY place)
        WHEN 1 THEN 'test' WHEN 2 THEN 'val' ELSE 'train' END END AS old_split,
    CASE place WHEN 1 THEN 'test' WHEN 2 THEN 'val' ELSE 'train' END AS split_name
FROM numbered
"""


def merge_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rating lines into the event table and return it with each row's outcome."""
    folder = scratch_folder(spark, "events")
    upserts.store_events(load_table(spark, data_dir, "ratings"), folder)
    upserts.merge_ratings(
        load_table(spark, data_dir, "rating_lines"), folder, inputs.DELIVERY
    )
    return upserts.with_outcome(upserts.event_table(spark, folder), inputs.DELIVERY)


MERGED_EVENTS_SQL = f"""
WITH {EVENTS_CTE}, {RATING_LINES_CTE},
old AS (
    SELECT * FROM complete QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id, rated_at ORDER BY loaded_at DESC, rating DESC NULLS LAST
    ) = 1
),
new AS (
    SELECT * FROM rating_fields WHERE good
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id, rated_at ORDER BY line_no DESC) = 1
)
SELECT user_id, item_id, rated_at, if(line_no IS NULL, old.rating, new.rating) AS rating,
    CASE WHEN line_no IS NULL THEN 'kept' WHEN loaded_at IS NULL THEN 'inserted' ELSE 'updated'
    END AS outcome
FROM old FULL JOIN new USING (user_id, item_id, rated_at)
"""


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the corrections feed into the catalog and return it with each row's outcome."""
    folder = scratch_folder(spark, "catalog")
    upserts.store_catalog(load_table(spark, data_dir, "movies"), folder)
    upserts.merge_catalog(
        load_table(spark, data_dir, "movie_lines"), folder, inputs.DELIVERY
    )
    return upserts.with_outcome(upserts.catalog_table(spark, folder), inputs.DELIVERY)


MERGED_CATALOG_SQL = f"""
WITH {CATALOG_LINES_CTE},
new AS (
    SELECT * FROM catalog_fields WHERE good
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no DESC) = 1
)
SELECT item_id, title, genres,
    if(item_id IN (SELECT item_id FROM movies), 'updated', 'inserted') AS outcome
FROM new
UNION ALL
SELECT item_id, title, genres, 'kept' FROM movies ANTI JOIN new USING (item_id)
"""
