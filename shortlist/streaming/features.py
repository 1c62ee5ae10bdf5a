"""Tables maintained from a ratings stream: event counts, holdout events and weekly top items.

Late events are always accepted, so there are no watermarks. State is one small row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, pmod, when
from pyspark.sql.streaming import StreamingQuery

from shortlist.operators.events import (
    EVENT_KEY,
    SECONDS_PER_DAY,
    filter_complete_events,
)
from shortlist.operators.indexing import ITEM, USER
from shortlist.operators.ordering import top_per_group
from shortlist.operators.splits import HOLDOUT_SPLITS, select_holdout_events
from shortlist.sources.stored_table import StoredTable
from shortlist.streaming.batches import Run

SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
FIRST_MONDAY_EPOCH_SECONDS = 4 * SECONDS_PER_DAY


def count_table(spark: SparkSession, folder: str) -> StoredTable:
    schema = "kind string, raw_id long, events long, last_rated_at long"
    return StoredTable(spark, folder, ["kind", "raw_id"], schema)


def track_counts(ratings_df: DataFrame, folder: str, run: Run) -> StreamingQuery:
    """Maintain the event count and latest event time for each user and item."""
    entity_keys = expr(
        f"stack(2, '{USER}', user_id, '{ITEM}', item_id) AS (kind, raw_id)"
    )
    counts_df = (
        filter_complete_events(ratings_df)
        .select("rated_at", entity_keys)
        .groupBy("kind", "raw_id")
        .agg(count("*").alias("events"), F.max("rated_at").alias("last_rated_at"))
    )
    return run.start(
        counts_df, count_table(ratings_df.sparkSession, folder).apply, "update"
    )


def holdout_table(spark: SparkSession, folder: str) -> StoredTable:
    schema = "user_id long, train_rows long, val_item long, val_at long, test_item long, test_at long"
    return StoredTable(spark, folder, ["user_id"], schema, bucket_by="user_id")


def track_holdouts(ratings_df: DataFrame, folder: str, run: Run) -> StreamingQuery:
    """Maintain each user's latest two events, comparing new events only with the two stored ones."""
    table = holdout_table(ratings_df.sparkSession, folder)

    def upsert_holdouts(events_df: DataFrame, label: str) -> None:
        new_counts_df = events_df.groupBy("user_id").agg(count("*").alias("seen"))
        stored_df = table.read(near=events_df).join(
            new_counts_df, "user_id", "left_semi"
        )
        stored_events_df = stored_df.selectExpr(
            "user_id",
            "stack(2, val_item, val_at, test_item, test_at) AS (item_id, rated_at)",
        )
        stored_counts_df = stored_df.selectExpr(
            "user_id", "train_rows + IF(val_item IS NULL, 1, 2) AS seen"
        )
        holdout_df = select_holdout_events(
            events_df.unionByName(filter_complete_events(stored_events_df))
        )
        holdout_aggs = (
            F.max(when(col("split_name") == split_name, col(column))).alias(
                f"{split_name}_{suffix}"
            )
            for split_name in HOLDOUT_SPLITS
            for column, suffix in (("item_id", "item"), ("rated_at", "at"))
        )
        combined_df = holdout_df.unionByName(
            new_counts_df.unionByName(stored_counts_df), allowMissingColumns=True
        )
        train_rows = expr("greatest(sum(seen) - 2, 0) AS train_rows")
        table.apply(
            combined_df.groupBy("user_id").agg(train_rows, *holdout_aggs), label
        )

    return run.start(
        filter_complete_events(ratings_df).select(*EVENT_KEY), upsert_holdouts
    )


def chart_table(spark: SparkSession, folder: str) -> StoredTable:
    schema = "week_start long, rank_no int, item_id long, events long"
    return StoredTable(spark, folder, ["week_start"], schema)


def track_weekly_top_items(
    ratings_df: DataFrame, folder: str, run: Run, k: int = 10
) -> StreamingQuery:
    """Maintain the ``k`` most rated items per week, with weeks starting on Monday 00:00 UTC.

    Counts only increase, so only a week's previous top items and its updated items need ranking.
    """
    table = chart_table(ratings_df.sparkSession, folder)
    week_seconds = lit(SECONDS_PER_WEEK)
    seconds_into_week = pmod(
        pmod("rated_at", week_seconds) - FIRST_MONDAY_EPOCH_SECONDS, week_seconds
    )
    counts_df = (
        filter_complete_events(ratings_df)
        .groupBy((col("rated_at") - seconds_into_week).alias("week_start"), "item_id")
        .agg(count("*").alias("events"))
    )

    def upsert_top_items(updates_df: DataFrame, label: str) -> None:
        weeks_df = updates_df.select("week_start").distinct()
        stored_df = table.read().join(weeks_df, "week_start", "left_semi")
        grouped_counts = updates_df.unionByName(stored_df.drop("rank_no")).groupBy(
            "week_start", "item_id"
        )
        latest_counts_df = grouped_counts.agg(F.max("events").alias("events"))
        top_items_df = top_per_group(
            latest_counts_df, ["week_start"], [desc("events"), "item_id"], k
        )
        table.apply(
            top_items_df.select("week_start", "rank_no", "item_id", "events"), label
        )

    return run.start(counts_df, upsert_top_items, "update")
