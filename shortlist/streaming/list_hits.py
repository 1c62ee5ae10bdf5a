"""Attribute ratings to list impressions from the preceding 24 hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shortlist.operators.hits import ratings_by_day, impressions_by_day, attribute_hits
from shortlist.sources.scratch import materialize
from shortlist.sources.stored_table import StoredTable
from shortlist.streaming.batches import Run

USER_DAY_KEYS = ("day", "user_id")


def get_hits_table(spark: SparkSession, folder: str) -> StoredTable:
    schema = "list_id long, item_id long, recommender string, entry_no int, first_rated_at long"
    return StoredTable(
        spark, f"{folder}/hits", ["list_id", "item_id"], schema, "list_id"
    )


def track_hits(
    lists_df: DataFrame, ratings_df: DataFrame, folder: str, run: Run
) -> StreamingQuery:
    """Record each recommended item that the user rated within the 24 hours from ``shown_at``.

    Either side can arrive first and lateness is unbounded, so a stream-stream join could never
    evict state. Both sides are stored as tables instead. Each micro-batch reads only the affected
    days and, if it has few users, only the Parquet pages for those users.
    """
    spark = lists_df.sparkSession
    impressions_df = impressions_by_day(lists_df)
    daily_ratings_df = ratings_by_day(ratings_df)
    lists_table = StoredTable(spark, f"{folder}/lists", bucket_by=USER_DAY_KEYS)
    ratings_table = StoredTable(
        spark,
        f"{folder}/ratings",
        schema=daily_ratings_df.schema.toDDL(),
        bucket_by=USER_DAY_KEYS,
    )
    hits_table = get_hits_table(spark, folder)

    def upsert_hits(batch_df: DataFrame, label: str) -> None:
        new_lists_df = batch_df.filter("list_id IS NOT NULL").select(
            *impressions_df.columns
        )
        new_ratings_df = batch_df.filter("list_id IS NULL").select(
            *daily_ratings_df.columns
        )
        # Read before writing, so that new lists are joined with new ratings only once.
        stored_ratings_df = _read_adjacent_days(ratings_table, new_lists_df, 1)
        lists_table.apply(new_lists_df, label)
        ratings_table.apply(new_ratings_df, label)
        list_hits_df = attribute_hits(new_lists_df, stored_ratings_df)
        rating_hits_df = attribute_hits(
            _read_adjacent_days(lists_table, new_ratings_df, -1), new_ratings_df
        )
        new_hits_df = materialize(list_hits_df.unionByName(rating_hits_df), "hits")
        stored_hits_df = hits_table.read(near=new_hits_df).join(
            new_hits_df, list(hits_table.key), "left_semi"
        )
        grouped_hits = new_hits_df.unionByName(stored_hits_df).groupBy(
            "list_id", "item_id", "recommender"
        )
        min_aggs = (F.min(name).alias(name) for name in ("entry_no", "first_rated_at"))
        hits_table.apply(grouped_hits.agg(*min_aggs), label)

    return run.start(
        impressions_df.unionByName(daily_ratings_df, allowMissingColumns=True),
        upsert_hits,
    )


def _read_adjacent_days(
    table: StoredTable, batch_df: DataFrame, day_offset: int
) -> DataFrame:
    """Read rows covering the batch's users on each ``day`` and on ``day + day_offset``."""
    user_days_df = batch_df.selectExpr(
        "user_id", f"explode(array(day, day + {day_offset})) AS day"
    )
    return table.read(near=user_days_df).join(
        user_days_df.select("day").distinct(), "day", "left_semi"
    )
