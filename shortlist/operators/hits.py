"""Attribute ratings to recommended items within a 24-hour window after the impression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, expr

from shortlist.functions.columns import floor_div, ceil_epoch_seconds
from shortlist.operators.events import (
    EVENT_KEY,
    SECONDS_PER_DAY,
    filter_complete_events,
)
from shortlist.operators.lists import list_entries
from shortlist.operators.skew import lookup_join, disable_broadcast
from shortlist.sources.scratch import materialize


def impressions_by_day(lists: DataFrame) -> DataFrame:
    """Return impressions with their attribution window start (``opens``) and its ``day``.

    Ratings have whole-second precision, so the window start is rounded up to a whole second.
    """
    window_start = ceil_epoch_seconds("shown_at").alias("opens")
    impressions = lists.filter("user_id IS NOT NULL").select(
        "list_id", "recommender", "user_id", "item_ids", window_start
    )
    return impressions.withColumn("day", floor_div(col("opens"), SECONDS_PER_DAY))


def ratings_by_day(ratings: DataFrame) -> DataFrame:
    day = floor_div(col("rated_at"), SECONDS_PER_DAY)
    return filter_complete_events(ratings).select(*EVENT_KEY, day.alias("day"))


def attribute_hits(impressions: DataFrame, daily_ratings: DataFrame) -> DataFrame:
    """Return list entries rated within the attribution window, with the earliest such rating time.

    Rating times are collected per user, item and day (at most 86,400 values), so each entry joins
    at most two rows however often the item was shown or rated. Ratings and lists are first
    semi-joined on user and day, so only lists that could have a hit are exploded.
    """
    join_keys = ["user_id", "day"]
    impression_days = impressions.withColumn(
        "day", expr("explode(array(day, day + 1))")
    )
    matched_ratings = lookup_join(
        daily_ratings,
        impression_days.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    daily_ratings = materialize(matched_ratings, "timely-ratings")
    rating_times = daily_ratings.groupBy("user_id", "item_id", "day").agg(
        collect_set("rated_at").alias("times")
    )
    entries = list_entries(
        lookup_join(
            impression_days,
            daily_ratings.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )
    )
    window_start = col("opens")
    times_in_window = F.filter(
        "times", lambda ts: (ts >= window_start) & (ts < window_start + SECONDS_PER_DAY)
    )
    first_rated_at = array_min(times_in_window).alias("first_rated_at")
    return (
        lookup_join(
            entries,
            disable_broadcast(rating_times),
            ["user_id", "item_id", "day"],
            "inner",
        )
        .select("list_id", "item_id", "recommender", "entry_no", first_rated_at)
        .filter("first_rated_at IS NOT NULL")
    )
