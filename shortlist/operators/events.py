"""Event log transforms: completeness, implicit feedback, ordering and point-in-time counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    expr,
    lit,
    struct,
    unix_seconds,
)

from shortlist.functions.columns import floor_div, ceil_epoch_seconds
from shortlist.operators.ordering import count_before, number_rows
from shortlist.operators.skew import lookup_join
from shortlist.sources.scratch import materialize

EVENT_KEY = ("user_id", "item_id", "rated_at")
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in EVENT_KEY)
SECONDS_PER_DAY = 86_400


def filter_complete_events(event_log: DataFrame) -> DataFrame:
    """Keep rows with a non-null user, item and rating time. Duplicates are not removed."""
    return event_log.filter(IS_COMPLETE)


def to_implicit(events: DataFrame) -> DataFrame:
    """Give every event an implicit feedback strength of 1, even if its rating is low or null."""
    return events.withColumn("implicit", lit(1.0))


def number_events(events: DataFrame) -> DataFrame:
    """Number each user's events from 1 by time, then item; duplicates get consecutive numbers."""
    numbered = number_rows(events, ["user_id"], ["rated_at", "item_id"], "event_no")
    return numbered.select("user_id", "event_no", "item_id", "rated_at")


def add_point_in_time_counts(events: DataFrame) -> DataFrame:
    """Add ``item_pop`` and ``user_act``, counting events strictly before each ``rated_at``."""
    with_item_pop = materialize(
        count_before(events, ["item_id"], ["rated_at"], "item_pop"), "events"
    )
    return count_before(with_item_pop, ["user_id"], ["rated_at"], "user_act")


def latest_ratings(event_log: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the most recently loaded rating; ties go to the highest."""
    latest_rating = F.max(struct("loaded_at", "rating"))["rating"]
    return (
        filter_complete_events(event_log)
        .groupBy(*EVENT_KEY)
        .agg(latest_rating.alias("rating"))
    )


def audit_loads(event_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count incomplete, duplicate, late-arriving and uncatalogued rows per UTC load day."""
    load_day = date_from_unix_date(
        floor_div(unix_seconds("loaded_at"), SECONDS_PER_DAY)
    )
    is_late = ceil_epoch_seconds("loaded_at") - SECONDS_PER_DAY > col("rated_at")
    flagged = event_log.select(
        *EVENT_KEY, load_day.alias("load_day"), is_late.alias("is_late")
    )
    item_counts = flagged.groupBy("load_day", "item_id").agg(
        count("*").alias("loaded"),
        expr(f"count_if({IS_COMPLETE}) AS complete"),
        expr(f"count_if({IS_COMPLETE} AND is_late) AS late"),
    )
    catalog_items = catalog.select("item_id", lit(True).alias("listed"))
    first_loads = (
        filter_complete_events(flagged)
        .groupBy(*EVENT_KEY)
        .agg(F.min("load_day").alias("load_day"))
        .select("load_day", lit(True).alias("is_first"))
    )
    return (
        lookup_join(item_counts, catalog_items, "item_id")
        .unionByName(first_loads, allowMissingColumns=True)
        .groupBy("load_day")
        .agg(
            expr("sum(loaded) AS row_count"),
            expr("sum(loaded - complete) AS incomplete"),
            expr("sum(complete) - count(is_first) AS resent"),
            expr("sum(late) AS late"),
            expr("sum(IF(listed, 0, complete)) AS uncatalogued"),
        )
    )
