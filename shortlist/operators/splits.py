"""Leave-last-two-out splits: a user's last event is test, the one before val, the rest train."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    when,
)

from shortlist.operators.events import EVENT_KEY, filter_complete_events
from shortlist.operators.ordering import top_per_group
from shortlist.operators.skew import lookup_join, repeat_rows, repartition_by_keys
from shortlist.sources.scratch import materialize
from shortlist.sources.stored_table import StoredTable

TRAIN, VAL, TEST = "train", "val", "test"
HOLDOUT_SPLITS = (VAL, TEST)
TIME_ORDER = ("rated_at", "item_id")


def select_holdout_events(events: DataFrame) -> DataFrame:
    """Return the holdout events with their ``split_name``. Other columns break remaining ties."""
    tiebreak_cols = [
        name for name in events.columns if name not in ("user_id", *TIME_ORDER)
    ]
    latest = top_per_group(
        events, ["user_id"], [desc(name) for name in (*TIME_ORDER, *tiebreak_cols)], 2
    )
    split_name = when(col("rank_no") == 1, TEST).otherwise(VAL)
    return latest.withColumn("split_name", split_name).drop("rank_no")


def exclude_holdout_events(events: DataFrame, holdouts: DataFrame) -> DataFrame:
    """Return the multiset difference of ``events`` and ``holdouts``.

    This shuffles on all columns rather than by user, so no user's history has to go through a
    single task. Unlike ``exceptAll``, it also distributes large groups of duplicate rows.
    """
    net_counts = (
        _union_with_signed_counts(events, holdouts)
        .groupBy(*events.columns)
        .agg(F.sum("strength").alias("copies"))
    )
    return repeat_rows(net_counts, "copies").drop("copy_no")


def _union_with_signed_counts(events: DataFrame, holdouts: DataFrame) -> DataFrame:
    negated_holdouts = holdouts.select(*events.columns, lit(-1).alias("strength"))
    return events.withColumn("strength", lit(1)).unionByName(negated_holdouts)


def _sum_strength_by(
    counts: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    return (
        counts.groupBy(*keys)
        .agg(F.sum("strength").alias(output_col))
        .filter(col(output_col) > 0)
    )


def count_interactions(events: DataFrame) -> DataFrame:
    """Count how often each user rated each item, as ``user_id, item_id, strength``."""
    return events.groupBy("user_id", "item_id").agg(count("*").alias("strength"))


def history_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the interaction count table, bucketed by user.

    A user-item pair has one row for each write that added to its count.
    """
    return StoredTable(spark, path, bucket_by="user_id")


def read_user_interactions(histories: StoredTable, users: DataFrame) -> DataFrame:
    """Return the interaction counts for ``users``, reading only their pages of the table."""
    user_ids = users.select("user_id").distinct()
    user_histories = lookup_join(
        histories.read(near=users), user_ids, "user_id", "left_semi"
    )
    return _sum_strength_by(
        repartition_by_keys(user_histories, "user_id", "item_id"),
        ["user_id", "item_id"],
        "strength",
    )


def filter_known_users(known_users: StoredTable, users: DataFrame) -> DataFrame:
    """Return the distinct ids of ``users`` found in ``known_users``, reading only their pages."""
    user_ids = users.select("user_id").distinct()
    return user_ids.join(known_users.read(near=users), "user_id", "left_semi")


@dataclass(frozen=True)
class Splits:
    """Train interaction counts and holdout items, as used by models and features.

    ``cells`` has one row per train pair: ``user_id, item_id, strength``. ``tally`` has the same
    columns and sums but is not aggregated, which saves a shuffle when computing totals.
    ``holdouts`` is ``split_name, user_id, item_id`` and includes users without train rows.
    ``histories`` is set if ``tally`` is stored as a ``history_table``.
    """

    cells: DataFrame
    tally: DataFrame
    holdouts: DataFrame
    histories: StoredTable | None = None

    @classmethod
    def of_log(cls, event_log: DataFrame) -> Splits:
        events = filter_complete_events(event_log).select(*EVENT_KEY)
        holdouts = select_holdout_events(events).select(
            "split_name", "user_id", "item_id"
        )
        signed_counts = _union_with_signed_counts(events.drop("rated_at"), holdouts)
        return cls(
            _sum_strength_by(signed_counts, ["user_id", "item_id"], "strength"),
            signed_counts,
            holdouts,
        )

    @classmethod
    def of_labelled(cls, events: DataFrame) -> Splits:
        """Build splits from events that already have a ``split_name`` column."""
        train = events.filter(col("split_name") == TRAIN).select("user_id", "item_id")
        holdouts = events.filter(col("split_name") != TRAIN).select(
            "split_name", "user_id", "item_id"
        )
        return cls(
            count_interactions(train), train.withColumn("strength", lit(1)), holdouts
        )

    @classmethod
    def of_histories(cls, histories: StoredTable, holdouts: DataFrame) -> Splits:
        partial_counts = histories.read()
        return cls(
            _sum_strength_by(partial_counts, ["user_id", "item_id"], "strength"),
            partial_counts,
            holdouts,
            histories,
        )

    def cells_near(self, users: DataFrame) -> DataFrame:
        """Return train interactions for ``users``, or for all users if ``histories`` is unset."""
        return (
            self.cells
            if self.histories is None
            else read_user_interactions(self.histories, users)
        )

    def materialized(self) -> Splits:
        """Return a materialized copy of the splits, for jobs that read them several times."""
        train = self.cells.withColumn("split_name", lit(TRAIN))
        combined = materialize(
            train.unionByName(self.holdouts, allowMissingColumns=True), "splits"
        )
        interactions = combined.filter(col("split_name") == TRAIN).drop("split_name")
        holdouts = combined.filter(col("split_name") != TRAIN).select(
            *self.holdouts.columns
        )
        return Splits(interactions, interactions, holdouts)

    def item_popularity(self) -> DataFrame:
        """Return ``item_id, item_pop``, counting train events rather than distinct users."""
        return _sum_strength_by(self.tally, ["item_id"], "item_pop")

    def user_activity(self) -> DataFrame:
        """Return ``user_id, user_act`` for known users, meaning those with train events."""
        return _sum_strength_by(self.tally, ["user_id"], "user_act")

    def all_users(self) -> DataFrame:
        """Return ``user_id, user_act, known``, including users with only holdout events."""
        by_user = self.tally.unionByName(
            self.holdouts, allowMissingColumns=True
        ).groupBy("user_id")
        activity = by_user.agg(coalesce(F.sum("strength"), lit(0)).alias("user_act"))
        return activity.withColumn("known", col("user_act") > 0)

    def keep_known_users(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.user_activity(), "user_id", "left_semi")

    def held_items(self) -> DataFrame:
        """Return ``user_id, val_item, test_item``; ``val_item`` is null for single-event users."""
        item_cols = (
            F.max(when(col("split_name") == name, col("item_id"))).alias(f"{name}_item")
            for name in HOLDOUT_SPLITS
        )
        return self.holdouts.groupBy("user_id").agg(*item_cols)

    def item_sets(self) -> DataFrame:
        """Return ``split_name, user_id, item_ids``, with the items sorted and distinct.

        An array can be as large as the whole catalog. This is for export only; operators join on
        ``cells`` and never build these arrays.
        """
        train_items = self.cells.groupBy("user_id").agg(
            sort_array(collect_list("item_id")).alias("item_ids")
        )
        holdout_items = self.holdouts.select(
            "split_name", "user_id", array("item_id").alias("item_ids")
        )
        return holdout_items.unionByName(
            train_items.withColumn("split_name", lit(TRAIN))
        )
