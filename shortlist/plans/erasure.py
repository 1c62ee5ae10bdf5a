"""Erase users who request deletion from the stored events, ranked lists and ranker examples.

Erasure has two steps, and this module implements the first, a logical delete. It publishes a new
version of each store without the users' rows, so readers no longer see them, and updates the
popularity counts. The rows remain in older version folders, because jobs never delete existing
data from a store. The report lists those folders, and the second step is for the stores' owner to
purge them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shortlist.operators.skew import lookup_join
from shortlist.operators.splits import Splits
from shortlist.plans.reports import Report
from shortlist.plans.upserts import event_table
from shortlist.sources import versions
from shortlist.sources.scratch import materialize, scratch_scope
from shortlist.sources.stored_table import StoredTable

EVENTS = "ratings"
LISTS = "ranked_lists"
EXAMPLES = "ranker_examples"
POPULARITY_TABLE = "item_popularity"


@dataclass(frozen=True)
class UserStores:
    """Three tables with a ``user_id`` column, plus item popularity derived from train events."""

    events: StoredTable
    lists: StoredTable
    examples: StoredTable
    popularity: StoredTable

    @classmethod
    def create(
        cls, events: DataFrame, lists: DataFrame, examples: DataFrame, folder: str
    ) -> UserStores:
        """Write each table in full to a subfolder of ``folder`` and compute item popularity."""
        names = (EVENTS, LISTS, EXAMPLES, POPULARITY_TABLE)
        stores = cls(
            *(StoredTable(events.sparkSession, f"{folder}/{name}") for name in names)
        )
        for table, df in zip(stores.by_user.values(), (events, lists, examples)):
            table.replace(df)
        stores.set_popularity(_compute_item_popularity(stores.events.read()))
        return stores

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        events_dir: str,
        lists_dir: str,
        examples_dir: str,
        popularity_dir: str,
    ) -> UserStores:
        """Open existing stores. The events store may be an append-only log or an upsert table."""
        events = StoredTable(spark, events_dir)
        if "delivery" in events.read().columns:
            events = event_table(spark, events_dir)
        return cls(
            events,
            *(
                StoredTable(spark, folder)
                for folder in (lists_dir, examples_dir, popularity_dir)
            ),
        )

    @property
    def by_user(self) -> dict[str, StoredTable]:
        return {EVENTS: self.events, LISTS: self.lists, EXAMPLES: self.examples}

    def set_popularity(self, counts: DataFrame) -> None:
        """Publish ``counts``, tagged with the events table version they correspond to."""
        self.popularity.replace(counts, self.events.stamp())

    def popularity_is_current(self) -> bool:
        source_version = versions.base_label(
            self.popularity.spark, self.popularity.folder
        )
        return source_version == self.events.stamp()

    def census(self) -> DataFrame:
        """Snapshot per-user row counts and per-item popularity as ``store_name, subject, held``.

        ``subject`` is the id cast to a string (empty for a null id), and ``held`` is the count.
        """
        counts_by_store = {
            name: table.read().groupBy("user_id").count()
            for name, table in self.by_user.items()
        }
        counts_by_store[POPULARITY_TABLE] = self.popularity.read().select(
            "item_id", "item_pop"
        )
        subject = coalesce(col("id").cast("string"), lit("")).alias("subject")
        count_dfs = (
            counts.toDF("id", "held").select(
                lit(name).alias("store_name"), subject, "held"
            )
            for name, counts in counts_by_store.items()
        )
        return materialize(reduce(DataFrame.union, count_dfs), "census")


def erase_users(users: DataFrame, stores: UserStores) -> Report:
    """Delete all rows for the ``user_id`` values in ``users`` from each store's current version.

    Null and unknown ids are ignored, and ids are deduplicated. Rows with a null ``user_id`` are
    kept. For each store, the report contains ``rows_erased`` and the folders ``to_purge``. A
    popularity row is deleted when its item has no remaining train events. Erasure is complete once
    a run reports no erased rows and no folders to purge.

    A store that contains a requested user is rewritten once, without a shuffle unless the user
    list is too large to broadcast; other stores are left unchanged. An interrupted erasure can
    therefore be safely rerun with the same users or a superset of them.
    """
    with scratch_scope():
        user_ids = materialize(
            users.select("user_id").dropna().distinct(), "listed-users"
        )
        user_events = lookup_join(
            stores.events.read(), user_ids, "user_id", "left_semi"
        )
        erased_events = user_events if stores.popularity_is_current() else None
        erased_counts = {
            name: erase_users_from_table(table, user_ids)
            for name, table in stores.by_user.items()
        }
        erased_counts[POPULARITY_TABLE] = _update_item_popularity(stores, erased_events)
    return [
        {
            "store_name": name,
            "rows_erased": erased_counts[name],
            "to_purge": versions.superseded_folders(table.spark, table.folder),
        }
        for name, table in (
            stores.by_user | {POPULARITY_TABLE: stores.popularity}
        ).items()
    ]


def erase_users_from_table(table: StoredTable, user_ids: DataFrame) -> int:
    """Delete the rows matching the distinct ``user_ids`` and return the number of rows deleted.

    The table keeps its delivery history, so replaying a delivery does not restore the rows.
    """
    df = table.read()
    match_count = lookup_join(df, user_ids, "user_id", "left_semi").count()
    if match_count:
        table.rewrite(lookup_join(df, user_ids, "user_id", "left_anti"))
    return match_count


def erase_users_with_audit(users: DataFrame, stores: UserStores) -> DataFrame:
    """Erase ``users`` and return ``count_before`` and ``count_after`` for each existing subject.

    ``count_after`` is read back from the stores and is 0 for a subject that was deleted.
    """
    before = stores.census().withColumnRenamed("held", "count_before")
    erase_users(users, stores)
    after = stores.census().withColumnRenamed("held", "count_after")
    return before.join(after, ["store_name", "subject"], "left").fillna(
        {"count_after": 0}
    )


def _compute_item_popularity(events: DataFrame) -> DataFrame:
    return Splits.of_log(events).item_popularity()


def _update_item_popularity(stores: UserStores, erased_events: DataFrame | None) -> int:
    """Sync the popularity counts with the stored events and return the number of items removed.

    Splits are computed per user, so an incremental update only needs to split ``erased_events``.
    Pass ``None`` if the counts were already stale, e.g. after an interrupted run. The counts are
    then recomputed from all events, which avoids subtracting any event twice.
    """
    if stores.popularity_is_current():
        return 0
    previous_counts = stores.popularity.read()
    if erased_events is None:
        counts = _compute_item_popularity(stores.events.read())
    else:
        deltas = _compute_item_popularity(erased_events).withColumn(
            "item_pop", -col("item_pop")
        )
        by_item = previous_counts.unionByName(deltas).groupBy("item_id")
        counts = by_item.agg(F.sum("item_pop").alias("item_pop")).filter("item_pop > 0")
    stores.set_popularity(counts)
    return previous_counts.join(
        stores.popularity.read(), "item_id", "left_anti"
    ).count()
