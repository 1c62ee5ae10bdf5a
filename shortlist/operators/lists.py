"""Operations on ranked lists stored as arrays: ``list_id, user_id, item_ids``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from shortlist.operators.features import Examples
from shortlist.operators.ordering import top_per_group
from shortlist.operators.skew import lookup_join, disable_broadcast
from shortlist.operators.splits import HOLDOUT_SPLITS, Splits


def list_entries(lists: DataFrame) -> DataFrame:
    """Explode ``item_ids`` into one row per non-null entry; nulls leave gaps in ``entry_no``."""
    entries = lists.select("*", posexplode("item_ids").alias("entry_no", "item_id"))
    numbered = entries.withColumn("entry_no", col("entry_no") + 1).drop("item_ids")
    return numbered.filter(col("item_id").isNotNull())


def explode_ranked(lists: DataFrame, *keys: str, **arrays: str) -> DataFrame:
    """Explode parallel arrays into ``keys``, a 1-based ``rank_no`` and one column per keyword."""
    (first_name, first_array), *other_arrays = arrays.items()
    exploded = lists.select("*", posexplode(first_array).alias("_at", first_name))
    position = col("_at")
    values = (get(array, position).alias(name) for name, array in other_arrays)
    return exploded.select(*keys, (position + 1).alias("rank_no"), first_name, *values)


def collect_in_order(order_col: str, value_col: str) -> Column:
    """Collect ``value_col`` into an array sorted by ``order_col``; group size must be bounded."""
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]


def exclude_seen_items(entries: DataFrame, splits: Splits) -> DataFrame:
    """Drop rows whose user-item pair appears in the training set."""
    return entries.join(splits.cells, ["user_id", "item_id"], "left_anti")


def clean_lists(lists: DataFrame, splits: Splits, k: int) -> DataFrame:
    """Keep each list's first ``k`` items that are in the training set and unseen by its user.

    Users absent from the training set get an empty list and ``known`` set to false.
    """
    known_users = splits.user_activity().select("user_id", lit(True).alias("known"))
    flagged_lists = lookup_join(
        lists.select("list_id", "user_id"), known_users, "user_id"
    ).fillna(False, ["known"])
    entries = list_entries(lists.filter("user_id IS NOT NULL"))
    known_item_entries = lookup_join(
        entries, splits.item_popularity(), "item_id", "left_semi"
    )
    top_k_lists = (
        exclude_seen_items(known_item_entries, splits)
        .groupBy("list_id")
        .agg(F.slice(collect_in_order("entry_no", "item_id"), 1, k).alias("item_ids"))
    )
    item_ids = coalesce(when(col("known"), col("item_ids")), F.array())
    return flagged_lists.join(
        disable_broadcast(top_k_lists), "list_id", "left"
    ).withColumn("item_ids", item_ids)


def label_entries(lists: DataFrame, splits: Splits) -> DataFrame:
    """Return the entries of known users' lists with ``val_label`` and ``test_label``."""
    holdout_items = splits.keep_known_users(splits.held_items())
    entries = list_entries(
        lookup_join(
            lists.select("list_id", "user_id", "item_ids"),
            holdout_items,
            "user_id",
            "inner",
        )
    )
    labels = (
        f"CAST(item_id <=> {name}_item AS long) AS {name}_label"
        for name in HOLDOUT_SPLITS
    )
    return entries.selectExpr("list_id", "entry_no", "user_id", "item_id", *labels)


def top_k_with_ground_truth(examples: Examples, score_col: str, k: int) -> DataFrame:
    """Return the top ``k`` ``item_ids`` by score and all ``truth_ids`` per split and user."""
    group_keys = ["split_name", "user_id"]
    scored = examples.rows.select(*group_keys, "item_id", score_col)
    top_k = top_per_group(scored, group_keys, [desc(score_col), "item_id"], k)
    lists = top_k.groupBy(*group_keys).agg(
        collect_in_order("rank_no", "item_id").alias("item_ids")
    )
    ground_truth = (
        examples.truth()
        .groupBy(*group_keys)
        .agg(sort_array(collect_list("item_id")).alias("truth_ids"))
    )
    joined = lists.join(disable_broadcast(ground_truth), group_keys, "left")
    return joined.withColumn("truth_ids", coalesce("truth_ids", F.array()))
