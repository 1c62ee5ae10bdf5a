"""Exact item-item collaborative filtering, as an alternative to the factor model.

Two items with a and b users, c of them in common, have cosine similarity ``c / sqrt(a b)``.
Counting c is quadratic in each user's history length, so the most active users are excluded from
the co-occurrence count. Each is instead encoded as one bit of a per-item bitmask, which is used to
add their contribution to the pairs generated by other users. The top pairs that share only these
users come from a nearest-neighbour search over the few distinct (mask, user count) combinations.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    every,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from shortlist import settings, workers
from shortlist.kernels.arrays import positions_in_list, batch_slices
from shortlist.kernels.votes import NeighbourLists
from shortlist.operators.ordering import top_per_group
from shortlist.operators.retrieval import TIE_DECIMALS
from shortlist.operators.search import build_index
from shortlist.operators.skew import (
    lookup_join,
    disable_broadcast,
    salted_join,
    repartition_by_keys,
)
from shortlist.operators.vectors import VectorTable
from shortlist.sources.scratch import materialize

MASK_BITS = 63
PAIR_LANES = 12
BYTES_PER_NEIGHBOUR = 48
USERS_PER_BATCH = 512
CANDIDATES_SCHEMA = (
    "user_id long, rank_no int, item_id long, score double, supporters long"
)


def fit_neighbours(interactions: DataFrame, k: int = 50) -> DataFrame:
    """Return each item's ``k`` nearest neighbours as ``item_id, rank_no, neighbour_id, similarity``.

    ``interactions`` is a materialized table of distinct ``user_id, item_id``. Neighbours share at
    least one user. Similarities are compared to nine decimals, with ties broken by ascending id.
    """
    history_sizes = materialize(
        interactions.groupBy("user_id").agg(count("*").alias("size")), "history-sizes"
    )
    chunk_size = math.isqrt(settings.block_rows(interactions.sparkSession))
    top_users = _most_active_users(history_sizes.filter(col("size") > chunk_size))
    with_bits = interactions.join(broadcast(top_users), "user_id", "left")
    item_aggs = count("*").alias("users"), expr(
        "coalesce(bit_or(shiftleft(1L, bit)), 0) AS mask"
    )
    item_stats = materialize(with_bits.groupBy("item_id").agg(*item_aggs), "item-users")

    cooccurrences = _count_cooccurrences(
        lookup_join(with_bits.filter("bit IS NULL"), history_sizes, "user_id"),
        chunk_size,
    )
    pair_key = least("x", "y").alias("item_id"), greatest("x", "y").alias(
        "neighbour_id"
    )
    partial_counts = cooccurrences.union(
        _pairs_from_most_active_users(item_stats, top_users.count(), k)
    )
    pairs = partial_counts.groupBy(*pair_key).agg(F.sum("shared").alias("shared"))
    neighbour_stats = item_stats.toDF("neighbour_id", "other_users", "other_mask")
    enriched_pairs = lookup_join(
        lookup_join(pairs, item_stats, "item_id"), neighbour_stats, "neighbour_id"
    )
    similarities = enriched_pairs.selectExpr(
        "stack(2, item_id, neighbour_id, neighbour_id, item_id) AS (item_id, neighbour_id)",
        "(shared + bit_count(mask & other_mask)) / sqrt(double(users) * other_users) AS similarity",
    )
    top_k = top_per_group(
        similarities,
        ["item_id"],
        [_rounded_score_desc("similarity"), "neighbour_id"],
        k,
    )
    return top_k.select("item_id", "rank_no", "neighbour_id", "similarity")


def neighbour_candidates(
    neighbours: DataFrame, interactions: DataFrame, depth: int = 100
) -> DataFrame:
    """Return each user's top unseen neighbours as ``user_id, rank_no, item_id, score, supporters``.

    ``supporters`` counts the user's items that have the candidate as a neighbour, and ``score`` is
    the sum of their similarities. The model is broadcast if its estimated size is within the
    broadcast limit, which avoids generating a row per (history item, neighbour) pair.
    """
    spark = interactions.sparkSession
    edges = neighbours.select("item_id", "neighbour_id", "similarity")
    if edges.count() * BYTES_PER_NEIGHBOUR > settings.broadcast_bytes(spark):
        return _candidates_by_join(edges, interactions, depth)
    model = NeighbourLists.of_links(
        *(column.to_numpy() for column in edges.toArrow().columns)
    )
    # Only items in the model affect scores, and filtering to them bounds each history's length.
    model_items = edges.selectExpr(
        "explode(array(item_id, neighbour_id)) AS item_id"
    ).distinct()
    histories = (
        interactions.join(broadcast(model_items), "item_id", "left_semi")
        .selectExpr("bigint(user_id) AS user_id", "item_id")
        .repartition(settings.sort_task_count(spark, interactions.count()), "user_id")
        .groupBy("user_id")
        .agg(collect_list("item_id").alias("item_ids"))
    )
    score_partition = partial(
        _score_candidate_batches, workers.share(spark, model), depth
    )
    return workers.map_partitions(histories, score_partition, CANDIDATES_SCHEMA)


def _score_candidate_batches(
    model: Broadcast, depth: int, batches: workers.Batches
) -> workers.Batches:
    for users in (
        batch[row_slice]
        for batch in batches
        for row_slice in batch_slices(len(batch), USERS_PER_BATCH)
    ):
        histories = (history.values.to_numpy() for history in users["item_ids"])
        candidate_lists = [
            model.value.best(history, depth, TIE_DECIMALS) for history in histories
        ]
        lengths = np.array([len(item_ids) for item_ids, _, _ in candidate_lists])
        columns = zip(
            ("item_id", "score", "supporters"),
            map(np.concatenate, zip(*candidate_lists)),
        )
        yield pa.record_batch(
            {
                "user_id": np.repeat(users["user_id"].to_numpy(), lengths),
                "rank_no": positions_in_list(lengths).astype(np.int32) + 1,
                **dict(columns),
            }
        )


def _candidates_by_join(
    neighbours: DataFrame, interactions: DataFrame, depth: int
) -> DataFrame:
    """Score candidates with a salted join when the model is too large to broadcast.

    Seen items are unioned in with a null similarity so that the aggregation can flag them.
    Grouping by user and item spreads a long history across many tasks.
    """
    entry = struct(col("neighbour_id").alias("item_id"), "similarity")
    neighbour_lists = neighbours.groupBy("item_id").agg(
        collect_list(entry).alias("entries")
    )
    joined = salted_join(
        interactions,
        disable_broadcast(neighbour_lists),
        ["item_id"],
        xxhash64("user_id"),
    )
    contributions = joined.select("user_id", inline("entries")).unionByName(
        interactions.select("user_id", "item_id"), allowMissingColumns=True
    )
    scores = contributions.groupBy("user_id", "item_id").agg(
        F.sum("similarity").alias("score"),
        count("*").alias("supporters"),
        every(isnotnull("similarity")).alias("unseen"),
    )
    top_k = top_per_group(
        scores.filter("unseen"),
        ["user_id"],
        [_rounded_score_desc("score"), "item_id"],
        depth,
    )
    return top_k.select("user_id", "rank_no", "item_id", "score", "supporters")


def _rounded_score_desc(score_col: str) -> Column:
    return floor(col(score_col) * 10**TIE_DECIMALS + 0.5).desc()


def _most_active_users(history_sizes: DataFrame) -> DataFrame:
    """Return ``user_id, bit`` for up to ``MASK_BITS`` users with the longest histories."""
    order_by = desc("size"), "user_id"
    bit = row_number().over(Window.partitionBy(lit(0)).orderBy(*order_by)) - 1
    top_users = history_sizes.orderBy(*order_by).limit(MASK_BITS)
    return materialize(top_users.select("user_id", bit.alias("bit")), "busiest-users")


def _count_cooccurrences(interactions: DataFrame, chunk_size: int) -> DataFrame:
    """Count ``shared`` users per item pair ``x, y``. A count may be split across both orderings.

    Histories are split into chunks, so each pair of a user's chunks is a bounded unit of work.
    These are hash-partitioned into buckets (``lane``) by ``x`` before item pairs are generated.
    Each task therefore sees the same pairs repeatedly and can partially aggregate them in memory
    instead of spilling and shuffling them individually.
    """
    num_chunks = ceil(col("size") / chunk_size)
    chunk_id = pmod(xxhash64("item_id"), num_chunks).alias("own")
    chunks = interactions.groupBy("user_id", chunk_id).agg(
        collect_list("item_id").alias("items")
    )
    left_chunks = chunks.withColumn("other", explode(sequence(lit(0), "own")))
    right_chunks = disable_broadcast(chunks.toDF("user_id", "other", "partners"))
    bucket_expr = f"pmod(hash(x), {PAIR_LANES})"
    tasks_per_bucket = -(
        -interactions.sparkSession.sparkContext.defaultParallelism // PAIR_LANES
    )
    partition_expr = f"lane * {tasks_per_bucket} + pmod(hash(user_id, own, other), {tasks_per_bucket}) AS task"
    return (
        repartition_by_keys(
            left_chunks.join(right_chunks, ["user_id", "other"]),
            "user_id",
            "own",
            "other",
        )
        .withColumn(
            "lane",
            expr(f"explode(array_distinct(transform(items, x -> {bucket_expr})))"),
        )
        .withColumn("items", expr(f"filter(items, x -> {bucket_expr} = lane)"))
        .selectExpr(partition_expr, "other < own AS apart", "items", "partners")
        .repartitionById(PAIR_LANES * tasks_per_bucket, "task")
        .withColumn("x", explode("items"))
        .withColumn("y", explode("partners"))
        .filter("apart OR x < y")
        .groupBy("x", "y")
        .agg(count("*").alias("shared"))
    )


def _pairs_from_most_active_users(
    item_stats: DataFrame, num_bits: int, k: int
) -> DataFrame:
    """Return pairs that could be neighbours through the most active users alone, with ``shared`` = 0.

    Items with the same mask and user count are interchangeable, so only the first ``k + 1`` of
    each group are indexed.
    """
    factors_expr = f"transform(sequence(0, {num_bits}), bit -> bit_get(mask, bit) / sqrt(users)) AS factors"
    mask_vectors = item_stats.filter("mask <> 0").selectExpr(
        "item_id AS id", "mask", "users", factors_expr
    )
    representatives = materialize(
        top_per_group(mask_vectors, ["mask", "users"], ["id"], k + 1), "stand-ins"
    )
    self_pairs = representatives.selectExpr("id", "id AS partner_id")
    index = build_index(VectorTable.load(representatives, width_if_empty=num_bits + 1))
    hits = index.nearest(
        mask_vectors.select("id", "factors"), self_pairs, k, TIE_DECIMALS
    )
    pairs = hits.selectExpr(
        "id AS x", "inline(arrays_zip(target_ids, scores)) AS (y, score)"
    )
    return pairs.filter("score > 0").selectExpr("x", "y", "0 AS shared")
