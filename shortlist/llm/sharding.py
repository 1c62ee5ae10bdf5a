"""Balance shards by bytes, tokens and rows simultaneously using vector bin packing.

Groups of identical texts are assigned largest first, each to the shard that maximizes the dot
product of the group's demand and the shard's remaining capacity (Panigrahy et al., 2011). This
heuristic is sequential, so the heavy groups, of which there can only be a few per shard, are
assigned first. The remaining capacity is then divided among hash partitions ("lanes") that pack
the light groups in parallel.

A group that exceeds an even share in some dimension fills its shard in that dimension, and the
remainder is balanced across the other shards.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from shortlist import settings, workers
from shortlist.llm.documents import deduplicate_by_id, materialize
from shortlist.sources import versions

ROW_OVERHEAD_BYTES = 16
MEASURES = ("size", "tokens", "rows")
HEAVY_GROUP_FRACTION = 1 / 64
PIECES_PER_SHARD = 8
GROUPS_PER_SHARD_AND_LANE = 100
PLACEMENT_SCHEMA = "item long, shard int"


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    tokens: Column | None = None,
    weights: tuple[float, float, float] = (100.0, 10.0, 1.0),
    carry: Mapping[str, Column] | None = None,
    cut_oversized: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``tokens``, ``shard``, ``slot`` and ``carry`` columns per document.

    ``size`` is the text's length in UTF-8 bytes plus 16. ``tokens`` is the row's token count and
    defaults to its word count. ``weights`` set the relative importance of balancing bytes, tokens
    and rows. ``slot`` is the document's zero-based position within its shard, in pseudorandom
    order. Identical texts go to the same shard regardless of group size, unless ``cut_oversized``
    is set, in which case groups larger than a shard are split.

    Null text is treated as empty, a null token count as 0, and a single text larger than a shard
    is never split. Groups with equal demand are processed in hash order, and ties between shards
    go to the lowest index. Null and duplicate ids are handled by ``deduplicate_by_id``, other
    columns are ignored, and empty input returns no rows. Texts are read once and not shuffled.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    text, carry = coalesce("text", lit("")), carry or {}
    tokens = regexp_count(text, lit(r"\S+")) if tokens is None else tokens
    doc_stats = deduplicate_by_id(documents).select(
        "doc_id",
        (octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        coalesce(tokens, lit(0)).cast("long").alias("tokens"),
        lit(1).alias("rows"),
        xxhash64(text).alias("item"),
        *(column.alias(f"carried_{name}") for name, column in carry.items()),
    )
    rows = materialize(doc_stats, "measured")
    if cut_oversized:
        rows = _split_oversized_groups(rows, num_shards)
    assignments = materialize(
        _place_rows(rows, num_shards, np.array(weights)), "placed"
    )
    passthrough_cols = (col(f"carried_{name}").alias(name) for name in carry)
    return _assign_slots(assignments).select(
        "doc_id", "size", "tokens", "shard", "slot", *passthrough_cols
    )


def write_shards(documents: DataFrame, assignments: DataFrame, output_dir: str) -> None:
    """Publish Parquet partitioned as ``shard=N``, with a ``document`` struct and ``slot`` per row.

    Slot ranges are written in parallel; reading a shard's files in name order yields slot order.
    All document columns are preserved regardless of name, including null or long texts. Ids are
    deduplicated with ``deduplicate_by_id``, and documents without an assignment are dropped. Empty
    input produces an empty table.
    """
    rows = deduplicate_by_id(documents).select("doc_id", struct("*").alias("document"))
    rows = rows.join(assignments.select("doc_id", "shard", "slot"), "doc_id").drop(
        "doc_id"
    )
    sorted_rows = rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    with versions.publish(documents.sparkSession, output_dir) as path:
        versions.write_parquet(sorted_rows, path, partition_by=["shard"])


def bin_pack(
    demands: np.ndarray, capacity: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Assign each row of ``demands`` to a bin, subtracting its demand from ``capacity`` in place.

    Only the highest-weighted dimension can go negative. The others are clamped at zero, so a shard
    whose row capacity is used up by a group of duplicates still receives its share of bytes.
    """
    assignments = np.empty(len(demands), np.int32)
    min_capacity = np.where(weights == weights.max(), -np.inf, 0.0)
    for item in np.argsort(-(demands @ weights), kind="stable").tolist():
        assignments[item] = best_bin = (capacity @ (demands[item] * weights)).argmax()
        capacity[best_bin] = np.maximum(
            capacity[best_bin] - demands[item], min_capacity
        )
    return assignments


def compute_shard_capacity(
    total: int, largest_demands: list[int], num_shards: int
) -> float:
    """Return the per-shard capacity after giving each group that exceeds it a dedicated shard."""
    for demand in sorted(largest_demands, reverse=True):
        if demand * num_shards <= total:
            break
        total, num_shards = total - demand, num_shards - 1
    return max(total, 1) / num_shards


def _sum_by_group(rows: DataFrame) -> DataFrame:
    return rows.groupBy("item").agg(*(F.sum(name).alias(name) for name in MEASURES))


def _compute_demands(rows: DataFrame, num_shards: int) -> DataFrame:
    """Return each item's demand per dimension as a fraction of shard capacity, capped at 1."""
    groups = materialize(_sum_by_group(rows), "groups")
    fractions = {}
    for name, total in _compute_totals(groups).items():
        largest = (
            groups.select(name)
            .orderBy(desc(name))
            .limit(num_shards)
            .toArrow()[0]
            .to_pylist()
        )
        fractions[name] = least(
            col(name) / compute_shard_capacity(total, largest, num_shards), lit(1.0)
        )
    return groups.withColumns(fractions)


def _compute_totals(rows: DataFrame) -> dict[str, int]:
    sums = rows.agg(*map(F.sum, MEASURES)).first()
    return {name: total or 0 for name, total in zip(MEASURES, sums)}


def _split_oversized_groups(rows: DataFrame, num_shards: int) -> DataFrame:
    fractions = (
        col(name) * num_shards / max(total, 1)
        for name, total in _compute_totals(rows).items()
    )
    max_fraction = greatest(*fractions)
    num_splits = ceil(max_fraction * PIECES_PER_SHARD).alias("pieces")
    # Safe to broadcast: in each dimension, fewer than num_shards groups can exceed a shard.
    oversized = broadcast(
        _sum_by_group(rows).filter(max_fraction > 1).select("item", num_splits)
    )
    salt = pmod(xxhash64("doc_id"), coalesce("pieces", lit(1)))
    return rows.join(oversized, "item", "left").withColumn(
        "item", xxhash64("item", salt)
    )


def _place_rows(rows: DataFrame, num_shards: int, weights: np.ndarray) -> DataFrame:
    """Add the ``shard`` column. Rows in heavy groups use a broadcast join to avoid a shuffle."""
    spark = rows.sparkSession
    demands = _compute_demands(rows, num_shards)
    # Safe to collect: each dimension has at most 64 heavy items per shard, regardless of table size.
    is_heavy = greatest(*MEASURES) >= HEAVY_GROUP_FRACTION
    capacity = np.ones((num_shards, len(MEASURES)))
    heavy_assignments = _pack_table(
        demands.filter(is_heavy).toArrow(), capacity, weights
    )
    heavy_assignments = broadcast(
        spark.createDataFrame(heavy_assignments, PLACEMENT_SCHEMA)
    )

    light_demands = demands.filter(~is_heavy)
    num_lanes = max(
        1, math.ceil(light_demands.count() / (GROUPS_PER_SHARD_AND_LANE * num_shards))
    )
    workers.ship_package(spark)
    light_assignments = light_demands.groupBy(
        pmod("item", lit(num_lanes))
    ).applyInArrow(lambda items: _pack_lane(items, capacity, weights), PLACEMENT_SCHEMA)
    light_rows = rows.join(heavy_assignments, "item", "left_anti").join(
        light_assignments, "item"
    )
    return rows.join(heavy_assignments, "item").union(light_rows)


def _pack_lane(items: pa.Table, capacity: np.ndarray, weights: np.ndarray) -> pa.Table:
    """Pack one lane into a share of each shard's capacity proportional to the lane's demand."""
    lane_demand = np.array([items[name].to_numpy().sum() for name in MEASURES])
    return _pack_table(
        items, capacity * lane_demand / np.maximum(capacity.sum(axis=0), 1e-9), weights
    )


def _pack_table(items: pa.Table, capacity: np.ndarray, weights: np.ndarray) -> pa.Table:
    items = items.sort_by("item")
    demands = np.column_stack([items[name].to_numpy() for name in MEASURES])
    return pa.table(
        {"item": items["item"], "shard": bin_pack(demands, capacity, weights)}
    )


def _assign_slots(assignments: DataFrame) -> DataFrame:
    """Number each shard's rows in parallel hash buckets, offset by the rows in earlier buckets."""
    sort_key = xxhash64("doc_id", lit("slot"))
    rows = assignments.withColumn(
        "run", pmod(sort_key, lit(settings.task_count(assignments.sparkSession)))
    )
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("run"))
    offsets = (
        rows.groupBy("shard", "run")
        .count()
        .withColumn("offset", running_total - col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "run").orderBy(sort_key, "doc_id")
    )
    return rows.join(offsets, ["shard", "run"]).withColumn(
        "slot", col("offset") + row_number - 1
    )
