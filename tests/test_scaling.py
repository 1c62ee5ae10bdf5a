"""Test query plans and partition sizes under data skew."""

from bisect import bisect_left

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from shortlist import settings
from shortlist.operators import ordering
from shortlist.operators.least_squares import ChunkedHistories, key_by_user
from shortlist.operators.ordering import count_before
from shortlist.operators.skew import lookup_join, repeat_rows
from shortlist.operators.tiles import Shards, pack_payloads
from shortlist.operators.vectors import VectorTable
from shortlist.queries import features, history, inputs
from shortlist.sources.scratch import scratch_scope
from shortlist.sources.tables import load_table
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    session_settings,
    get_shuffle_columns,
)


def largest_task_share(df) -> float:
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_numpy()
    )
    return np.bincount(partition_ids).max() / len(partition_ids)


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("only_marked", [False, True])
def test_count_before_matches_brute_force(spark, keys, only_marked):
    rng = np.random.default_rng(1)
    names = ["hot"] * 6 + ["a", "é", "z"]
    values = [0.5] * 20 + rng.normal(size=40).tolist()
    rows = [
        (names[rng.integers(9)], values[rng.integers(60)], bool(rng.integers(2)))
        for _ in range(1500)
    ]
    df = spark.createDataFrame(rows, "key string, value double, marked boolean")
    result_df = count_before(
        df, keys, ["value"], "n", col("marked") if only_marked else None
    )

    counted_rows = [row for row in rows if row[2] or not only_marked]
    values_by_key = {
        name: sorted(row[1] for row in counted_rows if row[0] == name or not keys)
        for name in names
    }
    assert_same_rows(
        result_df, [(*row, bisect_left(values_by_key[row[0]], row[1])) for row in rows]
    )


@pytest.mark.parametrize("hot_value", ["id", "0"])
def test_count_before_splits_hot_key_even_with_duplicate_values(
    spark, many_tasks, hot_value
):
    df = spark.range(0, 60_000, 1, 16).selectExpr(
        "IF(id % 2 = 0, 7, id) AS key", f"IF(id % 2 = 0, {hot_value}, id) AS value"
    )
    assert largest_task_share(count_before(df, ["key"], ["value"], "n")) < 0.15


def test_count_before_caps_range_boundaries_regardless_of_partition_count(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_CUTS", 7)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "100000"}):
        assert 4 <= len(ordering._sample_range_boundaries(spark.range(50_000))) <= 7


def test_lookup_join_splits_hot_key_against_unmaterialized_aggregate(spark, many_tasks):
    df = spark.range(0, 200_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 7, id) AS key", "xxhash64(id) x"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, skew_join_conf):
        counts_df = df.groupBy("key").count()
        assert largest_task_share(df.join(counts_df, "key", "left")) > 0.33
        assert largest_task_share(lookup_join(df, counts_df, "key")) < 0.1


def test_lookup_join_does_not_match_null_keys(spark):
    df = spark.createDataFrame([(0,), (None,)], "key long")
    lookup_df = spark.createDataFrame([(None, "x")], "key long, value string")
    assert_same_rows(lookup_join(df, lookup_df, "key"), [(0, None), (None, None)])


def test_repeat_rows_distributes_large_counts_across_partitions(spark, many_tasks):
    df = spark.createDataFrame([(1, 30_000), (2, 2), (3, 0)], "key long, copies long")
    with session_settings(spark, {settings.BLOCK_ROWS_KEY: "128"}):
        expanded_df = repeat_rows(df, "copies")
    assert_same_rows(expanded_df, [(1, i) for i in range(30_000)] + [(2, 0), (2, 1)])
    assert largest_task_share(expanded_df) < 0.1


def test_vectors_are_broadcast_only_within_size_limit(spark, odd_dir, request):
    factors_df = load_table(spark, odd_dir, "item_factors")
    assert VectorTable.load(factors_df, "item_id").fits
    request.getfixturevalue("tight_limits")
    assert not VectorTable.load(factors_df, "item_id").fits


def test_als_iteration_shuffles_vectors_and_moments_but_not_history(
    spark, odd_dir, tight_limits
):
    interactions_df = key_by_user(inputs.splits(spark, odd_dir).materialized().cells)
    items = VectorTable.load(load_table(spark, odd_dir, "item_factors"), "item_id")
    with scratch_scope():
        solved_df = ChunkedHistories(
            interactions_df, items.width, items.count, reuse=True
        ).solve(items, 0.05)
        shuffle_columns = get_shuffle_columns(solved_df)
    assert sorted(shuffle_columns) == [
        ["id", "events", "moments"],
        *[["id", "factors"]] * 2,
        *[["id", "factors", "to__block"]] * 2,
    ]


def test_queries_are_joined_to_shards_in_packed_blocks(spark, odd_dir, tight_limits):
    items_df = load_table(spark, odd_dir, "item_factors").selectExpr(
        "item_id AS id", "factors"
    )
    shards = Shards(
        items_df.withColumn("shard", expr("pmod(id, 3)")), odd_tables.N_FACTORS
    )
    with session_settings(spark, {settings.BROADCAST_BYTES_KEY: "1000000"}):
        tiling = shards.tiling(
            items_df, items_df.selectExpr("id", "id AS partner_id"), 10
        )
    tiles_df = tiling.queries.selectExpr(
        "block", "explode(array(0L, 1L, 2L)) AS shard"
    ).distinct()
    assert (
        pack_payloads(tiling.queries, "block").count()
        == spark.sparkContext.defaultParallelism
    )
    result_df = tiling.run(
        lambda block, shard: block.select(["id"]), tiling.queries, tiles_df
    )
    assert not any("factors" in columns for columns in get_shuffle_columns(result_df))
    assert result_df.count() == tiles_df.count()


def test_holdout_limit_is_applied_before_shuffle_and_scan_is_pruned(spark, odd_dir):
    plan = get_executed_plan(history.item_popularity(spark, odd_dir))
    assert "row_number(), 2, Partial" in plan
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rated_at:bigint>" in plan
    assert (
        "PushedFilters: [IsNotNull(user_id), IsNotNull(item_id), IsNotNull(rated_at)]"
        in plan
    )
    assert "Join" not in plan
