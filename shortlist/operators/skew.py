"""Joins and row expansion that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from shortlist import settings

COPIES_PER_RELAY_TASK = 8


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` with few rows per key.

    Spark broadcasts the lookup table if it is small, and otherwise splits skewed partitions of
    ``df``. It can only split them if both sides come directly from a shuffle, which is not true of
    a table that was just aggregated by the join key. Joining on a computed copy of the key forces
    that shuffle.
    """
    keys = [on] if isinstance(on, str) else on
    # A nullable key copy would get its own filter pushed down into the lookup table's scan, and
    # Spark would then no longer reuse that scan's shuffle for other readers.
    key_copies = {f"_{key}": expr(f"coalesce({key}, 0) | 0") for key in keys}
    keyed_df = lookup_df.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    ).withColumns(key_copies)
    join_condition = expr(" AND ".join(f"{key} = _{key}" for key in keys))
    return df.join(keyed_df.drop(*keys), join_condition, how).drop(*key_copies)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], salt: Column
) -> DataFrame:
    """Inner join ``df`` to a ``lookup_df`` with large rows, salting the key to spread skew.

    Spark splits a skewed partition based on a join's input size, not its output size. Here the
    integer ``salt`` assigns the rows of ``df`` to buckets, and each bucket gets its own copy of
    only the lookup rows it needs. ``df`` is scanned twice.
    """
    salted_df = df.withColumn(
        "_lane", pmod(salt, lit(settings.task_count(df.sparkSession)))
    )
    replicated_df = salted_df.select(*on, "_lane").distinct().join(lookup_df, list(on))
    return salted_df.join(disable_broadcast(replicated_df), [*on, "_lane"]).drop(
        "_lane"
    )


def fan_out_join(
    df: DataFrame, routes: DataFrame, key: str, num_tasks: int
) -> DataFrame:
    """Join the large rows of ``df`` to materialized ``routes``, producing one copy per route.

    Each route specifies a ``task`` below ``num_tasks``. In a plain join, the single task holding a
    key would write all its copies. Here a row is replicated through a tree of relay tasks, each of
    which makes a few copies and divides the routes among them, until no copy has more than an even
    share of the routes.
    """
    route = struct(*routes.drop(key).columns)
    routes_col = col("_routes")
    sorted_routes = sort_array(collect_list(struct("task", route.alias("route"))))[
        "route"
    ]
    route_lists = routes.groupBy(key).agg(sorted_routes.alias("_routes"))
    total_routes, max_routes = route_lists.agg(
        F.sum(size(routes_col)), F.max(size(routes_col))
    ).first()
    replicated_df = df.join(route_lists.hint("shuffle_hash"), key)
    routes_per_task = max((total_routes or 0) // num_tasks, 1)
    while (max_routes or 0) > routes_per_task:
        max_routes = max(routes_per_task, -(-max_routes // COPIES_PER_RELAY_TASK))
        num_relays = min(num_tasks, -(-total_routes // max_routes))
        starts = sequence(lit(1), size(routes_col), lit(max_routes))
        chunks = transform(starts, lambda start: F.slice(routes_col, start, max_routes))
        target_task = get(routes_col, pmod(key, size(routes_col)).cast("int"))["task"]
        relay_id = floor(target_task.cast("long") * num_relays / num_tasks).cast("int")
        replicated_df = replicated_df.withColumn(
            "_routes", explode(chunks)
        ).repartitionById(num_relays, relay_id)
    return replicated_df.select(*df.columns, inline(routes_col))


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for rows with long arrays, which Spark sizes as single values."""
    return df.hint("merge")


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition across all cores before work that is CPU-heavy relative to its input size."""
    return df.repartition(settings.task_count(df.sparkSession), *keys)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan only if it has fewer partitions than the default parallelism."""
    spark = df.sparkSession
    if df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing that column with a zero-based ``copy_no``.

    A row with a very large count is expanded across multiple tasks.
    """
    chunk_size = settings.block_rows(df.sparkSession)
    count = col(count_col)
    chunk_start = col("_first")
    zero = lit(0).cast("long")
    single_chunk_df = df.filter(count.between(1, chunk_size)).withColumn("_first", zero)
    multi_chunk_df = df.filter(count > chunk_size).withColumn(
        "_first", explode(sequence(zero, count - 1, lit(chunk_size).cast("long")))
    )
    return (
        single_chunk_df.unionByName(
            repartition_by_keys(multi_chunk_df, *multi_chunk_df.columns)
        )
        .withColumn(
            "copy_no",
            explode(sequence(chunk_start, least(chunk_start + chunk_size, count) - 1)),
        )
        .drop(count_col, "_first")
    )
