"""Skew-tolerant ranking and row numbering within groups."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from shortlist import settings
from shortlist.functions.columns import array_literal
from shortlist.operators.skew import repeat_rows

SAMPLES_PER_BOUNDARY = 32
MAX_CUTS = 2047


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_no``.

    Spark also applies a literal limit of up to 1,000 before the shuffle, so a hot key shuffles
    only ``k`` rows per input task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def count_before(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    weight_expr: Column | None = None,
) -> DataFrame:
    """Add ``output_col``, the count of rows with the same ``keys`` that sort strictly earlier.

    ``weight_expr`` is an optional boolean or integer weight for each row. A plain window would
    sort a hot key, or the whole table if there are no keys, in a single task. Instead, sampled
    boundaries split the sort order into range buckets of similar size. Each bucket is counted
    independently, then offset by its group's rows in earlier buckets. The sample is bounded in
    size and only affects load balancing. ``rows`` is shuffled once but scanned four times, so it
    should be materialized.
    """
    weight = (
        lit(1) if weight_expr is None else coalesce(weight_expr.cast("long"), lit(0))
    )
    bucketed, offset, num_tasks = _bucket_by_range(rows, keys, order_by, weight)
    partition_cols = [*keys, "_piece", "_salt"]
    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    if weight_expr is None:
        local_count = F.rank().over(window) - 1
    else:
        ties = window.rangeBetween(Window.currentRow, Window.currentRow)
        local_count = F.sum(weight).over(window) - F.sum(weight).over(ties)
    result = _repartition_for_window(bucketed, num_tasks, partition_cols).withColumn(
        output_col, local_count + offset
    )
    return result.drop("_passed", "_piece", "_salt")


def number_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Return ``keys``, ``order_by`` and a 1-based row number within each group in ``output_col``.

    Duplicates get distinct numbers. Uses the same range buckets as ``count_before``. Any number of
    rows can equal a boundary, so those are counted and re-expanded instead of being sorted.
    """
    rows = rows.select(*keys, *order_by)
    partition_cols = [*keys, "_piece"]
    bucketed, offset, num_tasks = _bucket_by_range(rows, keys, order_by, lit(1))
    local_row_number = row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_by)
    )
    interior_rows = _repartition_for_window(
        bucketed.filter("_salt = 0"), num_tasks, partition_cols
    )
    boundary_counts = (
        bucketed.filter("_salt > 0")
        .groupBy(*rows.columns, offset.alias("_carried"))
        .count()
    )
    return interior_rows.select(
        *rows.columns, (offset + local_row_number).alias(output_col)
    ).union(
        repeat_rows(boundary_counts, "count").select(
            *rows.columns, expr("_carried + copy_no + 1")
        )
    )


def _bucket_by_range(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> tuple[DataFrame, Column, int]:
    """Assign rows to range buckets and return ``(bucketed, offset, num_tasks)``.

    ``bucketed`` adds the bucket id ``_piece`` and ``_salt``, which is 0 unless the row equals a
    boundary. ``offset`` is the total weight of the row's group in earlier buckets, and
    ``num_tasks`` is the number of tasks to sort with.
    """
    sort_keys = rows.select(*keys, *order_by)
    row_count = rows.count()
    num_tasks = settings.sort_task_count(rows.sparkSession, row_count)
    boundaries = _sample_range_boundaries(sort_keys, row_count)
    boundary_array = array_literal(boundaries, ArrayType(sort_keys.schema))
    bucketed = _assign_range_buckets(
        rows, struct(*keys, *order_by), boundary_array, len(boundaries)
    )
    num_passed = col("_passed")
    on_boundary = col("_piece") % 2 == 1

    def shares_keys_with(boundary: Column) -> Column:
        if not keys:
            return lit(True)
        return struct(*keys) == struct(*(boundary[key].alias(key) for key in keys))

    in_trailing_group = on_boundary | shares_keys_with(get(boundary_array, num_passed))
    trailing_weights = bucketed.groupBy("_piece").agg(
        F.sum(when(in_trailing_group, weight).otherwise(0))
    )
    offsets = _bucket_offsets(boundaries, keys, dict(trailing_weights.collect()))
    offset = when(
        shares_keys_with(get(boundary_array, num_passed - 1)),
        get(array_literal(offsets, "array<long>"), col("_piece")),
    ).otherwise(0)

    # Rows equal to a boundary all tie, so they can be salted across tasks to avoid skew.
    # Filter on `_salt`: a predicate on `_piece` is pushed down with the whole binary search inlined.
    salt = when(on_boundary, spark_partition_id() + 1).otherwise(0)
    return bucketed.withColumn("_salt", salt), offset, num_tasks


def _repartition_for_window(
    rows: DataFrame, num_tasks: int, group: Sequence[str]
) -> DataFrame:
    """Add partitions if needed: Spark coalesces small ones but never adds any for a window."""
    if num_tasks <= settings.task_count(rows.sparkSession):
        return rows
    return rows.repartition(num_tasks, *group)


def _sample_range_boundaries(places: DataFrame, count: int | None = None) -> list[dict]:
    """Sample about two sorted, distinct boundaries per task, up to ``MAX_CUTS`` in total.

    ``places`` holds the sort keys, and ``count`` is its row count if already known.
    """
    count = places.count() if count is None else count
    sample_size = (
        min(2 * settings.sort_task_count(places.sparkSession, count), MAX_CUTS)
        * SAMPLES_PER_BOUNDARY
    )
    sample = places.sample(fraction=min(1.0, sample_size / max(count, 1)), seed=0)
    sorted_sample = sort_array(collect_list(struct("*")))
    boundaries = F.filter(
        sorted_sample, lambda _, i: i % SAMPLES_PER_BOUNDARY == SAMPLES_PER_BOUNDARY - 1
    )
    return json.loads(sample.agg(to_json(array_distinct(boundaries))).first()[0])[
        :MAX_CUTS
    ]


def _assign_range_buckets(
    rows: DataFrame, sort_key: Column, boundary_array: Column, num_boundaries: int
) -> DataFrame:
    """Assign buckets by binary search. Odd buckets equal a boundary; even ones lie in between."""
    num_passed = col("_passed")
    rows = rows.withColumn("_passed", lit(0))
    for bit in reversed(range(num_boundaries.bit_length())):
        probe = num_passed + (1 << bit)
        reaches_boundary = get(boundary_array, probe - 1) <= sort_key
        rows = rows.withColumn(
            "_passed", when(reaches_boundary, probe).otherwise(num_passed)
        )
    on_boundary = when(get(boundary_array, num_passed - 1) == sort_key, 1).otherwise(0)
    return rows.withColumn("_piece", 2 * num_passed - on_boundary)


def _bucket_offsets(
    boundaries: list[dict], keys: Sequence[str], trailing_weights: dict[int, int]
) -> list[int]:
    """Return, for each bucket, the total weight of its first group in earlier buckets."""
    offsets = [0]
    running_total = 0
    current_group = None
    for i, boundary in enumerate(boundaries):
        boundary_group = [boundary.get(key) for key in keys]
        if boundary_group != current_group:
            running_total, current_group = 0, boundary_group
        for bucket in (2 * i, 2 * i + 1):
            running_total += trailing_weights.get(bucket, 0)
            offsets.append(running_total)
    return offsets
