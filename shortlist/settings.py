"""Size thresholds used to select execution strategies. They never affect results."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.shortlist.broadcastBytes"
BLOCK_ROWS_KEY = "spark.shortlist.blockRows"
FINISH_ROWS_KEY = "spark.shortlist.finishRows"
MIN_BLOCK_FRACTION = 1 / 16
BLOCKS_PER_SORT_TASK = 16


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of the vectors a Python worker holds at once."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(128 * 2**20)))


def block_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key a task holds at once. Larger groups are split."""
    return int(spark.conf.get(BLOCK_ROWS_KEY, str(2**16)))


def finish_rows(spark: SparkSession) -> int:
    """Return the row limit (about 22 bytes per row) for growing a tree's last nodes in memory."""
    return int(spark.conf.get(FINISH_ROWS_KEY, str(4 * block_rows(spark))))


def task_count(spark: SparkSession) -> int:
    """Return the parallelism for CPU-bound stages, which must not be coalesced by input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def sort_task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the parallelism for a stage that sorts or groups all its rows, scaled by row count."""
    return max(
        task_count(spark),
        math.ceil(num_rows / (BLOCKS_PER_SORT_TASK * block_rows(spark))),
    )


def block_count(spark: SparkSession, num_rows: int) -> int:
    """Return the number of blocks of up to about ``block_rows`` rows, rounded up to full task waves.

    Small inputs use fewer cores, because task launch overhead dominates for tiny blocks.
    """
    num_cores = spark.sparkContext.defaultParallelism
    min_blocks = num_rows / block_rows(spark)
    wave_aligned_blocks = num_cores * math.ceil(min_blocks / num_cores)
    return max(2, min(wave_aligned_blocks, math.ceil(min_blocks / MIN_BLOCK_FRACTION)))
