"""Shared helpers for normalizing and processing document tables with ``doc_id`` and ``text``."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    struct,
)

from shortlist import session, workers
from shortlist.sources import scratch

SLICE_BYTES = 2**20
CHECKPOINT_SETTINGS = {
    **session.TEXT_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text``, to avoid column name collisions."""
    return documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep one row per id, the one whose text sorts first.

    Uniqueness is checked first, to avoid shuffling the texts when there are no duplicates.
    """
    with_id = documents.filter(col("doc_id").isNotNull())
    if with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return with_id
    window = Window.partitionBy("row.doc_id").orderBy(asc_nulls_last("row.text"))
    packed = with_id.select(struct("*").alias("row"))
    return (
        packed.withColumn("at", row_number().over(window))
        .filter("at = 1")
        .select("row.*")
    )


def exclude_documents(
    documents: DataFrame, find_excluded: Callable[[], DataFrame]
) -> DataFrame:
    """Anti-join documents against the ids from ``find_excluded``, keeping all columns in order.

    The ids are materialized first so that Spark knows their size and, if they are small enough,
    broadcasts them instead of shuffling the texts.
    """
    excluded_ids = materialize_result(
        lambda: find_excluded().select("doc_id"), "unwanted"
    )
    return documents.join(
        excluded_ids, documents["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def materialize(
    df: DataFrame, label: str, options: Mapping[str, int] | None = None
) -> DataFrame:
    """Write ``df`` to shared scratch storage and clean up its shuffle files immediately."""
    with session.defaults(df.sparkSession, CHECKPOINT_SETTINGS):
        return scratch.materialize(df, label, options=options)


def materialize_result(build_df: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    with ExitStack() as cleanup_stack:
        with scratch.owned_by(cleanup_stack):
            df = build_df()
        return materialize(df, label)


def map_text_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to batches of whole rows with about ``slice_bytes`` of ``text`` each."""

    def process_partition(batches: workers.Batches) -> workers.Batches:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for chunk in slice_by_budget(sizes, slice_bytes):
                yield kernel(batch[chunk])

    return workers.map_partitions(df, process_partition, schema)


def slice_by_budget(sizes: np.ndarray, budget: float) -> Iterator[slice]:
    """Split a sequence into slices that exceed ``budget`` by less than their last element."""
    chunk_ids = (np.cumsum(sizes) - sizes) // budget
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()
