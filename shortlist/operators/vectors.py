"""Dense vector tables, distributed to tasks by broadcast or by shuffle.

A table within the broadcast limit is broadcast to every worker. A larger one stays distributed:
input rows are grouped into blocks, and a shuffle sends each block only the vectors it references.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, size, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shortlist import settings, workers
from shortlist.kernels.arrays import (
    from_matrix,
    to_record_batch,
    batch_slices,
    to_matrix,
)
from shortlist.kernels.resident import VectorIndex
from shortlist.operators.skew import disable_broadcast, repartition_by_keys
from shortlist.sources.scratch import (
    materialize,
    register_shuffle_cleanup,
    register_cleanup,
)

ENTRIES_PER_BATCH = 2**15
ROWS_PER_BATCH = 2**10


def vector_capacity(spark: SparkSession, width: int) -> int:
    """Return how many vectors of this width, with their ids, fit within the broadcast limit."""
    return max(1, settings.broadcast_bytes(spark) // (8 * (width + 1)))


@dataclass(frozen=True)
class VectorTable:
    """Rows of ``id, factors`` with their count and width; ``shared`` is their broadcast, if any."""

    rows: DataFrame
    count: int
    width: int
    shared: Broadcast | None

    @classmethod
    def load(
        cls, df: DataFrame, id_column: str = "id", width_if_empty: int = 1
    ) -> VectorTable:
        """Measure a materialized table with a ``factors`` column, and broadcast it if it fits."""
        df = df.select(col(id_column).alias("id"), "factors")
        count, width = df.agg(F.count("*"), F.max(size("factors"))).first()
        return cls._share_if_small(df, count, width or width_if_empty)

    @classmethod
    def compute(cls, df: DataFrame, count: int, width: int) -> VectorTable:
        """Evaluate ``id, factors`` of known size once as float32, broadcasting them if they fit and
        materializing them otherwise. Shuffles are cleaned up with the enclosing scratch scope.
        """
        df = df.selectExpr("id", "CAST(factors AS array<float>) AS factors")
        if count <= vector_capacity(df.sparkSession, width):
            table = cls._share_if_small(df, count, width)
            register_shuffle_cleanup(df)
            return table
        # A write plans its own shuffles, which cleanup cannot find unless it reads from a cache.
        df.persist()
        try:
            table = cls(materialize(df, "vectors"), count, width, None)
            register_shuffle_cleanup(df)
        finally:
            df.unpersist()
        return table

    @classmethod
    def _share_if_small(cls, df: DataFrame, count: int, width: int) -> VectorTable:
        spark, broadcast = df.sparkSession, None
        if count <= vector_capacity(spark, width):
            broadcast = workers.share(spark, VectorIndex.of_table(df.toArrow(), width))
        return cls(df, count, width, broadcast)

    @property
    def fits(self) -> bool:
        return self.shared is not None

    def shared_rows(self) -> DataFrame:
        """Rebuild ``rows`` from the broadcast to avoid recomputing them. Requires ``fits``."""
        vectors = self.shared.value
        table = pa.table({"id": vectors.ids, "factors": from_matrix(vectors.stored)})
        return self.rows.sparkSession.createDataFrame(table)

    @cached_property
    def gram(self) -> np.ndarray:
        """The Gram matrix (sum of the vectors' outer products), with one partial sum per task."""
        if self.fits:
            return self.shared.value.gram
        width = self.width

        def compute_partial_sum(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros((width, width))
            for batch in batches:
                vectors = to_matrix(batch["factors"], width)
                total += vectors.T @ vectors
            yield pa.record_batch(
                {"entry": np.arange(total.size), "value": total.ravel()}
            )

        partial_sums = workers.map_partitions(
            self.rows, compute_partial_sum, "entry long, value double"
        )
        entries = (
            partial_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
        )
        return entries.sort_by("entry")["value"].to_numpy().reshape(width, width)


@dataclass(frozen=True)
class VectorStep:
    """A batch transformation that needs an in-memory vector index.

    ``compute`` returns the columns declared in ``adds``, which are appended to the input columns
    in ``keeps``. If memory use scales with the length of a list column, ``sized_by`` names it.
    """

    compute: Callable[[pa.RecordBatch, VectorIndex], Mapping[str, object]]
    adds: str
    keeps: Sequence[str]
    sized_by: str | None = None

    def __call__(self, batch: pa.RecordBatch, vectors: VectorIndex) -> pa.RecordBatch:
        num_entries = len(batch[self.sized_by].flatten()) if self.sized_by else 0
        chunk_size = max(1, batch.num_rows * ENTRIES_PER_BATCH // max(num_entries, 1))
        results = []
        for chunk in (
            batch[row_slice] for row_slice in batch_slices(batch.num_rows, chunk_size)
        ):
            passthrough_cols = {name: chunk[name] for name in self.keeps}
            results.append(
                pa.record_batch({**passthrough_cols, **self.compute(chunk, vectors)})
            )
        return pa.concat_batches(results)

    def then(self, next_step: VectorStep) -> VectorStep:
        """Chain two steps over the same vectors, using a single round trip to the Python worker."""

        def compute_chained(
            batch: pa.RecordBatch, vectors: VectorIndex
        ) -> Mapping[str, object]:
            return next_step.compute(self(batch, vectors), vectors)

        return replace(next_step, compute=compute_chained)

    def with_broadcast(self, df: DataFrame, table: VectorTable) -> DataFrame:
        """Run the step against a broadcast table, without a shuffle.

        An output row can be far larger than its input, so results are yielded in small batches.
        """
        broadcast = table.shared

        def process_partition(batches: workers.Batches) -> workers.Batches:
            for batch in batches:
                for row_slice in batch_slices(len(batch), ROWS_PER_BATCH):
                    yield self(batch[row_slice], broadcast.value)

        return workers.map_partitions(df, process_partition, self._schema(df))

    def by_block(
        self, df: DataFrame, vectors: DataFrame, block_cols: Sequence[str], width: int
    ) -> DataFrame:
        """Cogroup ``df``, already partitioned by block, with ``vectors`` and run on each block."""
        schema = self._schema(df)
        arrow_schema = to_arrow_schema(schema)

        def process_block(block_rows: pa.Table, block_vectors: pa.Table) -> pa.Table:
            if not block_rows.num_rows:
                return arrow_schema.empty_table()
            result = self(
                to_record_batch(block_rows), VectorIndex.of_table(block_vectors, width)
            )
            return pa.Table.from_batches([result]).cast(arrow_schema)

        workers.ship_package(df.sparkSession)
        # Alias the keys to avoid ambiguous columns when one side is derived from the other.
        aliased_keys = [f"to_{name}" for name in block_cols]
        keyed_vectors = vectors.select("id", "factors", *block_cols).toDF(
            "id", "factors", *aliased_keys
        )
        grouped_vectors = repartition_by_keys(keyed_vectors, *aliased_keys).groupBy(
            *aliased_keys
        )
        return (
            df.groupBy(*block_cols)
            .cogroup(grouped_vectors)
            .applyInArrow(process_block, schema)
        )

    def _schema(self, df: DataFrame) -> StructType:
        dtypes = dict(df.dtypes)
        passthrough_fields = (f"{name} {dtypes[name]}" for name in self.keeps)
        return StructType.fromDDL(", ".join([*passthrough_fields, self.adds]))


@dataclass(frozen=True)
class RoutedLists:
    """Rows with bounded id lists, partitioned for lookups in a table too large to broadcast.

    ``routes`` maps each block to the ids it needs, so a vector is shuffled once per block however
    many of the block's rows reference it. Both DataFrames are partitioned as ``apply`` requires,
    so once they are ``cached`` only the vectors are shuffled.
    """

    lists: DataFrame
    routes: DataFrame

    @classmethod
    def lay_out(
        cls, lists: DataFrame, key_cols: Sequence[str], ids_col: str, width: int
    ) -> RoutedLists:
        spark = lists.sparkSession
        materialized_lists = materialize(lists, "lists")
        num_entries = materialized_lists.agg(F.sum(size(ids_col) + 1)).first()[0] or 0
        num_blocks = max(
            settings.task_count(spark), -(-num_entries // vector_capacity(spark, width))
        )
        return cls.in_blocks(
            materialized_lists, pmod(xxhash64(*key_cols), lit(num_blocks)), ids_col
        )

    @classmethod
    def in_blocks(
        cls, materialized_lists: DataFrame, block_id: Column, ids_col: str
    ) -> RoutedLists:
        with_blocks = materialized_lists.withColumn("_block", block_id)
        routes = with_blocks.select("_block", explode(ids_col).alias("id")).distinct()
        return cls(
            repartition_by_keys(with_blocks, "_block"),
            repartition_by_keys(materialize(routes, "routes"), "id"),
        )

    def cached(self) -> RoutedLists:
        lists = self.lists.sortWithinPartitions("_block").persist()
        routes = self.routes.sortWithinPartitions("id").persist()
        register_cleanup(lists.unpersist)
        register_cleanup(routes.unpersist)
        # The planner only uses a cache's partitioning once the cache is populated.
        for df in (lists, routes):
            df.count()
        return RoutedLists(lists, routes)

    def apply(self, step: VectorStep, table: VectorTable) -> DataFrame:
        # An id has at most one route per block, so this join has no hot keys.
        vectors = self.routes.join(disable_broadcast(table.rows), "id")
        return step.by_block(self.lists, vectors, ["_block"], table.width)


def apply_to_lists(
    step: VectorStep,
    lists: DataFrame,
    key_cols: Sequence[str],
    ids_col: str,
    table: VectorTable,
) -> DataFrame:
    """Run ``step`` with at least the vectors referenced by each row's ``ids_col`` array."""
    if table.fits:
        return step.with_broadcast(lists, table)
    return RoutedLists.lay_out(lists, key_cols, ids_col, table.width).apply(step, table)
