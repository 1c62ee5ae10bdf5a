"""Tiled processing of query blocks against target shards, each sized to fit in worker memory.

Vectors are serialized thousands to a row, so the shuffle has no row per query-shard pair. Each task
gets an equal range of tiles in shard order. It holds one shard at a time and streams the blocks, so
a shard is copied once per task rather than once per block, and relay tasks distribute that copying.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, pmod, xxhash64

from shortlist import settings, workers
from shortlist.kernels.arrays import to_record_batch
from shortlist.operators.ordering import count_before
from shortlist.operators.skew import fan_out_join, lookup_join, repartition_by_keys
from shortlist.sources.scratch import materialize

QUERIES, TARGETS, EXCLUSIONS = range(3)
BYTES_PER_HIT = 32

TileFunction = Callable[[pa.RecordBatch, pa.Table], pa.RecordBatch]


def serialize_payload(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def deserialize_payload(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload.as_py()).read_next_batch()


def pack_payloads(rows: DataFrame, *keys: str) -> DataFrame:
    """Serialize each run of adjacent rows with equal ``keys`` into one ``keys, payload`` row.

    The key columns must be of type ``long``.
    """

    def pack_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
        key_changed = np.any(
            [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
        )
        starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        payloads = (
            serialize_payload(batch[start:stop])
            for start, stop in pairwise([*starts, len(batch)])
        )
        return (
            batch.select(keys)
            .take(starts)
            .append_column("payload", pa.array(payloads, pa.binary()))
        )

    schema = ", ".join([*(f"{key} long" for key in keys), "payload binary"])
    return workers.map_batches(rows, pack_runs, schema)


@dataclass(frozen=True)
class Tiling:
    """Materialized ``queries`` with a ``block`` column, plus serialized targets and exclusions."""

    queries: DataFrame
    targets: DataFrame
    exclusions: DataFrame

    def run(
        self, work: TileFunction, queries: DataFrame, tiles: DataFrame
    ) -> DataFrame:
        """Return ``block`` and the serialized result of ``work`` for each ``block, shard`` tile.

        ``work`` receives the block's ``queries``, each with the ``partner_ids`` that it excludes
        from this shard, and the shard's rows.
        """
        tiles, num_tasks = _assign_tiles_to_tasks(tiles)
        shards = fan_out_join(
            self.targets, tiles.select("shard", "task").distinct(), "shard", num_tasks
        )
        inputs_by_kind = {
            TARGETS: shards.withColumn("block", lit(-1)),
            QUERIES: fan_out_join(
                pack_payloads(queries, "block"), tiles, "block", num_tasks
            ),
            EXCLUSIONS: self.exclusions.join(
                tiles.hint("shuffle_hash"), ["block", "shard"]
            ),
        }
        tagged = [
            df.select("task", "shard", "block", lit(kind).alias("kind"), "payload")
            for kind, df in inputs_by_kind.items()
        ]
        payloads = (
            tagged[0]
            .union(tagged[1])
            .union(tagged[2])
            .repartitionById(num_tasks, "task")
        )
        sorted_payloads = payloads.drop("task").sortWithinPartitions("shard", "block")
        return workers.map_partitions(
            sorted_payloads, partial(_visit, work), "block long, payload binary"
        )

    def fold(
        self,
        combine: Callable[[pa.RecordBatch, workers.Batches], pa.RecordBatch],
        queries: DataFrame,
        results: DataFrame,
    ) -> DataFrame:
        """Update each block of ``queries`` by streaming its ``results`` through ``combine``."""

        def combine_blocks(parts: workers.Batches) -> workers.Batches:
            rows = (row for batch in parts for row in zip(*batch.columns))
            for _, block_rows in groupby(rows, itemgetter(0)):
                groups = (group for _, group in groupby(block_rows, itemgetter(2)))
                block = pa.concat_batches(
                    [deserialize_payload(payload) for _, payload, _ in next(groups)]
                )
                result_batches = (
                    deserialize_payload(payload)
                    for group in groups
                    for _, payload, _ in group
                )
                yield combine(block, result_batches)

        payloads = pack_payloads(queries, "block").withColumn("is_result", lit(False))
        payloads = repartition_by_keys(
            payloads.union(results.withColumn("is_result", lit(True))), "block"
        )
        sorted_payloads = payloads.sortWithinPartitions("block", "is_result")
        return workers.map_partitions(sorted_payloads, combine_blocks, queries.schema)


class Shards:
    """Rows of ``id``, ``factors`` and ``shard``, where each shard fits in worker memory."""

    def __init__(self, rows: DataFrame, width: int):
        self.rows = materialize(
            repartition_by_keys(rows, "shard").sortWithinPartitions("shard"), "shards"
        )
        self.width = width

    def tiling(self, queries: DataFrame, exclusions: DataFrame, k: int) -> Tiling:
        """Hash-partition the queries into blocks that fit in memory with ``k`` hits per query."""
        spark = queries.sparkSession
        queries = materialize(queries, "queries")
        total_bytes = queries.count() * (16 * self.width + BYTES_PER_HIT * k)
        num_blocks = max(
            spark.sparkContext.defaultParallelism,
            -(-total_bytes // settings.broadcast_bytes(spark)),
        )
        block_id = pmod(xxhash64("id"), lit(num_blocks))
        query_blocks = repartition_by_keys(
            queries.withColumn("block", block_id), "block"
        )
        query_blocks = materialize(query_blocks.sortWithinPartitions("block"), "blocks")

        shard_lookup = self.rows.select(col("id").alias("partner_id"), "shard")
        pairs = lookup_join(exclusions, shard_lookup, "partner_id", "inner").withColumn(
            "block", block_id
        )
        exclusion_lists = (
            repartition_by_keys(pairs, "block", "shard")
            .groupBy("block", "shard", "id")
            .agg(collect_list("partner_id").alias("partner_ids"))
            .sortWithinPartitions("block", "shard")
        )
        exclusion_payloads = materialize(
            pack_payloads(exclusion_lists, "block", "shard"), "exclusions"
        )
        return Tiling(
            query_blocks, pack_payloads(self.rows, "shard"), exclusion_payloads
        )


def _assign_tiles_to_tasks(tiles: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized ``block, shard, task`` assignments and the number of tasks."""
    tiles = materialize(tiles.select("block", "shard"), "tiles")
    num_tiles = max(tiles.count(), 1)
    num_tasks = min(num_tiles, settings.task_count(tiles.sparkSession))
    numbered = count_before(tiles, [], ["shard", "block"], "place")
    assignments = numbered.selectExpr(
        "block", "shard", f"int(place * {num_tasks} div {num_tiles}) AS task"
    )
    return materialize(assignments, "dealt-tiles"), num_tasks


def _visit(work: TileFunction, parts: workers.Batches) -> workers.Batches:
    """Apply ``work`` to a task's tiles. Each shard's rows must directly precede its blocks."""
    rows = (row for batch in parts for row in zip(*batch.columns))
    targets = None
    for (_, block_id), tile_rows in groupby(rows, itemgetter(0, 1)):
        batches_by_kind = defaultdict(list)
        for *_, kind, payload in tile_rows:
            batches_by_kind[kind.as_py()].append(deserialize_payload(payload))
        if TARGETS in batches_by_kind:
            targets = pa.Table.from_batches(batches_by_kind[TARGETS])
            continue
        block = to_record_batch(pa.Table.from_batches(batches_by_kind[QUERIES]))
        excluded_ids = pa.nulls(len(block), pa.list_(pa.int64()))
        if EXCLUSIONS in batches_by_kind:
            exclusion_lists = pa.concat_batches(batches_by_kind[EXCLUSIONS])
            excluded_ids = exclusion_lists["partner_ids"].take(
                pc.index_in(block["id"], exclusion_lists["id"])
            )
        result = work(block.append_column("partner_ids", excluded_ids), targets)
        yield pa.record_batch(
            {"block": [block_id], "payload": [serialize_payload(result)]}
        )
