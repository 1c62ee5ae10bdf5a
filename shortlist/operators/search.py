"""Exact search for the targets with the greatest dot product.

Queries are rows with ``id`` and ``factors``; ``excluded`` holds the ``id, partner_id`` pairs to
leave out. Scores exist only as tiles inside a task: no row is ever made per query-target pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    rint,
    sqrt,
)

from shortlist import settings, workers
from shortlist.functions.vectors import dot, squared_norm
from shortlist.kernels import selection
from shortlist.kernels.arrays import from_ragged, owners_of, to_matrix, to_ragged
from shortlist.kernels.resident import TINY, Resident
from shortlist.operators.ordering import count_before, top_per_group
from shortlist.operators.skew import never_broadcast, spread_by
from shortlist.operators.tiles import BYTES_PER_HIT, Shards, TileWork, Tiling
from shortlist.operators.vectors import VectorStep, VectorTable, vector_capacity
from shortlist.sources.scratch import Generations, materialize

HITS = "target_ids array<long>, scores array<double>"
ROUNDING_SLACK = 1e-9
WAVE_GROWTH = 8


def build_index(targets: VectorTable) -> Index:
    return BroadcastIndex(targets) if targets.fits else ShardedIndex(targets)


@dataclass(frozen=True)
class BroadcastIndex:
    """Targets that fit a worker: each query is answered where it already is."""

    targets: VectorTable

    def nearest(
        self,
        queries: DataFrame,
        excluded: DataFrame,
        depth: int,
        decimals: int | None = None,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """``id``, ``keep`` and the best ``target_ids`` with their ``scores``, best first.

        A ``depth`` column lowers the depth per query. Scores are compared after rounding to
        ``decimals`` if given, and ties go to the smaller id.
        """
        step = nearest_step(depth, decimals, ["id", *keep])
        return step.with_broadcast(
            self.with_exclusions(queries, excluded), self.targets
        )

    def count_ahead(
        self, queries: DataFrame, excluded: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """``key`` and ``ahead``: the targets ranked before ``mark_id`` with ``mark_factors``."""
        step = _ahead_step(key)
        return step.with_broadcast(
            self.with_exclusions(queries, excluded), self.targets
        )

    def with_exclusions(self, queries: DataFrame, excluded: DataFrame) -> DataFrame:
        """Add ``partner_ids``, which lists only targets and so fits a worker too."""
        target_ids = self.targets.rows.select(col("id").alias("partner_id"))
        pairs = spread_by(
            excluded.join(broadcast(target_ids), "partner_id", "left_semi"), "id"
        )
        lists = pairs.groupBy("id").agg(collect_list("partner_id").alias("partner_ids"))
        return spread_by(queries, "id").join(never_broadcast(lists), "id", "left")


class ShardedIndex:
    """Targets of any number, in shards of falling norm; the methods match ``BroadcastIndex``.

    Packed blocks of queries meet the shards in waves of growing size. After each wave a query
    keeps its best targets so far, and the last of them is the floor that later shards must beat to
    report anything. No dot product exceeds the product of the norms, so a floor tells the least
    norm that a target needs (Teflioudi, Gemulla and Mykytiuk, LEMP, 2015). Each query is scored
    only against the shards that are long enough for it, and leaves its block once none is left.
    """

    def __init__(self, targets: VectorTable):
        size = vector_capacity(targets.rows.sparkSession, targets.width)
        sized = targets.rows.withColumn("shortness", -sqrt(squared_norm("factors")))
        placed = count_before(
            materialize(sized, "norms"), [], ["shortness", "id"], "place"
        )
        sharded = placed.selectExpr(
            "id", "factors", "shortness", f"place div {size} AS shard"
        )
        self._shards = Shards(sharded, targets.width)
        self._count = -(-targets.count // size)
        longest = self._shards.rows.groupBy("shard").agg(
            (-F.min("shortness")).alias("longest")
        )
        self._longest = materialize(longest, "shard-norms")

    def nearest(
        self,
        queries: DataFrame,
        excluded: DataFrame,
        depth: int,
        decimals: int | None = None,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        carried = ["id", "factors", *({"depth"} & set(queries.columns))]
        tiling = self._shards.tiling(queries.select(*carried, *keep), excluded, depth)
        search = partial(_search_shard, self._shards.width, decimals)
        lists = with_empty_lists(tiling.queries, depth)
        waves = Generations()
        wave = range(1)
        while wave and not (unsettled := self._unsettled(lists, wave)).isEmpty():
            with waves.step():
                asking = unsettled.select(
                    "block", "id", "factors", "depth", "floor", "needed"
                )
                found = self._visit(tiling, search, asking, wave)
                lists = merge_wave(tiling, lists, found, decimals)
            wave = range(wave.stop, min(WAVE_GROWTH * wave.stop, self._count))
        return lists.select("id", *keep, "target_ids", "scores")

    def count_ahead(
        self, queries: DataFrame, excluded: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        step = _ahead_step(["query_no"])
        width = self._shards.width
        bar = dot("factors", "mark_factors")
        marked = queries.select(
            *{*key, "id"}, "factors", "mark_id", "mark_factors"
        ).withColumns(
            {
                "floor": bar - ROUNDING_SLACK * (1 + F.abs(bar)),
                "query_no": monotonically_increasing_id(),
                "ahead": lit(0).cast("long"),
            }
        )
        tiling = self._shards.tiling(marked, excluded, 1)
        shards = range(self._count)
        counts = self._visit(
            tiling,
            lambda block, shard: step(block, Resident.of_table(shard, width)),
            self._unsettled(tiling.queries, shards),
            shards,
        )
        return tiling.fold(_add_counts, tiling.queries, counts).select(*key, "ahead")

    def _unsettled(self, queries: DataFrame, shards: range) -> DataFrame:
        """The queries that could reach their floor in ``shards``, with the norm ``needed``."""
        ahead = self._longest.filter(col("shard") >= shards.start)
        longest = ahead.agg(F.max("longest")).first()[0]
        needed = col("floor") / greatest(sqrt(squared_norm("factors")), lit(TINY))
        return queries.withColumn("needed", needed).filter(col("needed") <= longest)

    def _visit(
        self, tiling: Tiling, work: TileWork, asking: DataFrame, shards: range
    ) -> DataFrame:
        """Run ``work`` on the tiles in which one of the unsettled queries could reach its floor."""
        blocks = asking.groupBy("block").agg(F.min("needed").alias("needed"))
        tiles = blocks.withColumn(
            "shard", expr(f"explode(sequence({shards[0]}L, {shards[-1]}L))")
        )
        promising = tiles.join(self._longest, "shard").filter("longest >= needed")
        return tiling.run(partial(_within_reach, work), asking, promising)


Index = BroadcastIndex | ShardedIndex


def lists_fit(queries: VectorTable, depth: int) -> bool:
    """Whether a worker can hold all the queries, and a list of ``depth`` hits for each."""
    limit = settings.broadcast_bytes(queries.rows.sparkSession)
    return queries.fits and queries.count * depth * BYTES_PER_HIT <= limit


def nearest_in_passing(
    queries: VectorTable, targets: DataFrame, depth: int, decimals: int
) -> DataFrame:
    """``id, rank_no, target_id, score`` for queries whose ``lists_fit``, however many the targets.

    A target is ``id, factors`` and the ``partner_ids`` of the queries that exclude it. Targets are
    neither stored nor shuffled: each task keeps the best lists so far while its own pass by.
    """
    shared, width = queries.shared, queries.width

    def scan(batches: workers.Batches) -> workers.Batches:
        asking = shared.value
        best = selection.Hits.joined([])
        vectors = asking.stored.astype(np.float64)
        depths = np.full(len(asking.ids), depth)
        for batch in filter(len, batches):
            passing = Resident.of_table(pa.Table.from_batches([batch]), width)
            owners, rows = selection.excluded_cells(batch["partner_ids"], asking)
            barred = batch["id"].to_numpy()[owners[np.argsort(rows)]]
            excluded = from_ragged(np.bincount(rows, minlength=len(depths)), barred)
            floors = floors_of(best, depths, decimals)
            hits = selection.best_targets(
                vectors, excluded, passing, depths, decimals, floors
            )
            named = hits._replace(positions=passing.ids[hits.positions])
            best = selection.Hits.joined([best, named]).best(depths, decimals)
        columns = [asking.ids[best.rows].astype(np.int64), best.positions, best.scores]
        yield pa.record_batch(columns, ["id", "target_id", "score"])

    per_core = targets.coalesce(targets.sparkSession.sparkContext.defaultParallelism)
    found = workers.map_partitions(
        per_core, scan, "id long, target_id long, score double"
    )
    falling = rint(col("score") * 10.0**decimals).desc()
    return top_per_group(found, ["id"], [falling, "target_id"], depth)


def floors_of(
    best: selection.Hits, depths: np.ndarray, decimals: int | None
) -> np.ndarray:
    """Per query, a score below which no target can enter its list of ``best`` hits."""
    lengths = np.bincount(best.rows, minlength=len(depths))
    floors = np.full(len(depths), -np.inf)
    last = best.scores[np.cumsum(lengths)[lengths == depths] - 1]
    slack = ROUNDING_SLACK + (0.0 if decimals is None else 10.0**-decimals)
    floors[lengths == depths] = last - slack * (1 + np.abs(last))
    return floors


def with_empty_lists(queries: DataFrame, depth: int) -> DataFrame:
    return queries.withColumns(
        {
            "depth": col("depth") if "depth" in queries.columns else lit(depth),
            "floor": lit(-np.inf),
            "target_ids": array().cast("array<long>"),
            "scores": array().cast("array<double>"),
        }
    )


def merge_wave(
    tiling: Tiling, lists: DataFrame, found: DataFrame, decimals: int | None
) -> DataFrame:
    """Store the queries with a wave's ``hit_rows`` merged into their lists, and raised floors."""
    return materialize(
        tiling.fold(partial(_merge_hits, decimals), lists, found), "lists"
    )


def hit_rows(
    hits: selection.Hits, block: pa.RecordBatch, targets: Resident
) -> pa.RecordBatch:
    columns = [block["id"].take(hits.rows), targets.ids[hits.positions], hits.scores]
    return pa.record_batch(columns, ["id", "target_id", "score"])


def hit_lists(hits: selection.Hits, count: int, targets: Resident) -> dict[str, object]:
    """The ``HITS`` columns of ``count`` queries."""
    lengths = np.bincount(hits.rows, minlength=count)
    return {
        "target_ids": from_ragged(lengths, targets.ids[hits.positions]),
        "scores": from_ragged(lengths, hits.scores),
    }


def nearest_step(depth: int, decimals: int | None, keeps: Sequence[str]) -> VectorStep:
    """Find each query's best targets at hand."""

    def search(batch: pa.RecordBatch, targets: Resident) -> dict[str, object]:
        return hit_lists(
            _best_at_hand(batch, targets, depth, decimals), len(batch), targets
        )

    return VectorStep(search, HITS, keeps)


def _best_at_hand(
    batch: pa.RecordBatch, targets: Resident, depth: int, decimals: int | None
) -> selection.Hits:
    names, count = batch.schema.names, batch.num_rows
    depths = batch["depth"].to_numpy() if "depth" in names else np.full(count, depth)
    floors = batch["floor"].to_numpy() if "floor" in names else np.full(count, -np.inf)
    queries = np.zeros((count, targets.width))
    if len(targets.ids):
        queries = to_matrix(batch["factors"], targets.width)
    return selection.best_targets(
        queries, batch["partner_ids"], targets, depths, decimals, floors
    )


def _within_reach(
    work: TileWork, block: pa.RecordBatch, shard: pa.Table
) -> pa.RecordBatch:
    """Apply ``work`` to the queries for which the shard is long enough.

    Neighbouring queries are scored together until the last of them is settled, so they are sorted
    by the norm that they need.
    """
    needed = block["needed"].to_numpy()
    longest = -pc.min(shard["shortness"]).as_py()
    return work(
        block.take(np.argsort(needed)[: np.count_nonzero(needed <= longest)]), shard
    )


def _search_shard(
    width: int, decimals: int | None, block: pa.RecordBatch, shard: pa.Table
) -> pa.RecordBatch:
    targets = Resident.of_table(shard, width)
    return hit_rows(_best_at_hand(block, targets, 0, decimals), block, targets)


def _merge_hits(
    decimals: int | None, block: pa.RecordBatch, found: workers.Batches
) -> pa.RecordBatch:
    """Here ids take the place of positions, which sort alike."""
    lengths, target_ids = to_ragged(block["target_ids"])
    best = selection.Hits(owners_of(lengths), target_ids, to_ragged(block["scores"])[1])
    depths = block["depth"].to_numpy()
    for hits in filter(len, found):
        columns = pc.index_in(hits["id"], block["id"]), hits["target_id"], hits["score"]
        more = selection.Hits(*(column.to_numpy() for column in columns))
        best = selection.Hits.joined([best, more]).best(depths, decimals)
    lengths = np.bincount(best.rows, minlength=len(block))
    floors = floors_of(best, depths, decimals)
    lists = (from_ragged(lengths, values) for values in (best.positions, best.scores))
    return _with_columns(
        block, floor=floors, **dict(zip(("target_ids", "scores"), lists))
    )


def _add_counts(block: pa.RecordBatch, found: workers.Batches) -> pa.RecordBatch:
    ahead = np.zeros(len(block), np.int64)
    for counts in found:
        ahead[pc.index_in(counts["query_no"], block["query_no"])] += counts[
            "ahead"
        ].to_numpy()
    return _with_columns(block, ahead=ahead)


def _with_columns(batch: pa.RecordBatch, **columns: object) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)


def _ahead_step(keeps: Sequence[str]) -> VectorStep:
    def count(batch: pa.RecordBatch, targets: Resident) -> dict[str, object]:
        queries = to_matrix(batch["factors"], targets.width)
        marks = to_matrix(batch["mark_factors"], targets.width)
        ahead = selection.targets_ahead(
            queries, batch["partner_ids"], targets, batch["mark_id"].to_numpy(), marks
        )
        return {"ahead": ahead}

    return VectorStep(count, "ahead long", keeps)
