"""Approximate nearest neighbour search that scores only each query's most promising clusters.

Targets are clustered with k-means. A query ranks the clusters by an optimistic score estimate (the
centroid's score plus one standard deviation) and probes them in that order until it reaches a
budget of eligible targets. The budget is calibrated as the number of targets a query sample needs
to reach the requested recall against exact search. Returned scores are exact dot products.

Each shard holds many clusters and is joined with packed query blocks, as in exact search. The first
wave probes each query's top few clusters, which sets the score threshold for the second. Targets
that fit on one worker are broadcast instead, and both waves run locally on each query batch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    expr,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sqrt,
    xxhash64,
)

from shortlist import workers
from shortlist.functions.vectors import is_non_zero
from shortlist.kernels import selection
from shortlist.kernels.arrays import (
    from_matrix,
    parent_indices,
    batch_slices,
    to_matrix,
    to_ragged,
)
from shortlist.kernels.resident import VectorIndex
from shortlist.operators.lists import collect_in_order
from shortlist.operators.ordering import count_before
from shortlist.operators.search import (
    HITS_SCHEMA,
    BroadcastIndex,
    Index,
    compute_score_thresholds,
    hits_to_lists,
    hits_to_rows,
    merge_wave,
    with_empty_results,
)
from shortlist.operators.skew import lookup_join
from shortlist.operators.tiles import Shards
from shortlist.operators.vectors import VectorStep, VectorTable, vector_capacity
from shortlist.sources.scratch import materialize

CLUSTER_COUNT_FACTOR = 3
KMEANS_ITERATIONS = 4
SAMPLES_PER_CLUSTER = 24
CALIBRATION_QUERIES = 512
SCORES_PER_BATCH = 2**21
QUERIES_PER_BATCH = 2**13


@dataclass(frozen=True)
class ClusterStats:
    """Per-cluster mean, standard deviation and size, aligned with ``means.ids``."""

    means: VectorIndex
    spreads: np.ndarray
    sizes: np.ndarray

    def prospects(
        self, queries: np.ndarray, cluster_indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Estimate cluster scores. Zero vectors tie on all targets, so use a fixed direction."""
        directions = np.where(queries.any(axis=1, keepdims=True), queries, 1.0)
        unit_vectors = directions / np.linalg.norm(directions, axis=1, keepdims=True)
        return (
            unit_vectors @ self.means.stored[cluster_indices].T
            + self.spreads[cluster_indices]
        )

    def in_order(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield bounded query slices with their cluster scores and best-first cluster order."""
        queries = to_matrix(batch["factors"], self.means.width)
        for chunk in batch_slices(
            len(queries), max(1, SCORES_PER_BATCH // len(self.sizes))
        ):
            cluster_scores = self.prospects(queries[chunk])
            yield chunk, cluster_scores, np.argsort(-cluster_scores, axis=1)


class ClusteredIndex:
    """Approximate search index over k-means clusters of the targets.

    Query rows are ``id, factors, partners``, where ``partners`` is the number of excluded targets.
    """

    def __init__(self, targets: VectorTable, exact_index: Index, seed: int = 42):
        spark = targets.rows.sparkSession
        width = targets.width
        capacity = vector_capacity(spark, width)
        self._exact = exact_index
        centroids = workers.share(spark, _fit_centroids(targets, capacity, seed))

        def assign_clusters(batch: pa.RecordBatch) -> pa.RecordBatch:
            cluster_ids = _nearest_centroids(
                to_matrix(batch["factors"], width), centroids.value
            )
            return batch.append_column("cluster", pa.array(cluster_ids))

        schema = f"{targets.rows.schema.toDDL()}, cluster long"
        clustered = materialize(
            workers.map_batches(targets.rows, assign_clusters, schema), "clusters"
        )
        numbered = count_before(clustered, [], ["cluster", "id"], "place")
        self._shards = Shards(
            numbered.selectExpr(*clustered.columns, f"place div {capacity} shard"),
            width,
        )
        self._last_shard = (targets.count - 1) // capacity
        self._clusters = workers.share(spark, _compute_cluster_stats(clustered, width))

    def nearest(
        self, queries: DataFrame, excluded: DataFrame, depth: int, recall: float = 0.95
    ) -> DataFrame:
        """Return ``id, target_ids, scores`` with roughly ``recall`` of the exact results."""
        queries = materialize(queries.select("id", "factors", "partners"), "queries")
        budget = max(depth, self.calibrate(queries, excluded, depth, recall))
        add_cutoffs = partial(
            _with_cutoffs, self._clusters, [min(3 * depth, budget), budget]
        )
        if isinstance(self._exact, BroadcastIndex):
            return self._in_one_pass(
                self._exact.with_exclusions(queries, excluded), add_cutoffs, depth
            )
        queries_with_cutoffs = workers.map_batches(
            queries, add_cutoffs, f"{queries.schema.toDDL()}, cutoffs array<double>"
        )
        tiling = self._shards.tiling(queries_with_cutoffs, excluded, depth)
        tiles = (
            tiling.queries.select("block")
            .distinct()
            .withColumn("shard", expr(f"explode(sequence(0L, {self._last_shard}L))"))
        )
        results = with_empty_results(tiling.queries, depth)
        for wave in range(2):
            wave_queries = results.drop("target_ids", "scores")
            hits = tiling.run(
                partial(_probe_clusters, self._clusters, wave), wave_queries, tiles
            )
            results = merge_wave(tiling, results, hits, None)
        return results.select("id", "target_ids", "scores")

    def calibrate(
        self, queries: DataFrame, excluded: DataFrame, depth: int, recall: float
    ) -> int:
        """Estimate how many eligible targets each query must score to reach ``recall``."""
        clusters = self._clusters

        def compute_budgets(batch: pa.RecordBatch) -> pa.RecordBatch:
            budgets, stats = [], clusters.value
            for chunk, _, order in stats.in_order(batch):
                offsets = np.empty_like(order)
                sizes = stats.sizes[order]
                np.put_along_axis(
                    offsets, order, np.cumsum(sizes, axis=1) - sizes, axis=1
                )
                lengths, cluster_ids = to_ragged(batch["clusters"][chunk])
                eligible_before = offsets - batch["partners"][chunk].to_numpy()[:, None]
                budgets.append(
                    eligible_before[
                        parent_indices(lengths), stats.means.locate(cluster_ids)[1]
                    ]
                    + 1
                )
            return pa.record_batch({"budget": np.concatenate(budgets)})

        non_zero_queries = queries.filter(is_non_zero("factors"))
        fraction = min(1.0, CALIBRATION_QUERIES / max(non_zero_queries.count(), 1))
        sample = non_zero_queries.filter(
            pmod(xxhash64("id"), lit(2**52)) < fraction * 2**52
        )
        sample_exclusions = lookup_join(
            excluded, sample.select("id"), "id", "left_semi"
        )
        exact_results = self._exact.nearest(sample, sample_exclusions, depth)
        assignments = self._shards.rows.select(col("id").alias("target_id"), "cluster")
        exact_hits = exact_results.select(
            "id", explode("target_ids").alias("target_id")
        )
        hits_by_query = lookup_join(exact_hits, assignments, "target_id").groupBy("id")
        calibration_df = hits_by_query.agg(
            collect_list("cluster").alias("clusters")
        ).join(sample, "id")
        budgets = workers.map_batches(calibration_df, compute_budgets, "budget long")
        return budgets.agg(percentile_approx("budget", recall)).first()[0] or 0

    def _in_one_pass(
        self,
        queries: DataFrame,
        add_cutoffs: Callable[[pa.RecordBatch], pa.RecordBatch],
        depth: int,
    ) -> DataFrame:
        assignments = self._shards.rows.select("id", "cluster").toArrow()
        clusters = self._clusters
        groups = workers.share(queries.sparkSession, _group_by_cluster(assignments))

        def search(batch: pa.RecordBatch, targets: VectorIndex) -> dict[str, object]:
            search_wave = partial(
                _search_query_batch,
                clusters.value,
                add_cutoffs(batch),
                targets,
                *groups.value,
            )
            top_hits = selection.Hits.joined([])
            depths = np.full(len(batch), depth)
            for wave in range(2):
                hits = search_wave(
                    wave, depths, compute_score_thresholds(top_hits, depths, None)
                )
                top_hits = (
                    selection.Hits.joined([top_hits, hits]).best(depths)
                    if wave
                    else hits
                )
            return hits_to_lists(top_hits, len(batch), targets)

        return VectorStep(search, HITS_SCHEMA, ["id"]).with_broadcast(
            queries, self._exact.targets
        )


def _fit_centroids(targets: VectorTable, capacity: int, seed: int) -> np.ndarray:
    """Fit k-means centroids with Lloyd's algorithm on a sample small enough to broadcast."""
    num_clusters = min(
        CLUSTER_COUNT_FACTOR * math.isqrt(targets.count), capacity, targets.count
    )
    sample_size = min(SAMPLES_PER_CLUSTER * num_clusters, capacity)
    hashed = targets.rows.withColumn(
        "lot", pmod(xxhash64(lit(seed), "id"), lit(targets.count))
    )
    sample = (
        hashed.filter(col("lot") < sample_size + 64)
        .orderBy("lot", "id")
        .limit(sample_size)
        .toArrow()
    )
    points = to_matrix(sample["factors"].combine_chunks(), targets.width)
    centroids = points[:num_clusters].copy()
    for _ in range(KMEANS_ITERATIONS):
        cluster_ids = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(cluster_ids, minlength=len(centroids))[:, None]
        np.add.at(sums, cluster_ids, points)
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    points, centroids = points.astype(np.float32), centroids.astype(np.float32)
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = batch_slices(len(points), max(1, SCORES_PER_BATCH // len(centroids)))
    return np.concatenate(
        [
            (points[chunk] @ centroids.T - half_sq_norms).argmax(axis=1)
            for chunk in chunks
        ]
    )


def _compute_cluster_stats(clustered: DataFrame, width: int) -> ClusterStats:
    dimension_stats = (
        clustered.select("cluster", posexplode("factors").alias("axis", "value"))
        .groupBy("cluster", "axis")
        .agg(
            expr("avg(value) mean"), expr("var_pop(value) variance"), expr("count(1) n")
        )
    )
    summary = dimension_stats.groupBy(col("cluster").alias("id")).agg(
        collect_in_order("axis", "mean").alias("factors"),
        sqrt(avg("variance")).alias("spread"),
        F.max("n").alias("size"),
    )
    table = summary.toArrow().sort_by("id")
    means = VectorIndex.of_table(table, width)
    return ClusterStats(means, table["spread"].to_numpy(), table["size"].to_numpy())


def _with_cutoffs(
    clusters: Broadcast, budgets: list[int], batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Add ``cutoffs``; each wave probes the clusters scoring between its cutoff and the next."""
    stats = clusters.value
    cutoffs = np.full((len(batch), 1 + len(budgets)), np.inf)
    for chunk, cluster_scores, order in stats.in_order(batch):
        eligible_counts = (
            np.cumsum(stats.sizes[order], axis=1)
            - batch["partners"][chunk].to_numpy()[:, None]
        )
        query_indices = np.arange(len(order))
        for wave, budget in enumerate(budgets, 1):
            last_cluster = order[
                query_indices, (eligible_counts[:, :-1] < budget).sum(axis=1)
            ]
            # Stay just below the last cluster's score to tolerate per-shard rounding differences.
            cutoffs[chunk, wave] = cluster_scores[
                query_indices, last_cluster
            ] - 1e-9 * (1 + np.abs(cluster_scores).max(axis=1))
    return batch.append_column("cutoffs", from_matrix(cutoffs))


def _probe_clusters(
    clusters: Broadcast, wave: int, block: pa.RecordBatch, shard: pa.Table
) -> pa.RecordBatch:
    stats, chunk_hits = clusters.value, []
    targets = VectorIndex.of_table(shard, stats.means.width)
    groups = _group_by_cluster(shard)
    for chunk in batch_slices(len(block), QUERIES_PER_BATCH):
        limits = (block[chunk][name].to_numpy() for name in ("depth", "floor"))
        hits = _search_query_batch(stats, block[chunk], targets, *groups, wave, *limits)
        chunk_hits.append(hits._replace(rows=hits.rows + chunk.start))
    return hits_to_rows(selection.Hits.joined(chunk_hits), block, targets)


def _group_by_cluster(targets: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct cluster ids and their members' positions in the id-sorted targets."""
    assignments = targets["cluster"].to_numpy()[np.argsort(targets["id"].to_numpy())]
    cluster_ids, sizes = np.unique(assignments, return_counts=True)
    return cluster_ids, np.split(
        np.argsort(assignments, kind="stable"), np.cumsum(sizes)[:-1]
    )


def _search_query_batch(
    known: ClusterStats,
    batch: pa.RecordBatch,
    targets: VectorIndex,
    present: np.ndarray,
    members: list[np.ndarray],
    wave: int,
    depths: np.ndarray,
    floors: np.ndarray,
) -> selection.Hits:
    """Return each query's top hits from the ``present`` clusters that it probes in this wave."""
    queries = to_matrix(batch["factors"], targets.width)
    cutoffs = to_matrix(batch["cutoffs"], 3)
    cluster_scores = known.prospects(queries, known.means.locate(present)[1]).T
    probe_mask = (cluster_scores < cutoffs[:, wave]) & (
        cluster_scores >= cutoffs[:, wave + 1]
    )
    return selection.select_top_k_in_groups(
        queries, batch["partner_ids"], targets, members, probe_mask, depths, floors
    )
