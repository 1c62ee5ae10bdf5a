"""Solve for one side of the retrieval model while holding the other side's vectors fixed.

This implements both fold-in and each half of an alternating least squares (ALS) iteration.
Interactions are ``id, partner_id, strength`` with one row per pair. The result has one row per id:
``events`` (its total strength), ``partners`` (how many of its partners have a vector), ``factors``
and the three loss terms ``seen_loss``, ``unseen_loss`` and ``penalty``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from shortlist import settings, workers
from shortlist.kernels import least_squares as kernel
from shortlist.kernels.arrays import from_matrix, parent_indices, to_matrix, to_ragged
from shortlist.kernels.resident import VectorIndex
from shortlist.operators.skew import lookup_join, repartition_by_keys
from shortlist.operators.vectors import (
    RoutedLists,
    VectorStep,
    VectorTable,
    vector_capacity,
)
from shortlist.sources.scratch import materialize, register_cleanup

SOLUTION_SCHEMA = "partners long, factors array<double>, seen_loss double, unseen_loss double, penalty double"


def key_by_user(interactions: DataFrame) -> DataFrame:
    return interactions.selectExpr("user_id AS id", "item_id AS partner_id", "strength")


def key_by_item(interactions: DataFrame) -> DataFrame:
    return interactions.selectExpr("item_id AS id", "user_id AS partner_id", "strength")


def fold_in(
    interactions: DataFrame, fixed: VectorTable, regularisation: float
) -> DataFrame:
    """Solve once for each id in ``interactions``. Partners without a vector are ignored."""
    if guarantees_bounded_histories(fixed):
        return solve_step(regularisation).with_broadcast(
            pack_bounded_histories(interactions, fixed), fixed
        )
    return ChunkedHistories(interactions, fixed.width, fixed.count).solve(
        fixed, regularisation
    )


def guarantees_bounded_histories(fixed: VectorTable) -> bool:
    """Return whether ``fixed`` is small enough to broadcast and to cap histories at one block."""
    return fixed.fits and fixed.count <= settings.block_rows(fixed.rows.sparkSession)


def pack_bounded_histories(interactions: DataFrame, fixed: VectorTable) -> DataFrame:
    """Pack interactions into ``id, events, partner_ids, strengths``.

    ``fixed`` must satisfy ``guarantees_bounded_histories``, so that its row count bounds each
    history. The number of partners missing from it is unbounded, so they are pre-aggregated into
    one row per id before the shuffle.
    """
    fixed_ids = broadcast(fixed.rows.select(col("id").alias("partner_id")))
    matched = interactions.join(fixed_ids, "partner_id", "left_semi")
    unmatched_by_id = interactions.join(fixed_ids, "partner_id", "left_anti").groupBy(
        "id"
    )
    unmatched_totals = unmatched_by_id.agg(F.sum("strength").alias("strength"))
    return pack_histories(
        repartition_by_keys(
            matched.unionByName(unmatched_totals, allowMissingColumns=True), "id"
        ),
        ["id"],
    )


def solve_step(
    regularisation: float,
    gram: np.ndarray | None = None,
    keeps: Sequence[str] = ("id", "events"),
) -> VectorStep:
    """Build a step that solves packed histories.

    If ``gram`` is omitted, the worker's local vectors must be the entire fixed table.
    """

    def solve(batch: pa.RecordBatch, fixed: VectorIndex) -> dict[str, object]:
        full_gram = fixed.gram if gram is None else gram
        histories = _unpack_histories(batch, fixed)
        return _solution_columns(
            kernel.solve_histories(*histories, fixed.stored, full_gram, regularisation)
        )

    return VectorStep(solve, SOLUTION_SCHEMA, keeps)


class ChunkedHistories:
    """Histories of any length, partitioned for joining with up to ``partners`` partner vectors.

    Long histories are split by partner hash into chunks of at most about one block. They all use
    the same hash buckets and matching chunks are co-located, so a partner's vector is shuffled once
    for many histories. Each chunk is reduced to its moments locally, and the moments are summed per
    id. With ``reuse`` the layout is cached, so later solves do not reshuffle the histories.
    """

    def __init__(
        self, interactions: DataFrame, width: int, partners: int, reuse: bool = False
    ):
        spark = interactions.sparkSession
        self._reuse = reuse
        self._fits = partners <= vector_capacity(spark, width)
        max_length = settings.block_rows(spark)
        num_chunks = -(
            -max(partners, 1) // min(max_length, vector_capacity(spark, width))
        )
        if not self._fits:
            # Above this length, a history's moments are smaller than its partners' vectors.
            max_length = min(
                max_length, num_chunks * _moment_bytes(width) // (2 * width)
            )
        history_lengths = interactions.groupBy("id").count()
        is_long = col("count") > max_length
        total_rows, num_long_ids = history_lengths.agg(
            F.sum("count"), count_if(is_long)
        ).first()
        self._blocks = settings.block_count(spark, total_rows or 0)
        self._long = None
        if num_long_ids:
            long_ids = materialize(history_lengths.filter(is_long), "long-histories")
            num_long_rows = long_ids.agg(F.sum("count")).first()[0]
            chunk_bytes = (
                num_long_ids * _moment_bytes(width) + 16 * num_long_rows // num_chunks
            )
            blocks_per_chunk = -(-chunk_bytes // settings.broadcast_bytes(spark))
            block_id = col("piece") * blocks_per_chunk + pmod(
                xxhash64("id"), lit(blocks_per_chunk)
            )
            long_interactions = lookup_join(interactions, long_ids, "id", "left_semi")
            self._long = self._lay_out(
                long_interactions.withColumn(
                    "piece", pmod(xxhash64("partner_id"), lit(num_chunks))
                ),
                ["id", "piece"],
                lambda histories: RoutedLists.in_blocks(
                    materialize(histories, "pieces"), block_id, "partner_ids"
                ),
            )
            interactions = lookup_join(interactions, long_ids, "id", "left_anti")
        self._whole = self._lay_out(
            interactions,
            ["id"],
            lambda histories: RoutedLists.lay_out(
                histories, ["id"], "partner_ids", width
            ),
        )

    def solve(self, fixed: VectorTable, regularisation: float) -> DataFrame:
        gram = None if self._fits and not self._long else fixed.gram
        short_solutions = self._whole(solve_step(regularisation, gram), fixed)
        if not self._long:
            return short_solutions

        def solve_long_histories(batch: pa.RecordBatch) -> pa.RecordBatch:
            summed_moments = to_matrix(batch["moments"], 2 * (len(gram) + 1) ** 2)
            solution = _solution_columns(
                kernel.solve_from_moments(summed_moments, gram, regularisation)
            )
            return pa.record_batch(
                {"id": batch["id"], "events": batch["events"], **solution}
            )

        moments = sum_moments(self._long(MOMENTS_STEP, fixed))
        return short_solutions.union(
            workers.map_batches(
                moments,
                solve_long_histories,
                f"id long, events long, {SOLUTION_SCHEMA}",
            )
        )

    def _lay_out(
        self,
        interactions: DataFrame,
        keys: Sequence[str],
        route: Callable[[DataFrame], RoutedLists],
    ) -> Callable[[VectorStep, VectorTable], DataFrame]:
        histories = pack_histories(interactions.repartition(self._blocks, *keys), keys)
        if not self._fits:
            layout = route(histories)
            return (layout.cached() if self._reuse else layout).apply
        if self._reuse:
            register_cleanup(histories.persist().unpersist)
        return lambda step, fixed: step.with_broadcast(histories, fixed)


def sum_moments(chunks: DataFrame) -> DataFrame:
    """Sum ``events`` and ``moments`` per ``id``, keeping only one batch of chunks in memory."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for key, group in groupby(rows, itemgetter(0)):
            events, moments = 0, 0.0
            for _, chunk_events, chunk_moments in group:
                events = events + chunk_events.as_py()
                moments = moments + chunk_moments.values.to_numpy()
            yield pa.record_batch(
                {"id": [key], "events": [events], "moments": [moments]}
            )

    sorted_chunks = repartition_by_keys(
        chunks.select("id", "events", "moments"), "id"
    ).sortWithinPartitions("id")
    return workers.map_partitions(
        sorted_chunks, sum_partition, "id long, events long, moments array<double>"
    )


def iter_histories(
    batch: pa.RecordBatch, fixed: VectorIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over packed histories as (partner positions in ``fixed``, strengths) pairs."""
    lengths, *columns = _unpack_histories(batch, fixed)
    return zip(*(np.split(values, np.cumsum(lengths)[:-1]) for values in columns))


def pack_histories(interactions: DataFrame, keys: Sequence[str]) -> DataFrame:
    interaction = when(isnotnull("partner_id"), struct("partner_id", "strength"))
    history = collect_list(interaction)
    packed = interactions.groupBy(*keys).agg(
        F.sum("strength").alias("events"), history.alias("history")
    )
    return packed.selectExpr(
        *keys,
        "events",
        "history.partner_id AS partner_ids",
        "history.strength AS strengths",
    )


def _unpack_histories(
    batch: pa.RecordBatch, fixed: VectorIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ragged lengths, vector positions and strengths for partners that have a vector.

    Partners are sorted by id so that floating-point rounding does not depend on input row order.
    """
    lengths, partner_ids = to_ragged(batch["partner_ids"])
    has_vector, positions = fixed.locate(partner_ids)
    strengths = to_ragged(batch["strengths"])[1][has_vector].astype(np.float64)
    row_indices = parent_indices(lengths)[has_vector]
    order = np.argsort(row_indices * len(fixed.ids) + positions)
    return (
        np.bincount(row_indices, minlength=len(lengths)),
        positions[order],
        strengths[order],
    )


def _solution_columns(solution: kernel.Solution) -> dict[str, object]:
    return {**solution._asdict(), "factors": from_matrix(solution.factors)}


def _moment_bytes(width: int) -> int:
    return 16 * (width + 1) ** 2


def _reduce(batch: pa.RecordBatch, fixed: VectorIndex) -> dict[str, object]:
    moments = [
        kernel.compute_history_moments(fixed.at(positions), strengths)
        for positions, strengths in iter_histories(batch, fixed)
    ]
    return {"moments": pa.array(moments, pa.list_(pa.float64()))}


MOMENTS_STEP = VectorStep(_reduce, "moments array<double>", ["id", "events"])
