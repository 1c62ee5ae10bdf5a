"""Retrieval from item vectors: user vectors, candidates, audiences and nearest neighbours."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sqrt, transform

from shortlist.functions.columns import evaluate_once
from shortlist.functions.vectors import is_non_zero, squared_norm
from shortlist.kernels.arrays import from_ragged, parent_indices, to_matrix, to_ragged
from shortlist.kernels.resident import VectorIndex
from shortlist.models.retrieval import AlsParams, RetrievalModel
from shortlist.operators.clustered_search import ClusteredIndex
from shortlist.operators.least_squares import (
    guarantees_bounded_histories,
    fold_in,
    pack_bounded_histories,
    key_by_item,
    solve_step,
    key_by_user,
)
from shortlist.operators.lists import explode_ranked, exclude_seen_items
from shortlist.operators.reranking import Reranker
from shortlist.operators.search import (
    build_index,
    results_fit_in_memory,
    search_with_broadcast_queries,
    nearest_step,
)
from shortlist.operators.skew import lookup_join, disable_broadcast, repartition_by_keys
from shortlist.operators.splits import Splits
from shortlist.operators.vectors import VectorStep, VectorTable, apply_to_lists
from shortlist.sources.scratch import materialize, lazy_in_scope

TIE_DECIMALS = 9
CANDIDATE_COLUMN_MAPPING = {
    "id": "user_id",
    "events": "user_act",
    "target_ids": "item_ids",
    "scores": "als_scores",
}


def explode_candidates(candidates: DataFrame) -> DataFrame:
    """Explode candidate lists into ``user_id, rank_no, item_id, als_score`` rows."""
    return explode_ranked(
        candidates, "user_id", item_id="item_ids", als_score="als_scores"
    )


class Retriever:
    """Retrieves from item vectors loaded once, folding in users from their current interactions."""

    def __init__(
        self, item_vectors: DataFrame, regularisation: float = AlsParams.regularisation
    ):
        self.items = VectorTable.load(item_vectors, "item_id", AlsParams.n_factors)
        self.regularisation = regularisation
        self._index = lazy_in_scope(partial(build_index, self.items))

    @classmethod
    def of_model(cls, model: RetrievalModel) -> Retriever:
        return cls(model.items, model.params.regularisation)

    def user_vectors(self, interactions: DataFrame) -> DataFrame:
        """Return ``user_id, user_act, history_items, factors`` and each user's three loss terms."""
        column_mapping = {
            "id": "user_id",
            "events": "user_act",
            "partners": "history_items",
        }
        return self._fold_in(interactions).withColumnsRenamed(column_mapping)

    def candidates(
        self,
        interactions: DataFrame,
        depth: int,
        user_depths: DataFrame | None = None,
        user_attributes: DataFrame | None = None,
        reranker: Reranker | None = None,
    ) -> DataFrame:
        """Return each user's top unseen items as ``user_id, user_act, item_ids, als_scores``.

        ``user_depths`` (``user_id, depth``) restricts retrieval to those users, each with their
        own depth of at most ``depth``. ``user_attributes`` has one row per ``user_id`` and is
        joined before retrieval to avoid a join on the candidate lists.

        With a ``reranker``, the output matches that of its ``rerank`` method. Where possible,
        re-ranking is fused with the search, so a worker handles a few lists at a time instead of
        receiving a whole batch of them.
        """
        if user_depths is not None:
            interactions = lookup_join(
                interactions, user_depths, "user_id", "left_semi"
            )
        passthrough_cols = [
            "events",
            *(
                []
                if user_attributes is None
                else user_attributes.drop("user_id").columns
            ),
        ]

        def enrich_users(users: DataFrame) -> DataFrame:
            for table in (user_depths, user_attributes):
                if table is not None:
                    users = users.join(
                        table.withColumnRenamed("user_id", "id"), "id", "left"
                    )
            return users

        if guarantees_bounded_histories(self.items):
            # A history provides both the user vector and the exclusions, so one shuffle is enough.
            histories = enrich_users(
                pack_bounded_histories(key_by_user(interactions), self.items)
            )
            fold_in_step = solve_step(self.regularisation, keeps=histories.columns)
            step = fold_in_step.then(
                nearest_step(depth, None, ["id", *passthrough_cols])
            )
            if reranker and (rerank_step := reranker.in_passing()):
                step = step.then(_adapt_to_search_output(rerank_step, step.keeps))
                reranker = None
            hits = step.with_broadcast(histories, self.items)
        else:
            users = enrich_users(self._fold_in(interactions))
            hits = self._index().nearest(
                users, key_by_user(interactions), depth, keep=passthrough_cols
            )
        lists = hits.withColumnsRenamed(CANDIDATE_COLUMN_MAPPING)
        if reranker is None:
            return lists
        return reranker.rerank(lists, ["user_id", "user_act", *passthrough_cols[1:]])

    def approximate_candidates(
        self, interactions: DataFrame, depth: int, recall: float = 0.95
    ) -> DataFrame:
        """Return ``user_id, item_ids, als_scores``, scoring only part of the catalog per user."""
        if self.items.count <= depth:
            return self.candidates(interactions, depth).drop("user_act")
        index = ClusteredIndex(self.items, self._index())
        hits = index.nearest(
            self._fold_in(interactions), key_by_user(interactions), depth, recall
        )
        return hits.withColumnsRenamed(CANDIDATE_COLUMN_MAPPING)

    def score_lists(
        self, lists: DataFrame, interactions: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Add ``user_act`` and ``als_scores`` to the lists of known users.

        An item without a vector scores 0.
        """

        def score_batch(batch: pa.RecordBatch, items: VectorIndex) -> dict[str, object]:
            lengths, item_ids = to_ragged(batch["item_ids"])
            found, positions = items.locate(item_ids)
            user_factors = to_matrix(batch["factors"], items.width)
            scores = np.zeros(len(item_ids))
            scores[found] = items.score_pairs(
                user_factors, parent_indices(lengths)[found], positions
            )
            return {"als_scores": from_ragged(lengths, scores)}

        users = self.user_vectors(interactions).select("user_id", "user_act", "factors")
        known_user_lists = lookup_join(
            lists, disable_broadcast(users), "user_id", "inner"
        )
        step = VectorStep(
            score_batch, "als_scores array<double>", [*lists.columns, "user_act"]
        )
        return apply_to_lists(step, known_user_lists, key, "item_ids", self.items)

    def holdout_ranks(self, splits: Splits) -> DataFrame:
        """Return each known user's held-out items with their ``rank_no`` among ``eligible`` items.

        The rank is null for an item that has no vector or that the user has already seen.
        """
        key = ["split_name", "id"]
        users = materialize(self._fold_in(splits.cells), "users")
        item_vectors = self.items.rows.selectExpr(
            "id AS item_id", "factors AS mark_factors"
        )
        holdout_vectors = lookup_join(
            exclude_seen_items(splits.holdouts, splits),
            item_vectors,
            "item_id",
            "inner",
        )
        holdout_vectors = holdout_vectors.withColumnsRenamed(
            {"user_id": "id", "item_id": "mark_id"}
        )
        queries = users.join(disable_broadcast(holdout_vectors), "id")
        higher_ranked_counts = self._index().count_ahead(
            queries, key_by_user(splits.cells), key
        )
        holdouts = splits.holdouts.withColumnRenamed("user_id", "id")
        return (
            holdouts.join(users.select("id", "partners"), "id")
            .join(higher_ranked_counts, key, "left")
            .select(
                "split_name",
                col("id").alias("user_id"),
                "item_id",
                (self.items.count - col("partners")).alias("eligible"),
                (col("ahead") + 1).alias("rank_no"),
            )
        )

    def new_item_vectors(self, interactions: DataFrame) -> DataFrame:
        """Return ``item_id, raters, factors`` for rated items that have no vector yet."""
        new_item_interactions = lookup_join(
            key_by_item(interactions), self.items.rows.select("id"), "id", "left_anti"
        )
        new_vectors = fold_in(
            new_item_interactions, self._user_table(interactions), self.regularisation
        )
        return new_vectors.selectExpr("id AS item_id", "partners AS raters", "factors")

    def audiences(self, interactions: DataFrame, size: int) -> DataFrame:
        """Return ``item_id, rank_no, user_id, als_score`` for each item's top users who haven't seen it."""
        if guarantees_bounded_histories(self.items) and results_fit_in_memory(
            self.items, size
        ):
            fold_in_step = solve_step(self.regularisation, keeps=["id", "partner_ids"])
            user_vectors = fold_in_step.with_broadcast(
                pack_bounded_histories(key_by_user(interactions), self.items),
                self.items,
            )
            users = user_vectors.select("id", "factors", "partner_ids")
            return search_with_broadcast_queries(
                self.items, users, size, TIE_DECIMALS
            ).selectExpr(
                "id AS item_id", "rank_no", "target_id AS user_id", "score AS als_score"
            )
        index = build_index(self._user_table(interactions))
        hits = index.nearest(
            self.items.rows, key_by_item(interactions), size, TIE_DECIMALS
        )
        lists = hits.withColumnRenamed("id", "item_id")
        return explode_ranked(
            lists, "item_id", user_id="target_ids", als_score="scores"
        )

    def _fold_in(self, interactions: DataFrame) -> DataFrame:
        return fold_in(key_by_user(interactions), self.items, self.regularisation)

    def _user_table(self, interactions: DataFrame) -> VectorTable:
        return VectorTable.load(
            materialize(self._fold_in(interactions).select("id", "factors"), "users")
        )


def _adapt_to_search_output(step: VectorStep, keeps: Sequence[str]) -> VectorStep:
    """Wrap a candidate-list step so that it accepts the column names of search output."""

    def compute(hits: pa.RecordBatch, items: VectorIndex) -> dict[str, object]:
        result = step(hits.rename_columns(CANDIDATE_COLUMN_MAPPING), items)
        return dict(zip(result.schema.names, result.columns))

    return VectorStep(compute, step.adds, keeps)


def candidates_from_fitted_vectors(
    model: RetrievalModel,
    interactions: DataFrame,
    depth: int,
    user_attributes: DataFrame | None = None,
) -> DataFrame:
    """Return ``user_id, item_ids, als_scores`` using the fitted user vectors, without folding in.

    ``user_attributes`` is joined before retrieval, as in ``Retriever.candidates``.
    """
    index = build_index(VectorTable.load(model.items, "item_id"))
    users = model.users.withColumnRenamed("user_id", "id")
    passthrough_cols = []
    if user_attributes is not None:
        users = repartition_by_keys(users, "id").join(
            user_attributes.withColumnRenamed("user_id", "id"), "id", "left"
        )
        passthrough_cols = user_attributes.drop("user_id").columns
    hits = index.nearest(users, key_by_user(interactions), depth, keep=passthrough_cols)
    return hits.withColumnsRenamed(CANDIDATE_COLUMN_MAPPING)


def item_neighbours(item_vectors: DataFrame, k: int) -> DataFrame:
    """Return each item's ``k`` nearest neighbours as ``item_id, rank_no, neighbour_id, cosine``.

    Zero vectors are excluded because their cosine similarity is undefined.
    """
    unit_factors = evaluate_once(
        sqrt(squared_norm("factors")),
        lambda norm: transform("factors", lambda x: x / norm),
    )
    normalized = item_vectors.filter(is_non_zero("factors")).withColumn(
        "factors", unit_factors
    )
    unit_vectors = VectorTable.load(normalized, "item_id")
    self_pairs = unit_vectors.rows.selectExpr("id", "id AS partner_id")
    hits = build_index(unit_vectors).nearest(
        unit_vectors.rows, self_pairs, k, TIE_DECIMALS
    )
    lists = hits.withColumnRenamed("id", "item_id")
    return explode_ranked(lists, "item_id", neighbour_id="target_ids", cosine="scores")
