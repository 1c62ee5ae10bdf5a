"""Re-rank candidate lists with the ranker, computing features on the fly.

Each list stays in a single row. Item features are stored as a vector table, so they are
distributed to tasks by broadcast or block routing, just like item factors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr

from shortlist import workers
from shortlist.functions.columns import array_literal
from shortlist.functions.genres import GENRE_PREFIX, split_genres, multi_hot_encode
from shortlist.kernels.arrays import (
    from_ragged,
    positions_in_list,
    argsort_within_lists,
    to_ragged,
)
from shortlist.kernels.forest import Forest
from shortlist.kernels.resident import VectorIndex
from shortlist.models.ranker import Ranker
from shortlist.operators.vectors import VectorStep, VectorTable, apply_to_lists
from shortlist.sources.scratch import materialize

RERANKED_SCHEMA = "item_ids array<long>, als_scores array<double>, preds array<double>, places array<int>"


def item_feature_names(features: Sequence[str]) -> list[str]:
    return ["item_pop", *(name for name in features if name.startswith(GENRE_PREFIX))]


def item_features(
    popularity: DataFrame, catalog: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return ``item_id, factors``, the ``item_feature_names`` values of items in either input."""
    genres = [
        name.removeprefix(GENRE_PREFIX) for name in item_feature_names(features)[1:]
    ]
    tokens = catalog.select("item_id", split_genres().alias("tokens"))
    genre_flags = multi_hot_encode(
        col("tokens"), array_literal(genres, "array<string>")
    )
    feature_vector = concat(
        expr("array(double(coalesce(item_pop, 0)))"), genre_flags.cast("array<double>")
    )
    return popularity.join(tokens, "item_id", "full").select(
        "item_id", feature_vector.alias("factors")
    )


class Reranker:
    """Re-ranks candidate lists using a ranker and item features that are loaded once."""

    def __init__(self, ranker: Ranker, popularity: DataFrame, catalog: DataFrame):
        self.features = list(ranker.features)
        feature_table = materialize(
            item_features(popularity, catalog, self.features), "item-features"
        )
        self._items = VectorTable.load(feature_table, "item_id")
        self._forest = workers.share(
            feature_table.sparkSession, Forest(ranker.trees, self.features)
        )

    def rerank(
        self, lists: DataFrame, key: Sequence[str], k: int | None = None
    ) -> DataFrame:
        """Order ``item_ids`` by score descending, then id, and keep the first ``k`` if given.

        ``lists`` must contain the ``key`` columns and ``user_act, item_ids, als_scores``. The
        result adds ``preds`` and ``places``, each item's 1-based position in the input list.
        """
        input_df = lists.select(
            *dict.fromkeys([*key, "user_act", "item_ids", "als_scores"])
        )
        return apply_to_lists(
            self._step(key, k), input_df, key, "item_ids", self._items
        )

    def in_passing(self) -> VectorStep | None:
        """Return ``rerank`` as a chainable step that uses broadcast item features.

        Returns ``None`` if the item features do not fit in a worker's memory.
        """
        if not self._items.fits:
            return None
        step = self._step([], None)
        broadcast_items = self._items.shared
        return replace(
            step, compute=lambda batch, _: step.compute(batch, broadcast_items.value)
        )

    def _step(self, key: Sequence[str], k: int | None) -> VectorStep:
        forest, features = self._forest, self.features
        item_feature_cols = item_feature_names(features)

        def rerank_batch(
            batch: pa.RecordBatch, items: VectorIndex
        ) -> dict[str, object]:
            lengths, item_ids = to_ragged(batch["item_ids"])
            als_scores = to_ragged(batch["als_scores"])[1]
            num_candidates = len(item_ids)
            columns = dict(zip(item_feature_cols, items.columns_for(item_ids)))
            columns["als_score"] = als_scores
            columns["user_act"] = np.repeat(batch["user_act"].to_numpy(), lengths)
            zeros = np.zeros(num_candidates)
            preds = forest.value.scores(
                [columns.get(name, zeros) for name in features], num_candidates
            )
            positions, sort_indices = positions_in_list(lengths), argsort_within_lists(
                lengths, -preds, item_ids
            )
            if k is not None:
                sort_indices, lengths = sort_indices[positions < k], np.minimum(
                    lengths, k
                )
            arrays = {
                "item_ids": item_ids,
                "als_scores": als_scores,
                "preds": preds,
                "places": positions.astype(np.int32) + 1,
            }
            return {
                name: from_ragged(lengths, values[sort_indices])
                for name, values in arrays.items()
            }

        return VectorStep(rerank_batch, RERANKED_SCHEMA, key, sized_by="item_ids")
