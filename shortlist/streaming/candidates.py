"""Update each user's candidates as new ratings arrive, without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shortlist.operators.events import filter_complete_events
from shortlist.operators.retrieval import Retriever
from shortlist.operators.splits import (
    read_user_interactions,
    count_interactions,
    history_table,
)
from shortlist.sources.stored_table import StoredTable
from shortlist.streaming.batches import Run


def candidate_table(spark: SparkSession, folder: str) -> StoredTable:
    schema = (
        "user_id long, user_act long, item_ids array<long>, als_scores array<double>"
    )
    return StoredTable(spark, f"{folder}/candidates", ["user_id"], schema)


def track_candidates(
    ratings_df: DataFrame, retriever: Retriever, folder: str, run: Run, depth: int = 50
) -> StreamingQuery:
    """Rerun ALS fold-in on the full history of each micro-batch's users and upsert their candidates.

    History is stored in a table rather than streaming state, as one user's may not fit in a task.
    """
    history = history_table(ratings_df.sparkSession, f"{folder}/history")
    candidates = candidate_table(ratings_df.sparkSession, folder)

    def refresh_candidates(events_df: DataFrame, label: str) -> None:
        history.apply(count_interactions(events_df), label)
        candidates.apply(
            retriever.candidates(read_user_interactions(history, events_df), depth),
            label,
        )

    return run.start(
        filter_complete_events(ratings_df).select("user_id", "item_id"),
        refresh_candidates,
    )
