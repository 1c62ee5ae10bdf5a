"""Backfill labelled ranker training examples from impressions, with point-in-time features.

List entries and events are merged into per-item and per-user timelines, which avoids joining each
list to its full history. Long timelines are split into segments (the ``stretch`` column), each
initialized with the cumulative moments of earlier segments. Entries carry their columns through
every stage, so results never need to be joined back.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    expr,
    inline,
    isnull,
    posexplode,
    sort_array,
    struct,
)

from shortlist import settings
from shortlist.kernels.arrays import from_ragged, to_ragged
from shortlist.kernels.resident import VectorIndex
from shortlist.operators.events import filter_complete_events
from shortlist.operators.features import GenreEncoding
from shortlist.operators.hits import ratings_by_day, impressions_by_day, attribute_hits
from shortlist.operators.lists import collect_in_order, list_entries
from shortlist.operators.ordering import count_before
from shortlist.operators.retrieval import Retriever
from shortlist.operators.skew import lookup_join, disable_broadcast, repartition_by_keys
from shortlist.operators.vectors import VectorStep, apply_to_lists
from shortlist.sources.scratch import materialize

MAX_EPOCH_SECONDS = (2**63 - 1) // 10**6
ENTRY_KEY = ["list_id", "item_id"]
ENTRY_COLUMNS = [*ENTRY_KEY, "entry_no", "label", "item_pop"]


def build_point_in_time_examples(
    lists: DataFrame, event_log: DataFrame, genres: GenreEncoding, retriever: Retriever
) -> DataFrame:
    """Return one row per list and distinct item, labelled 1 if the user rated it within a day.

    ``item_pop``, ``user_act`` and the user vector behind ``als_score`` are computed only from
    events that were both rated and loaded before the list was shown.
    """
    impressions = lists.filter("user_id IS NOT NULL").selectExpr(
        "list_id", "user_id", "item_ids", "unix_micros(shown_at) AS at"
    )
    hits = attribute_hits(
        impressions_by_day(lists), ratings_by_day(event_log)
    ).selectExpr(*ENTRY_KEY, "1L AS label")
    grouped_entries = repartition_by_keys(
        list_entries(impressions), *ENTRY_KEY
    ).groupBy(*ENTRY_KEY, "user_id", "at")
    labelled = grouped_entries.agg(expr("min(entry_no) entry_no")).join(
        hits.distinct(), ENTRY_KEY, "left"
    )
    entries = materialize(labelled.fillna(0, ["label"]), "entries")
    rated_micros_sql = f"1000000 * least(greatest(rated_at, -{MAX_EPOCH_SECONDS}), {MAX_EPOCH_SECONDS})"
    events = filter_complete_events(event_log).selectExpr(
        "user_id",
        "item_id",
        f"greatest({rated_micros_sql}, unix_micros(loaded_at)) AS at",
    )

    timeline = entries.unionByName(events.drop("user_id"), allowMissingColumns=True)
    with_popularity = count_before(
        timeline, ["item_id"], ["at"], "item_pop", isnull("entry_no")
    )
    segments = _build_timeline_segments(
        with_popularity.filter("list_id IS NOT NULL"),
        _filter_prior_events(impressions, events),
    )
    return genres.attach(_score_segments(segments, retriever)).select(
        *ENTRY_KEY,
        "user_id",
        "entry_no",
        "label",
        "als_score",
        "item_pop",
        "user_act",
        "genre_flags",
    )


def _filter_prior_events(impressions: DataFrame, events: DataFrame) -> DataFrame:
    """Return events before each user's latest impression, counting duplicates in ``repeats``."""
    latest_impressions = impressions.groupBy("user_id").agg(F.max("at").alias("last"))
    prior_events = lookup_join(events, latest_impressions, "user_id", "inner").filter(
        "at < last"
    )
    return materialize(
        prior_events.groupBy(*events.columns).agg(expr("count(1) repeats")), "events"
    )


def _score_segments(segments: DataFrame, retriever: Retriever) -> DataFrame:
    """Return the segments' list entries with ``als_score`` and ``user_act`` added."""
    segment_key = ["user_id", "stretch"]
    items = retriever.items
    predecessor_keys = segments.filter("stretch > 0").selectExpr(
        "user_id", "stretch - 1 AS stretch"
    )
    non_final_segments = segments.join(
        materialize(predecessor_keys, "followed"), segment_key, "left_semi"
    )
    moments_step = VectorStep(
        _compute_segment_moments, "moments array<double>", segment_key
    )
    running_sum = F.sum("value").over(
        Window.partitionBy("user_id", "entry").orderBy("stretch")
    )
    cumulative_moments = (
        apply_to_lists(moments_step, non_final_segments, segment_key, "item_id", items)
        .select(*segment_key, posexplode("moments").alias("entry", "value"))
        .withColumn("value", running_sum)
        .groupBy("user_id", (col("stretch") + 1).alias("stretch"))
        .agg(collect_in_order("entry", "value").alias("moments"))
    )
    moments = disable_broadcast(materialize(cumulative_moments, "moments"))
    with_moments = repartition_by_keys(segments, *segment_key).join(
        moments, segment_key, "left"
    )
    scoring_step = _scoring_step(items.gram, retriever.regularisation)
    scored = apply_to_lists(scoring_step, with_moments, segment_key, "item_id", items)
    exploded = scored.select(
        "user_id", inline(arrays_zip(*ENTRY_COLUMNS, "als_score", "user_act"))
    )
    return exploded.filter("entry_no IS NOT NULL")


def _build_timeline_segments(entries: DataFrame, events: DataFrame) -> DataFrame:
    """Split each user's timeline into segments of time-ordered parallel arrays.

    Each element is a list entry, an event count (``repeats``) or a flag marking a user's first
    interaction with an item (``debut``).
    """
    first_interactions = events.groupBy("user_id", "item_id").agg(
        F.min("at").alias("at"), expr("1L AS debut")
    )
    timeline = entries.select("user_id", "at", *ENTRY_COLUMNS)
    for event_df in (events, first_interactions):
        timeline = timeline.unionByName(event_df, allowMissingColumns=True)
    # On timestamp ties, sort entries first so simultaneous events don't leak into their features.
    timeline = timeline.withColumn("is_event", isnull("list_id"))
    timeline = materialize(timeline.fillna(0, ["list_id", "repeats", "debut"]), "steps")
    indexed = count_before(
        timeline, ["user_id"], ["at", "is_event", *ENTRY_KEY, "debut"], "place"
    )
    segment_id = expr(
        f"place div {settings.block_rows(entries.sparkSession)} AS stretch"
    )
    fields = [*ENTRY_COLUMNS, "repeats", "debut"]
    sorted_steps = sort_array(collect_list(struct("place", *fields))).alias("steps")
    segments = indexed.groupBy("user_id", segment_id).agg(sorted_steps)
    return materialize(
        segments.select("user_id", "stretch", *(f"steps.{name}" for name in fields)),
        "stretches",
    )


def _iter_timelines(
    batch: pa.RecordBatch, items: VectorIndex
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each segment's augmented item vectors ``[y, 1]``, ``repeats`` and ``debut`` flags.

    Items without a vector ``y`` get an all-zero row.
    """
    for item_ids, repeats, first_seen in zip(
        *(batch[name] for name in ("item_id", "repeats", "debut"))
    ):
        found, positions = items.locate(item_ids.values.to_numpy())
        augmented = np.zeros((len(found), items.width + 1))
        augmented[found, :-1], augmented[:, -1] = items.at(positions), found
        yield augmented, repeats.values.to_numpy(), first_seen.values.to_numpy()


def _compute_moments(
    augmented: np.ndarray, repeats: np.ndarray, first_seen: np.ndarray
) -> np.ndarray:
    """Return the ALS sufficient statistics ``[sum r y y', sum (1 + r) y]``, plus a final row with
    the event count in its first column and the distinct item count in its last."""
    moments = augmented.T @ (augmented * repeats[:, None])
    moments[:-1, -1] += first_seen @ augmented[:, :-1]
    moments[-1, [0, -1]] = repeats.sum(), first_seen @ augmented[:, -1]
    return moments


def _compute_segment_moments(
    batch: pa.RecordBatch, items: VectorIndex
) -> dict[str, object]:
    moments = [
        _compute_moments(*timeline).ravel()
        for timeline in _iter_timelines(batch, items)
    ]
    return {"moments": pa.array(moments, pa.list_(pa.float64()))}


def _scoring_step(gram: np.ndarray, regularisation: float) -> VectorStep:
    def score_batch(batch: pa.RecordBatch, items: VectorIndex) -> dict[str, object]:
        scores = []
        event_counts = []
        ridge = regularisation * np.eye(len(gram))
        for (augmented, repeats, first_seen), prior_moments in zip(
            _iter_timelines(batch, items), batch["moments"]
        ):
            moments = np.zeros((len(gram) + 1,) * 2)
            if prior_moments.is_valid:
                moments.flat = prior_moments.values.to_numpy()
            is_event = repeats + first_seen > 0
            for run in starmap(
                slice,
                pairwise([0, *np.flatnonzero(np.diff(is_event)) + 1, len(first_seen)]),
            ):
                user_vector = np.zeros(len(gram))
                if is_event[run.start]:
                    moments += _compute_moments(
                        augmented[run], repeats[run], first_seen[run]
                    )
                elif moments[-1, -1]:
                    user_vector = np.linalg.solve(
                        gram + moments[:-1, :-1] + moments[-1, -1] * ridge,
                        moments[:-1, -1],
                    )
                scores.append(augmented[run, :-1] @ user_vector)
                event_counts.append(int(moments[-1, 0]))
        lengths = to_ragged(batch["debut"])[0]
        return {
            "als_score": from_ragged(lengths, np.concatenate(scores)),
            "user_act": from_ragged(
                lengths, np.repeat(event_counts, list(map(len, scores)))
            ),
        }

    return VectorStep(
        score_batch,
        "als_score array<double>, user_act array<long>",
        ["user_id", *ENTRY_COLUMNS],
    )
