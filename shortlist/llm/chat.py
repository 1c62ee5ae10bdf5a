"""Build chat training examples from multi-speaker dialogues, one per participant."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    least,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from shortlist.functions.columns import evaluate_once, floor_div
from shortlist.llm.documents import materialize, sanitize_text
from shortlist.operators.ordering import count_before
from shortlist.operators.skew import disable_broadcast, repeat_rows, salted_join

SYSTEM_SPEAKER = "system"
UNKNOWN_SPEAKER = "unknown"
# When sizing parts, a turn's weight increases by one for every TURN_BYTES bytes of text.
TURN_BYTES = 2**14
PART_KEY = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``opener``, header, newline, text, ``closer``, newline."""

    opener: str = "<|im_start|>"
    closer: str = "<|im_end|>"
    own_header: str = "assistant"
    other_header: str = "user name="

    def defused(self, text: Column) -> Column:
        """Escape markers in ``text`` by inserting a space, to prevent message injection."""
        markers = (self.opener, self.closer)
        pattern = "|".join(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
        )
        return regexp_replace(text, pattern, "$0 ")


def render_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
) -> DataFrame:
    """Render each dialogue once per participant, who is the assistant while others are named users.

    ``turns`` has ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``. The
    result has ``conv_id``, ``participant``, ``n_turns``, the rendered ``text`` and two masks:
    ``turn_mask`` flags the participant's messages, and ``loss_spans`` gives the character ranges
    to train on, from ``begin`` to ``end`` (exclusive): each such message's text and closing marker.
    The ``system`` speaker keeps its role and is not treated as a participant.

    Each rendering is split into ``n_parts`` rows so that no task holds an entire long dialogue.
    Concatenating them in ``part`` order reproduces the full text and masks exactly: spans are
    relative to the start of the dialogue, and ``offset`` is where the row's own text begins.

    Turns are ordered by number (nulls first), then by speaker and text. Duplicate rows are removed.
    A null or blank speaker becomes ``unknown``, a null text is treated as empty, and texts are
    never truncated. Rows with a null ``conv_id`` are dropped, other columns are ignored, and empty
    input gives empty output.
    """
    speaker_name = trim(regexp_replace(sanitize_text(speaker_col), r"\s+", " "))
    turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        when(speaker_name == "", UNKNOWN_SPEAKER)
        .otherwise(template.defused(speaker_name))
        .alias("speaker"),
        template.defused(sanitize_text()).alias("text"),
    )
    weight = least(
        expr(f"1 + octet_length(text) div {TURN_BYTES}"), lit(turns_per_part)
    )
    sizes = turns.groupBy("conv_id").agg(F.sum(weight).alias("size"))
    long_ids = materialize(
        sizes.filter(col("size") > turns_per_part).drop("size"), "long-dialogues"
    )
    views = _build_single_part_views(turns.join(long_ids, "conv_id", "left_anti"))
    if not long_ids.isEmpty():
        long_turns = materialize(
            turns.join(long_ids, "conv_id", "left_semi").distinct(), "long-turns"
        )
        with_positions = count_before(
            long_turns, ["conv_id"], ["turn", "speaker", "text"], "place", weight
        )
        parts = with_positions.withColumn(
            "part", floor_div(col("place"), turns_per_part)
        )
        parts = materialize(
            parts.groupBy(*PART_KEY).agg(_collect_sorted_turns()), "parts"
        )
        views = views.unionByName(_build_multipart_views(parts, template))
    return views.withColumn("messages", _render_messages(template)).select(
        "conv_id",
        "participant",
        "part",
        "n_parts",
        "offset",
        size("turns").alias("n_turns"),
        array_join("messages.text", "").alias("text"),
        col("messages.is_own").alias("turn_mask"),
        _compute_loss_spans(col("messages"), col("offset"), template).alias(
            "loss_spans"
        ),
    )


def _collect_sorted_turns() -> Column:
    return sort_array(collect_set(struct("turn", "speaker", "text"))).alias("turns")


def _explode_participants() -> Column:
    return explode(array_remove(array_distinct("turns.speaker"), SYSTEM_SPEAKER)).alias(
        "participant"
    )


def _build_single_part_views(turns: DataFrame) -> DataFrame:
    views = (
        turns.groupBy("conv_id")
        .agg(_collect_sorted_turns())
        .select("*", _explode_participants())
    )
    return views.selectExpr("*", "0L AS part", "1L AS n_parts", "0L AS offset")


def _build_multipart_views(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one row per dialogue part and participant, with its character offset."""
    part_counts = parts.groupBy("conv_id").agg(count("*").alias("n_parts"))
    participants = (
        parts.select("conv_id", _explode_participants())
        .distinct()
        .join(part_counts, "conv_id")
    )
    views = repeat_rows(participants.withColumn("copies", col("n_parts")), "copies")
    views = materialize(views.withColumnRenamed("copy_no", "part"), "views")

    def join_turns(df: DataFrame) -> DataFrame:
        return salted_join(
            df, disable_broadcast(parts), PART_KEY, xxhash64("participant")
        )

    length = F.length(array_join(_render_messages(template)["text"], ""))
    with_lengths = materialize(
        join_turns(views).withColumn("length", length).drop("turns"), "lengths"
    )
    with_offsets = count_before(
        with_lengths, ["conv_id", "participant"], ["part"], "offset", col("length")
    )
    return join_turns(materialize(with_offsets.drop("length"), "offsets"))


def _render_messages(template: ChatTemplate) -> Column:
    return transform(
        "turns", lambda turn: _render_message(turn, col("participant"), template)
    )


def _render_message(
    turn: Column, participant: Column, template: ChatTemplate
) -> Column:
    is_own = turn["speaker"] == participant
    header = (
        when(is_own, template.own_header)
        .when(turn["speaker"] == SYSTEM_SPEAKER, SYSTEM_SPEAKER)
        .otherwise(concat(lit(template.other_header), turn["speaker"]))
    )
    parts = [
        lit(template.opener),
        header,
        lit("\n"),
        turn["text"],
        lit(f"{template.closer}\n"),
    ]
    return struct(concat(*parts).alias("text"), is_own.alias("is_own"))


def _compute_loss_spans(
    messages: Column, offset: Column, template: ChatTemplate
) -> Column:
    prefix_length = len(f"{template.opener}{template.own_header}\n")

    def accumulate_spans(acc: Column, message: Column) -> Column:
        def build_next_state(message_end: Column) -> Column:
            span = struct(
                (acc["at"] + prefix_length).alias("begin"),
                (message_end - 1).alias("end"),
            )
            spans = when(message["is_own"], array_append(acc["spans"], span))
            return struct(
                message_end.alias("at"), spans.otherwise(acc["spans"]).alias("spans")
            )

        return evaluate_once(acc["at"] + F.length(message["text"]), build_next_state)

    empty_spans = array().cast("array<struct<begin: long, end: long>>")
    initial_state = struct(offset.alias("at"), empty_spans.alias("spans"))
    return aggregate(messages, initial_state, accumulate_spans)["spans"]
