"""Scan documents for licence notices and SPDX tags, in one Aho-Corasick pass per text."""

from __future__ import annotations

import functools
import re
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shortlist.llm.documents import select_id_and_text, map_text_batches, to_utf8_bytes
from shortlist.llm.license_expressions import (
    STRICTNESS,
    LICENSE_CATEGORIES,
    UNKNOWN_STRICTNESS,
    Licence,
    evaluate,
)
from shortlist.llm.words import PUNCTUATION_SPLIT_TABLE, WordSpans

# Maps normalized notice phrases (lower case, no punctuation) to their licence family.
NOTICE_PHRASES = {
    "all rights reserved": "proprietary",
    "apache licence": "apache",
    "apache license": "apache",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public licence": "gpl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "isc license": "isc",
    "mit licence": "mit",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "open database license": "odbl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "this is free and unencumbered software": "unlicense",
}
# A licence named shortly after one of these phrases is classified as a grant, not a mention.
GRANT_PHRASES = (
    "available under",
    "distributed under",
    "licensed under",
    "released under",
    "terms of",
)
MAX_GRANT_DISTANCE_WORDS = 6
TAG_PHRASE = "spdx license identifier"
# A tag's expression ends at the end of the line, a comment terminator or the next tag.
TAG_EXPRESSION_PATTERN = re.compile(
    rb"[ \t]*:((?:[ \t()]|(?!spdx-)\w(?:[\w.:+-]*[\w+])?)*)", re.IGNORECASE
)
CONFIDENCE = {"tag": 1.0, "grant": 0.9, "mention": 0.5, "broken-tag": 0.25}

SCAN_SCHEMA = (
    "doc_id long, n_words long,"
    " findings array<struct<word: long, phrase: string, label: string, kind: string>>,"
    " expressions array<string>, terms string, score double"
)


class Finding(NamedTuple):
    word: int
    phrase: str
    label: str
    kind: str


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Detect licence notices and SPDX tags in each document.

    Returns ``doc_id``, ``n_words``, ``findings``, ``expressions``, ``terms`` and ``score`` per row.
    A finding holds the zero-based ``word`` index at which a ``phrase`` starts, the licence family
    as ``label``, and its ``kind``, a key of ``CONFIDENCE``. Text is tokenized on non-alphanumeric
    ASCII characters, and A-Z are lower-cased. ``expressions`` holds the valid tags, normalized.
    ``terms`` is the strictest licence category among the tags or, if there are none, among the
    named licences; a malformed tag makes it ``unknown``. ``score`` is the highest confidence of
    any finding.

    A text without findings, such as a null or empty one, has null ``terms`` and score 0. Texts are
    never truncated. Rows are scanned independently, regardless of id. Other columns are ignored,
    and empty input gives empty output. No shuffle is required.
    """
    schema = to_arrow_schema(StructType.fromDDL(SCAN_SCHEMA))

    def scan_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = zip(*map(_scan_text, to_utf8_bytes(batch["text"])))
        return pa.record_batch([batch["doc_id"], *map(list, columns)], schema=schema)

    return map_text_batches(select_id_and_text(documents), scan_batch, SCAN_SCHEMA)


def _scan_text(text: bytes) -> tuple:
    words = text.translate(PUNCTUATION_SPLIT_TABLE).split()
    matches = _find_phrase_matches(words)
    grant_positions = {
        position for position, phrase in matches if phrase in GRANT_PHRASES
    }
    findings = []
    for position, phrase in matches:
        if phrase in NOTICE_PHRASES:
            kind = (
                "mention"
                if grant_positions.isdisjoint(
                    range(position - MAX_GRANT_DISTANCE_WORDS, position)
                )
                else "grant"
            )
            findings.append(Finding(position, phrase, NOTICE_PHRASES[phrase], kind))
    # Open licences often begin with "all rights reserved", so ignore it if another licence is named.
    families = {finding.label for finding in findings}
    strictness_levels = [
        STRICTNESS[label] for label in families - {"proprietary"} or families
    ]

    tags = _parse_spdx_tags(
        text, [position for position, phrase in matches if phrase == TAG_PHRASE]
    )
    for position, licence in tags.items():
        labels, kind = (
            (licence.families, "tag") if licence else (["other"], "broken-tag")
        )
        findings += [Finding(position, TAG_PHRASE, label, kind) for label in labels]
    strictness_levels = [
        licence.strictness if licence else UNKNOWN_STRICTNESS
        for licence in tags.values()
    ] or strictness_levels
    return (
        len(words),
        sorted(findings),
        [licence.text for licence in tags.values() if licence],
        LICENSE_CATEGORIES[max(strictness_levels)] if strictness_levels else None,
        max((CONFIDENCE[finding.kind] for finding in findings), default=0.0),
    )


def _find_phrase_matches(words: list[bytes]) -> list[tuple[int, str]]:
    """Return ``(start word index, phrase)`` for every match, including overlapping ones."""
    padded_text = f" {b' '.join(words).decode('latin-1')} "
    matches, offset, space_count = [], 0, 0
    for end, phrase in _build_automaton().iter(padded_text):
        offset, space_count = end, space_count + padded_text.count(" ", offset, end)
        matches.append((space_count - phrase.count(" ") - 1, phrase))
    return matches


def _parse_spdx_tags(
    text: bytes, tag_positions: list[int]
) -> dict[int, Licence | None]:
    if not tag_positions:
        return {}
    word_ends = WordSpans([text], PUNCTUATION_SPLIT_TABLE).ends
    tags = {}
    for position in tag_positions:
        match = TAG_EXPRESSION_PATTERN.match(
            text, word_ends[position + TAG_PHRASE.count(" ")]
        )
        try:
            tags[position] = evaluate(match[1].decode() if match else "")
        except ValueError:
            tags[position] = None
    return tags


@functools.cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in (*NOTICE_PHRASES, *GRANT_PHRASES, TAG_PHRASE):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton
