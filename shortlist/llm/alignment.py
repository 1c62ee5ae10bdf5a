"""Text alignment: find the exact and near-duplicate spans shared by two excerpts."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np


class AlignedSpan(NamedTuple):
    """A span of words in the copy and the matching span in the source."""

    first: int
    length: int
    source_first: int
    source_length: int

    def covers(self, other: AlignedSpan) -> bool:
        return (
            self.first <= other.first
            and other.first + other.length <= self.first + self.length
        )

    def jaccard(self, copy: list[int], source: list[int], width: int) -> Fraction:
        """Return the spans' exact Jaccard similarity, given each text's ``width``-word shingles."""
        copy_shingles = set(copy[self.first : self.first + self.length - width + 1])
        source_shingles = set(
            source[
                self.source_first : self.source_first + self.source_length - width + 1
            ]
        )
        num_shared = len(copy_shingles & source_shingles)
        return Fraction(
            num_shared, len(copy_shingles) + len(source_shingles) - num_shared
        )


def find_exact_spans(
    copy: list[int], source: list[int], width: int
) -> Iterator[AlignedSpan]:
    """Yield exact matches that cover every window of ``copy`` that also occurs in ``source``.

    Both inputs list all the ``width``-word windows of their text.
    """
    for [(copy_start, source_start, run_length)] in _chain_matches(copy, source, None):
        yield AlignedSpan(
            copy_start, run_length + width - 1, source_start, run_length + width - 1
        )


def find_fuzzy_spans(
    copy: list[int],
    source: list[int],
    width: int,
    max_edit_words: int,
    threshold: Fraction,
) -> Iterator[AlignedSpan]:
    """Yield the longest matching spans that contain edits, given all ``width``-word shingles.

    An edit substitutes, inserts or deletes up to ``max_edit_words`` words. A span starts and ends
    with a shared shingle, and has few enough edits that its Jaccard similarity can reach
    ``threshold``.
    """
    numerator, denominator = threshold.as_integer_ratio()
    for chain in _chain_matches(copy, source, max_edit_words + width - 1):
        if len(chain) == 1:
            continue
        copy_starts, source_starts, run_lengths = np.array(chain).T
        gap_sizes = np.r_[
            0, np.diff(copy_starts + source_starts) - 2 * run_lengths[:-1]
        ]
        slack = np.cumsum(
            (denominator - numerator) * run_lengths - numerator * gap_sizes
        )
        min_deficit = np.minimum.accumulate(-slack[::-1])[::-1]
        furthest_ends = (
            np.searchsorted(
                min_deficit, (denominator - numerator) * run_lengths - slack, "right"
            )
            - 1
        )
        start = 0
        while start < len(chain):
            if (end := furthest_ends[start]) > start:
                last_run_words = run_lengths[end] + width - 1
                yield AlignedSpan(
                    copy_starts[start],
                    copy_starts[end] + last_run_words - copy_starts[start],
                    source_starts[start],
                    source_starts[end] + last_run_words - source_starts[start],
                )
            start = end + 1


def _chain_matches(
    copy: list[int], source: list[int], max_gap: int | None
) -> Iterator[list[tuple[int, int, int]]]:
    """Yield chains of matching runs at most ``max_gap`` apart.

    Each run is a tuple of (start in copy, start in source, length).
    """
    first_positions = dict(zip(reversed(source), reversed(range(len(source)))))
    copy_pos = 0
    while copy_pos < len(copy):
        if copy[copy_pos] not in first_positions:
            copy_pos += 1
            continue
        chain = []
        starts = (copy_pos, first_positions[copy[copy_pos]])
        while starts:
            copy_pos, source_pos = starts
            while (
                copy_pos < len(copy)
                and source_pos < len(source)
                and copy[copy_pos] == source[source_pos]
            ):
                copy_pos = copy_pos + 1
                source_pos = source_pos + 1
            chain.append((*starts, copy_pos - starts[0]))
            starts = max_gap and _find_resync_point(
                copy, source, copy_pos, source_pos, max_gap
            )
        yield chain


def _find_resync_point(
    copy: list[int], source: list[int], copy_pos: int, source_pos: int, max_gap: int
) -> tuple[int, int] | None:
    """Return the nearest positions within ``max_gap`` where the sequences match again, if any."""
    lookahead = source[source_pos : source_pos + max_gap + 1]
    matches = (
        pos
        for pos in range(copy_pos, min(copy_pos + max_gap + 1, len(copy)))
        if copy[pos] in lookahead
    )
    return min(
        ((pos, source_pos + lookahead.index(copy[pos])) for pos in matches),
        key=sum,
        default=None,
    )
