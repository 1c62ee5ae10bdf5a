"""Feature binning into small integer codes that preserve comparisons with split thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import combinations

import numpy as np

MAX_CODES_PER_BUNDLE = 64


class Binning:
    """Map feature values to bin codes. ``edges[slot]`` holds a feature's ascending thresholds.

    Features with few thresholds, such as binary flags, are bundled into one mixed-radix code, so a
    single lookup covers all of them. ``spans`` holds each bundle's slice of the concatenated code
    space.
    """

    def __init__(self, edges: Sequence[Sequence[float]]):
        self.edges = [np.asarray(thresholds, np.float64) for thresholds in edges]
        self._places: dict[int, tuple[int, int]] = {}
        sizes = [1]
        for slot in sorted(range(len(edges)), key=lambda slot: len(edges[slot])):
            num_bins = len(edges[slot]) + 1
            if num_bins == 1:
                continue
            if sizes[-1] > 1 and sizes[-1] * num_bins > MAX_CODES_PER_BUNDLE:
                sizes.append(1)
            self._places[slot] = len(sizes) - 1, sizes[-1]
            sizes[-1] *= num_bins
        self.size = sum(sizes)
        self.spans = [
            slice(end - size, end) for size, end in zip(sizes, np.cumsum(sizes))
        ]
        self._code_type = np.min_scalar_type(max(sizes))

    def encode(self, columns: Sequence[np.ndarray], num_rows: int) -> np.ndarray:
        """Encode one array per feature into a code matrix of shape ``(num_bundles, num_rows)``."""
        codes = np.zeros((len(self.spans), num_rows), self._code_type)
        for slot, (bundle, stride) in self._places.items():
            edges, values = self.edges[slot], columns[slot]
            bins = (
                ~(values <= edges[0])
                if len(edges) == 1
                else np.searchsorted(edges, values)
            )
            codes[bundle] += bins.astype(self._code_type) * stride
        return codes

    def at_most(self, slot: int, threshold: float) -> tuple[slice, np.ndarray]:
        """Return the feature's bundle span and a mask of its codes with ``value <= threshold``."""
        bundle, stride = self._places[slot]
        span, edges = self.spans[bundle], self.edges[slot]
        bins = np.arange(span.stop - span.start) // stride % (len(edges) + 1)
        return span, bins <= np.searchsorted(edges, threshold)

    @cached_property
    def splits(self) -> list[tuple[int, float]]:
        """All candidate splits as ``(slot, threshold)`` pairs, ordered by bundle."""
        return [
            (slot, float(edge)) for slot in self._places for edge in self.edges[slot]
        ]

    @cached_property
    def slots(self) -> np.ndarray:
        """The feature index of each candidate split."""
        return np.array([slot for slot, _ in self.splits], np.intp)

    @cached_property
    def tests(self) -> list[tuple[slice, np.ndarray]]:
        """The ``at_most`` result for each candidate split."""
        return [self.at_most(*split) for split in self.splits]

    def left_sums(
        self,
        codes: np.ndarray,
        leaf_idx: np.ndarray,
        num_leaves: int,
        weights: Sequence[np.ndarray],
    ) -> np.ndarray:
        """Return row counts and weight sums per leaf: the total, then each split's left child."""
        sizes = (span.stop - span.start for span in self.spans)
        return self.left_of_splits(
            [
                _histogram(leaf_idx * size + bundle_codes, weights, num_leaves, size)
                for bundle_codes, size in zip(codes, sizes)
            ]
        )

    def left_of_splits(self, histograms: Sequence[np.ndarray]) -> np.ndarray:
        """Compute ``left_sums`` from per-bundle histograms indexed by leaf and code."""
        left = (
            histogram @ goes_left
            for histogram, goes_left in zip(histograms, self._goes_left)
        )
        return np.concatenate([histograms[0].sum(axis=2, keepdims=True), *left], axis=2)

    def joint_sums(
        self, codes: np.ndarray, weights: Sequence[np.ndarray], splits: np.ndarray
    ) -> np.ndarray:
        """For each pair of ``splits``, return the count and weight sums of rows left of both.

        ``splits`` must be in ascending order. Index 0 of the result is a dummy split that sends
        every row left. Only the upper triangle is filled.
        """
        sums = np.zeros((1 + len(weights), *[1 + len(splits)] * 2))
        bundles = []
        offset = 0
        stop = 0
        for bundle_codes, goes_left in zip(codes, self._goes_left):
            num_splits = goes_left.shape[1]
            left = goes_left[
                :, splits[(splits >= offset) & (splits < offset + num_splits)] - offset
            ]
            if not bundles:
                left = np.column_stack([np.ones(len(left)), left])
            block = slice(stop, stop + left.shape[1])
            offset, stop = offset + num_splits, block.stop
            if left.size:
                bundles.append((bundle_codes.astype(np.intp), left, block))
        for bin_idx, left, block in bundles:
            sums[:, block, block] = left.T @ (
                _histogram(bin_idx, weights, len(left), 1) * left
            )
        for (row_idx, left, block), (col_idx, other_left, other_block) in combinations(
            bundles, 2
        ):
            bin_idx = row_idx * len(other_left) + col_idx
            histogram = _histogram(bin_idx, weights, len(left), len(other_left))
            sums[:, block, other_block] = left.T @ histogram @ other_left
        return sums

    @cached_property
    def _goes_left(self) -> list[np.ndarray]:
        return [
            np.array(
                [left for split_span, left in self.tests if split_span == span],
                np.float64,
            )
            .reshape(-1, span.stop - span.start)
            .T
            for span in self.spans
        ]


def _histogram(
    bin_idx: np.ndarray, weights: Sequence[np.ndarray], num_rows: int, num_cols: int
) -> np.ndarray:
    totals = [
        np.bincount(bin_idx, weight, num_rows * num_cols) for weight in (None, *weights)
    ]
    return np.array(totals, np.float64).reshape(len(totals), num_rows, num_cols)
