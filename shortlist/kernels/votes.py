"""Item-based kNN scoring: sum each candidate's similarities to the items in a history."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shortlist.kernels.arrays import positions_in_list


class NeighbourLists(NamedTuple):
    """Adjacency lists in CSR form. The edges of ``ids[i]`` span ``bounds[i]`` to ``bounds[i + 1]``;
    ``ids`` is sorted ascending, and ``targets`` holds indices into it."""

    ids: np.ndarray
    bounds: np.ndarray
    targets: np.ndarray
    similarities: np.ndarray

    @classmethod
    def of_links(
        cls, items: np.ndarray, neighbours: np.ndarray, similarities: np.ndarray
    ) -> NeighbourLists:
        ids = np.union1d(items, neighbours).astype(np.int64)
        order = np.argsort(items)
        bounds = np.append(np.searchsorted(items[order], ids), len(items))
        return cls(
            ids, bounds, np.searchsorted(ids, neighbours[order]), similarities[order]
        )

    def best(
        self, history: np.ndarray, k: int, decimals: int
    ) -> tuple[np.ndarray, ...]:
        """Return the ids, scores and vote counts of the top ``k`` candidates not in ``history``.

        Every item in ``history`` must be present in ``ids``.
        """
        seen = np.searchsorted(self.ids, np.sort(history))
        lengths = self.bounds[seen + 1] - self.bounds[seen]
        edges = np.repeat(self.bounds[seen], lengths) + positions_in_list(lengths)
        # Sort is several times faster than argsort, so pack the target and edge into one integer.
        packed_votes = np.sort(self.targets[edges] << 32 | edges)
        starts = np.flatnonzero(np.diff(packed_votes >> 32, prepend=-1))
        candidates = packed_votes[starts] >> 32
        vote_counts = np.diff(starts, append=len(packed_votes))
        scores = np.add.reduceat(self.similarities[packed_votes & 0xFFFFFFFF], starts)
        sort_keys = -np.floor(scores * 10**decimals + 0.5)
        selected = np.flatnonzero(
            seen.take(seen.searchsorted(candidates), mode="clip") != candidates
        )
        if len(selected) > k:
            selected = selected[
                sort_keys[selected] <= np.partition(sort_keys[selected], k)[k]
            ]
        selected = selected[np.argsort(sort_keys[selected], kind="stable")[:k]]
        return self.ids[candidates[selected]], scores[selected], vote_counts[selected]
