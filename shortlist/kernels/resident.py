"""A task's in-memory vector index: a broadcast table or one bounded shard of a larger table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shortlist.kernels.arrays import batch_slices

PAIRS_PER_BATCH = 1024
BAND_SIZE = 4096
NORM_EPSILON = 1e-150


class NormBand(NamedTuple):
    """Positions of vectors with similar norms, and those vectors divided by their maximum norm."""

    members: np.ndarray
    scaled: np.ndarray
    longest: float


@dataclass
class VectorIndex:
    """Vectors sorted by ascending id; ``stored[i]`` is the vector for ``ids[i]``."""

    ids: np.ndarray
    stored: np.ndarray

    @classmethod
    def of_table(cls, table: pa.Table, width: int) -> VectorIndex:
        ids = table["id"].to_numpy()
        values = (
            table["factors"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )
        order = np.argsort(ids)
        return cls(ids[order], values.reshape(len(ids), width)[order])

    @property
    def width(self) -> int:
        return self.stored.shape[1]

    @cached_property
    def gram(self) -> np.ndarray:
        vectors = self.stored.astype(np.float64, copy=False)
        return vectors.T @ vectors

    @cached_property
    def bands(self) -> list[NormBand]:
        """All vectors in single precision, grouped into bands by descending norm."""
        norms = np.sqrt(
            np.einsum("ij,ij->i", self.stored, self.stored, dtype=np.float64)
        )
        order = np.argsort(-norms, kind="stable")
        bands = []
        for members in (order[batch] for batch in batch_slices(len(order), BAND_SIZE)):
            max_norm = max(norms[members[0]], NORM_EPSILON)
            bands.append(
                NormBand(
                    members, (self.at(members) / max_norm).astype(np.float32), max_norm
                )
            )
        return bands

    @cached_property
    def band_places(self) -> np.ndarray:
        """Each vector's position in the concatenated bands."""
        return np.argsort(np.concatenate([[], *(band.members for band in self.bands)]))

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the vectors at ``positions`` as float64, regardless of the stored dtype."""
        return self.stored.take(positions, axis=0).astype(np.float64, copy=False)

    def locate(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the ``ids`` present in the index, and the positions of those ids."""
        positions = np.searchsorted(self.ids, ids)
        found = positions < len(self.ids)
        found[found] = self.ids[positions[found]] == ids[found]
        return found, positions[found]

    def columns_for(self, ids: np.ndarray) -> np.ndarray:
        """Return the vectors for ``ids`` as matrix columns, with zeros for missing ids."""
        found, positions = self.locate(ids)
        col_idx = np.full(len(ids), len(self.ids))
        col_idx[found] = positions
        return self._padded_columns.take(col_idx, axis=1)

    def score_pairs(
        self, queries: np.ndarray, rows: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the dot product of each ``queries[rows[i]]`` with the vector at ``positions[i]``.

        Unlike a matrix product, this gives identical pairs identical scores regardless of their
        position in the batch, so equal vectors tie exactly.
        """
        scores = np.empty(len(rows))
        for batch in batch_slices(len(rows), PAIRS_PER_BATCH):
            scores[batch] = np.einsum(
                "ij,ij->i", queries.take(rows[batch], 0), self.at(positions[batch])
            )
        return scores

    @cached_property
    def _padded_columns(self) -> np.ndarray:
        return np.ascontiguousarray(np.vstack([self.stored, np.zeros(self.width)]).T)
