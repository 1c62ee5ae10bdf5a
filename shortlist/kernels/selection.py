"""Exact ranking of the targets at hand for a batch of queries.

Targets are screened in single precision, a cache-sized tile at a time and longest first, until
none that is left could matter. Only those within the rounding error of mattering are then scored
in double precision, and those scores alone decide the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shortlist.kernels.arrays import (
    owners_of,
    places_of,
    slices,
    sort_within,
    to_ragged,
)
from shortlist.kernels.resident import BAND_SIZE, TINY, Resident

QUERIES_PER_TILE = 128
SCORES_AT_ONCE = 2**19


class Hits(NamedTuple):
    """Parallel arrays of query number, target position and score."""

    rows: np.ndarray
    positions: np.ndarray
    scores: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[Hits]) -> Hits:
        nothing = cls(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return cls(*map(np.concatenate, zip(nothing, *parts)))

    def best(self, depths: np.ndarray, decimals: int | None = None) -> Hits:
        """Each query's first hits, by score (rounded to ``decimals`` if given), then position."""
        keys = (
            self.scores if decimals is None else np.rint(self.scores * 10.0**decimals)
        )
        lengths = np.bincount(self.rows, minlength=len(depths))
        by_row = np.argsort(self.rows, kind="stable")
        order = by_row[sort_within(lengths, -keys[by_row], self.positions[by_row])]
        kept = order[places_of(lengths) < np.repeat(depths, lengths)]
        return Hits(*(values[kept] for values in self))


class Tile(NamedTuple):
    """Query i scores ``rough[i, j] * scale[i]`` on ``members[j]``, give or take ``error[i]``."""

    members: np.ndarray
    rough: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    def above(self, bars: np.ndarray) -> np.ndarray:
        return (
            self.rough > np.clip(bars / self.scale, -2, 2).astype(np.float32)[:, None]
        )

    def rescore(
        self, chosen: np.ndarray, queries: np.ndarray, targets: Resident
    ) -> Hits:
        rows, columns = np.divmod(np.flatnonzero(chosen), len(self.members))
        positions = self.members[columns]
        return Hits(rows, positions, targets.score_pairs(queries, rows, positions))


def excluded_cells(
    excluded: pa.ListArray, targets: Resident
) -> tuple[np.ndarray, np.ndarray]:
    """The query numbers and target positions of the pairs that are ruled out."""
    lengths, ids = to_ragged(excluded)
    found, positions = targets.locate(ids)
    return owners_of(lengths)[found], positions


def best_targets(
    queries: np.ndarray,
    excluded: pa.ListArray,
    targets: Resident,
    depths: np.ndarray,
    decimals: int | None,
    floors: np.ndarray,
) -> Hits:
    """Each query's best targets in order. Those that score below its floor may be left out."""
    found = []
    for part in slices(len(queries), QUERIES_PER_TILE):
        own = (
            queries[part],
            excluded[part],
            targets,
            depths[part],
            decimals,
            floors[part].copy(),
        )
        hits = _best_of_tile(*own)
        found.append(hits._replace(rows=hits.rows + part.start))
    return Hits.joined(found)


def best_in_groups(
    queries: np.ndarray,
    excluded: pa.ListArray,
    targets: Resident,
    groups: Sequence[np.ndarray],
    opened: np.ndarray,
    depths: np.ndarray,
    floors: np.ndarray,
) -> Hits:
    """Like ``best_targets``, but query j sees positions ``groups[i]`` only if ``opened[i, j]``."""
    sizes = np.array([len(members) for members in groups])
    barred_rows, positions = excluded_cells(excluded, targets)
    barred = np.argsort(np.concatenate(groups))[positions]
    barred_groups = owners_of(sizes)[barred]
    barred_places = places_of(sizes)[barred]
    by_group = np.argsort(barred_groups)
    bounds = np.searchsorted(barred_groups[by_group], np.arange(len(groups) + 1))
    pool, pooled = [], 0
    for group in np.flatnonzero(opened.any(axis=1)):
        rows, members = np.flatnonzero(opened[group]), groups[group]
        own = by_group[bounds[group] : bounds[group + 1]]
        vectors = targets.at(members)
        for part in (
            rows[run]
            for run in slices(len(rows), max(1, SCORES_AT_ONCE // len(members)))
        ):
            wanted = queries[part] @ vectors.T >= floors[part, None]
            here = own[np.isin(barred_rows[own], part, kind="table")]
            wanted[np.searchsorted(part, barred_rows[here]), barred_places[here]] = (
                False
            )
            row, place = np.divmod(np.flatnonzero(wanted), len(members))
            pairs = part[row], members[place]
            pool.append(Hits(*pairs, targets.score_pairs(queries, *pairs)))
            pooled += len(row)
            if pooled > 4 * depths.sum():
                pool, pooled = [Hits.joined(pool).best(depths)], 0
    return Hits.joined(pool).best(depths)


def targets_ahead(
    queries: np.ndarray,
    excluded: pa.ListArray,
    targets: Resident,
    mark_ids: np.ndarray,
    marks: np.ndarray,
) -> np.ndarray:
    """How many targets each query ranks before its marked vector: by score, then by id."""
    ahead = np.zeros(len(queries), np.int64)
    all_bars = np.einsum("ij,ij->i", queries, marks)
    for part in slices(len(queries), QUERIES_PER_TILE):
        bars, ids = all_bars[part], mark_ids[part]
        for tile in _tiles(queries[part], excluded[part], targets, bars):
            clear = tile.above(bars + tile.error)
            close = tile.rescore(
                tile.above(bars - tile.error) & ~clear, queries[part], targets
            )
            lead = close.scores - bars[close.rows]
            wins = (lead > 0) | (
                (lead == 0) & (targets.ids[close.positions] < ids[close.rows])
            )
            ahead[part] += clear.sum(axis=1) + np.bincount(
                close.rows[wins], minlength=len(bars)
            )
    return ahead


def _best_of_tile(
    queries: np.ndarray,
    excluded: pa.ListArray,
    targets: Resident,
    depths: np.ndarray,
    decimals: int | None,
    floors: np.ndarray,
) -> Hits:
    depth, tie_width, pool = (
        depths.max(),
        0.0 if decimals is None else 10.0**-decimals,
        [],
    )
    for tile in _tiles(queries, excluded, targets, floors):
        if not pool and len(tile.members) > depth:
            last = np.partition(tile.rough, -depth, axis=1)[:, -depth] * tile.scale
            np.maximum(floors, last - tile.error - tie_width, out=floors)
        pool.append(tile.rescore(tile.above(floors - tile.error), queries, targets))
        if sum(len(hits.rows) for hits in pool) > 2 * depth * len(queries):
            best = Hits.joined(pool).best(depths, decimals)
            lengths, pool = np.bincount(best.rows, minlength=len(queries)), [best]
            full = lengths == depths
            last = best.scores[np.cumsum(lengths)[full] - 1]
            floors[full] = np.maximum(floors[full], last - tie_width)
    return Hits.joined(pool).best(depths, decimals)


def _tiles(
    queries: np.ndarray, excluded: pa.ListArray, targets: Resident, floors: np.ndarray
) -> Iterator[Tile]:
    """Tiles for as long as some query could reach its floor, which the caller may raise."""
    norms = np.maximum(np.linalg.norm(queries, axis=1), TINY)
    units = (queries / norms[:, None]).astype(np.float32)
    rows, positions = excluded_cells(excluded, targets)
    band_nos, columns = np.divmod(targets.band_places[positions], BAND_SIZE)
    for band_no, band in enumerate(targets.bands):
        scale = norms * band.longest
        error = scale * (targets.width + 4) * float(np.finfo(np.float32).eps)
        if (scale + error < floors).all():
            return
        rough = units @ band.scaled.T
        here = band_nos == band_no
        rough[rows[here], columns[here]] = -np.inf
        yield Tile(band.members, rough, scale, error)
