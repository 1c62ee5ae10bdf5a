"""Screening in single precision never changes a ranking, whatever the vectors are like."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shortlist.kernels.resident import BAND_SIZE, Resident
from shortlist.kernels.selection import best_targets, targets_ahead

CASES = {
    "count": st.sampled_from([1, 30, 3 * BAND_SIZE + 5]),
    "width": st.sampled_from([1, 7, 64]),
    "unevenness": st.sampled_from([0.0, 1.0, 20.0]),
    "seed": st.integers(0, 1000),
}


def make_case(count: int, width: int, unevenness: float, seed: int):
    """Vectors with copies, near copies and zeros, and each query's exact scores."""
    random = np.random.default_rng(seed)
    vectors = random.normal(size=(count, width)) * random.lognormal(
        0, unevenness, (count, 1)
    )
    vectors[::3] = vectors[0]
    vectors[1::9] = (
        vectors[0] * (1 + 1e-9 * random.permutation(len(vectors[1::9])))[:, None]
    )
    vectors[2::50] = 0
    queries = np.vstack([random.normal(size=(3, width)), np.zeros(width), vectors[0]])
    excluded = [
        np.flatnonzero(random.random(count) < share) for share in (0, 0.5, 1, 0.1, 0.1)
    ]
    scores = (queries[:, None] * vectors).sum(axis=2)
    ids = pa.array([10 * positions for positions in excluded], pa.list_(pa.int64()))
    return queries, ids, Resident(10 * np.arange(count), vectors), excluded, scores


def ranking(keys: np.ndarray, excluded: np.ndarray) -> np.ndarray:
    order = np.argsort(-keys, kind="stable")
    return order[~np.isin(order, excluded)]


@settings(max_examples=40, deadline=None, database=None)
@given(**CASES, decimals=st.sampled_from([None, 1]))
def test_best_targets_equal_a_full_sort(decimals, **case):
    queries, ids, targets, excluded, scores = make_case(**case)
    depths = np.array([200, 1, 5, 50, 200])
    hits = best_targets(queries, ids, targets, depths, decimals, np.full(5, -np.inf))
    keys = scores if decimals is None else np.rint(scores * 10)
    for row, depth in enumerate(depths):
        wanted = ranking(keys[row], excluded[row])[:depth]
        assert hits.positions[hits.rows == row].tolist() == wanted.tolist()
    np.testing.assert_allclose(
        hits.scores, scores[hits.rows, hits.positions], rtol=1e-9
    )


@settings(max_examples=40, deadline=None, database=None)
@given(**CASES)
def test_targets_ahead_equal_a_full_sort(**case):
    queries, ids, targets, excluded, scores = make_case(**case)
    marks = np.random.default_rng(case["seed"]).integers(case["count"], size=5)
    ahead = targets_ahead(queries, ids, targets, targets.ids[marks], targets.at(marks))
    for row, mark in enumerate(marks):
        others = np.setdiff1d(excluded[row], mark)
        assert ahead[row] == ranking(scores[row], others).tolist().index(mark)
