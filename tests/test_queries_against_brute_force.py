"""Compare linear algebra and training queries with a single-machine brute-force reference,
both with broadcast vectors and with sharded vectors and skewed groups split across tasks.
"""

from collections import defaultdict

import numpy as np
import pytest

from shortlist.queries import features
from shortlist.settings import BLOCK_ROWS_KEY
from tests.support import to_tuples


def check_approximate_candidates(result_df, expected):
    candidates = defaultdict(list)
    for user, rank, item, score in sorted(to_tuples(result_df)):
        candidates[user].append((item, score))
        assert rank == len(candidates[user])
    recalls = []
    for user, vector in expected.users.items():
        exact, actual = (
            expected.unseen_by_score(vector, expected.train[user]),
            candidates[user],
        )
        assert len(dict(actual)) == len(actual) == min(200, len(exact))
        assert actual == sorted(actual, key=lambda pair: (-pair[1], pair[0]))
        exact_scores = dict(exact)
        assert all(abs(score - exact_scores[item]) < 1e-9 for item, score in actual)
        if actual:
            recalls.append(
                np.mean(
                    [
                        exact_scores[item] >= exact[len(actual) - 1][1]
                        for item, _ in actual
                    ]
                )
            )
    assert np.mean(recalls) >= 0.9


def check_negatives(rows, expected):
    """Validate sampled negatives and return the pool size for each split and user.

    Each row is ``(split_name, user_id, slot, item_id)``.
    """
    negatives, pool_sizes = defaultdict(dict), {}
    for split_name, user, slot, item in rows:
        assert negatives[split_name, user].setdefault(slot, item) == item
    for user, holdouts in expected.held.items():
        for split_name, item in holdouts.items():
            pool = set(expected.popularity) - set(expected.train[user]) - {item}
            items_by_slot = negatives.pop((split_name, user), {})
            assert sorted(items_by_slot) == list(range(1, min(50, len(pool)) + 1))
            assert len(set(items_by_slot.values()) & pool) == len(items_by_slot)
            pool_sizes[split_name, user] = len(pool)
    assert not negatives
    assert len(rows) == sum(min(50, size) for size in pool_sizes.values())
    return pool_sizes


def test_negatives_are_sampled_from_each_users_pool(spark, data_dir, expected):
    rows = to_tuples(features.sample_negatives(spark, data_dir))
    pool_sizes = check_negatives([row[:4] for row in rows], expected)
    assert all(row[4] == pool_sizes[row[:2]] for row in rows)
