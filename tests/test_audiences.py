import numpy as np
import pytest

from shortlist.operators import retrieval
from shortlist.settings import BROADCAST_BYTES_KEY
from tests.support import assert_same_rows, session_settings


def test_audiences_do_not_materialize_user_vectors_above_broadcast_limit(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    item_vectors = rng.normal(size=(8, 3))
    rated = rng.random((300, 9)) < 0.3
    item_vectors[0] = 0
    interactions_df = spark.createDataFrame(
        [(*pair, 1) for pair in np.argwhere(rated).tolist()],
        "user_id long, item_id long, strength long",
    )
    user_vectors = {}
    for user in np.flatnonzero(rated.any(axis=1)).tolist():
        rated_vectors = item_vectors[rated[user, :8]]
        normal_matrix = (
            item_vectors.T @ item_vectors
            + rated_vectors.T @ rated_vectors
            + 0.05 * len(rated_vectors) * np.eye(3)
        )
        user_vectors[user] = np.linalg.solve(
            normal_matrix, 2 * rated_vectors.sum(axis=0)
        )
    expected = []
    for item, vector in enumerate(item_vectors):
        scores = {
            user: float(x @ vector)
            for user, x in user_vectors.items()
            if not rated[user, item]
        }
        top_users = sorted((-round(score, 9), user) for user, score in scores.items())[
            :5
        ]
        expected += [
            (item, rank, user, scores[user])
            for rank, (_, user) in enumerate(top_users, 1)
        ]

    factors_df = spark.createDataFrame(
        enumerate(item_vectors.tolist()), "item_id long, factors array<double>"
    )
    monkeypatch.setattr(
        retrieval, "materialize", lambda *_: pytest.fail("users were stored")
    )
    limits = {
        BROADCAST_BYTES_KEY: "2000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    }
    with session_settings(spark, limits):
        assert_same_rows(
            retrieval.Retriever(factors_df).audiences(interactions_df, 5), expected
        )
