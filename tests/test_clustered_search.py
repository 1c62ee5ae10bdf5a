import numpy as np
import pytest

from shortlist.operators.clustered_search import ClusteredIndex
from shortlist.operators.search import build_index
from shortlist.operators.tiles import Tiling
from shortlist.operators.vectors import VectorTable
from tests.support import to_tuples


def test_broadcastable_catalog_is_searched_without_shuffling_hits(spark, monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(400, 4))
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "id long, factors array<double>"
    )
    targets = VectorTable.load(df)
    queries = df.filter("id < 60").selectExpr("*", "1L partners")
    monkeypatch.setattr(Tiling, "run", lambda *_: pytest.fail("hits were shuffled"))
    index = ClusteredIndex(targets, build_index(targets))
    results = to_tuples(
        index.nearest(queries, queries.selectExpr("id", "id AS partner_id"), 10)
    )

    exact = vectors @ vectors.T
    np.fill_diagonal(exact, -np.inf)
    assert sorted(query for query, _, _ in results) == list(range(60))
    for query, ids, scores in results:
        assert len(set(ids)) == 10 and scores == sorted(scores, reverse=True)
        np.testing.assert_allclose(scores, exact[query, ids])
    assert (
        np.mean(
            [np.isin(ids, np.argsort(-exact[query])[:10]) for query, ids, _ in results]
        )
        >= 0.9
    )
