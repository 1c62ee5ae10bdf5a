"""Test that sketches and resampling estimates stay within their documented error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from shortlist.kernels.resampling import sample_poisson
from shortlist.operators.monitoring import estimate_reach
from shortlist.queries import evaluation, features, history
from tests.brute_force import BruteForceReference, ndcg
from tests.support import assert_same_rows, to_tuples, session_settings


def test_reach_counts_distinct_users(spark, data_dir, expected):
    exact_reach = Counter(item for seen in expected.train.values() for item in seen)
    rows = to_tuples(history.approx_item_reach(spark, data_dir))
    assert_same_rows([row[:2] for row in rows], expected.popularity.items())
    assert all(
        abs(reach - exact_reach[item]) <= max(2, 0.05 * exact_reach[item])
        for item, _, reach in rows
    )


def test_reach_is_accurate_at_high_cardinality(spark):
    train_df = spark.range(300_000).selectExpr("1L AS item_id", "id div 2 AS user_id")
    assert estimate_reach(train_df).first().reach == pytest.approx(150_000, rel=0.05)


def test_percentiles_are_within_rank_error_bound(spark, data_dir, expected):
    rows = sorted(to_tuples(features.feature_quantiles(spark, data_dir)))
    assert len(rows) == 2 * 3 * 99
    for start in range(0, len(rows), 99):
        (split_name, *_), (feature, *_), pcts, counts, estimates = zip(
            *rows[start : start + 99]
        )
        values = np.sort([row[feature] for row in expected.examples(split_name)])
        probs = np.arange(1, 100) / 100
        assert pcts == tuple(range(1, 100)) and set(counts) == {len(values)}
        assert np.isin(estimates, values).all() and (np.diff(estimates) >= 0).all()
        assert (
            values.searchsorted(estimates) <= (probs + 0.001) * len(values) + 1
        ).all()
        assert (
            values.searchsorted(estimates, "right") >= (probs - 0.001) * len(values) - 1
        ).all()


def test_hash_based_samples_have_poisson_mean_and_variance():
    means = np.array([1, 1, 7, 10**9])
    samples = sample_poisson(means, np.arange(4, dtype=np.uint64) << 40, 50_000)
    assert samples.mean(axis=1) == pytest.approx(means, rel=0.02)
    assert samples.var(axis=1) == pytest.approx(means, rel=0.03)
    assert abs(np.corrcoef(samples[:2])[0, 1]) < 0.02


@pytest.mark.parametrize("folder", ["odd_dir", "learnable_dir"])
def test_bootstrap_intervals_match_normal_approximation_and_are_deterministic(
    spark, folder, request
):
    data_dir = request.getfixturevalue(folder)
    ndcg_scores = defaultdict(list)
    for row in BruteForceReference(data_dir).table("ranked_lists"):
        if relevant_ids := set(row["relevant_ids"] or ()) - {None}:
            ndcg_scores[row["recommender"]].append(
                ndcg(row["item_ids"] or [], relevant_ids, 20)
            )

    rows = to_tuples(evaluation.metric_intervals(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [(k, len(v), np.mean(v)) for k, v in ndcg_scores.items()],
    )
    for recommender, count, mean, low, high in rows:
        assert (
            min(ndcg_scores[recommender])
            <= low
            <= high
            <= max(ndcg_scores[recommender])
        )
        if np.count_nonzero(ndcg_scores[recommender]) >= 30:
            std_err = np.std(ndcg_scores[recommender], ddof=1) / np.sqrt(count)
            assert (mean - low, high - mean) == pytest.approx(
                [1.96 * std_err] * 2, abs=0.6 * std_err
            )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(evaluation.metric_intervals(spark, data_dir), rows)
