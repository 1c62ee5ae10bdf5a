"""Evaluation queries for external ranked lists, the saved models and the popularity baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shortlist.functions import metrics
from shortlist.operators import evaluation, ranker_quality, retrieval_quality
from shortlist.queries import inputs
from shortlist.queries.shared_sql import TREE_TRAVERSAL_CTE, SPLITS_CTE
from shortlist.sources.tables import load_table

# Per-list metric expressions; they require the columns ``items``, ``truth`` and ``k``.
LIST_RECALL_EXPR = (
    "len(list_filter(truth, lambda x: list_contains(items[:k], x))) / len(truth)"
)
LIST_NDCG_EXPR = """coalesce(list_sum(list_transform(
        items[:k], lambda x, p: if(list_contains(truth, x), 1 / log2(p + 1), 0)
    )), 0) / list_sum(list_transform(range(least(k, len(truth))), lambda p: 1 / log2(p + 2)))"""

JUDGED_LISTS_CTE = """
judged AS (
    SELECT recommender, item_ids AS items, nullif(list_distinct(relevant_ids), []) AS truth,
        unnest([10, 20, 50]) AS k
    FROM ranked_lists
)"""


def recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recommender's mean Recall at 10, 20 and 50."""
    lists = load_table(spark, data_dir, "ranked_lists")
    return evaluation.list_metrics(lists, "recommender", {"recall": metrics.recall})


MEAN_RECALL_SQL = f"""
WITH {JUDGED_LISTS_CTE}
SELECT recommender, k, count(truth) AS lists, coalesce(avg({LIST_RECALL_EXPR}), 0) AS recall
FROM judged GROUP BY ALL
"""


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recommender's mean NDCG at 10, 20 and 50."""
    lists = load_table(spark, data_dir, "ranked_lists")
    return evaluation.list_metrics(lists, "recommender", {"ndcg": metrics.ndcg})


MEAN_NDCG_SQL = f"""
WITH {JUDGED_LISTS_CTE}
SELECT recommender, k, count(truth) AS lists,
    coalesce(avg({LIST_NDCG_EXPR}) FILTER (truth IS NOT NULL), 0) AS ndcg
FROM judged GROUP BY ALL
"""


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each recommender's NDCG at 20.

    The intervals help distinguish real differences from sampling noise.
    """
    lists = load_table(spark, data_dir, "ranked_lists")
    lists_with_truth = lists.withColumn(
        "truth", metrics.ground_truth_set(col("relevant_ids"))
    )
    ndcg_df = lists_with_truth.withColumn(
        "ndcg", metrics.ndcg(col("item_ids"), col("truth"), 20)
    )
    return evaluation.bootstrap_intervals(ndcg_df, "recommender", "ndcg")


def evaluate_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Recall and NDCG at 20 and 50 for the saved retrieval model on val and test."""
    splits = inputs.splits(spark, data_dir)
    retriever = inputs.load_retriever(spark, data_dir)
    return retrieval_quality.retrieval_metrics(
        splits, retriever, evaluation.REPORTED_KS
    )


def evaluate_reranking_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retrieval order with re-ranked order on the same users and holdout items."""
    return retrieval_quality.reranking_gain(inputs.recommender(spark, data_dir))


def holdout_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holdout item's exact rank among all unseen items, to tune retrieval depth."""
    splits = inputs.splits(spark, data_dir).materialized()
    return inputs.load_retriever(spark, data_dir).holdout_ranks(splits)


def retrieval_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Recall at 50 on the test split by user activity, item popularity and genre."""
    splits = inputs.splits(spark, data_dir)
    catalog = load_table(spark, data_dir, "movies")
    return retrieval_quality.recall_by_segment(
        splits, catalog, inputs.load_retriever(spark, data_dir)
    )


def popularity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline that recommends each user's most popular unseen items."""
    return retrieval_quality.popularity_metrics(
        inputs.splits(spark, data_dir).materialized()
    )


POPULARITY_QUALITY_SQL = f"""
WITH {SPLITS_CTE},
histories AS (SELECT user_id, list(DISTINCT item_id) AS seen FROM train GROUP BY user_id),
offered AS (
    SELECT user_id, list_filter(
        (SELECT list(item_id ORDER BY item_pop DESC, item_id) FROM popularity)[:50 + len(seen)],
        lambda x: NOT list_contains(seen, x)
    ) AS items
    FROM histories
),
judged AS (
    SELECT split_name, items, [item_id] AS truth, unnest([10, 20, 50]) AS k
    FROM held JOIN offered USING (user_id)
)
SELECT split_name, k, count(*) AS users, avg({LIST_RECALL_EXPR}) AS recall, avg({LIST_NDCG_EXPR}) AS ndcg
FROM judged GROUP BY ALL
"""


def holdout_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout events by status: reachable, cold user, cold item or already seen."""
    return retrieval_quality.reachability(inputs.splits(spark, data_dir))


REACHABILITY_SQL = f"""
WITH {SPLITS_CTE},
counted AS (
    SELECT split_name,
        CASE WHEN user_id NOT IN (SELECT user_id FROM train) THEN 'cold_user'
            WHEN item_id NOT IN (SELECT item_id FROM train) THEN 'cold_item'
            WHEN [user_id, item_id] IN (SELECT [user_id, item_id] FROM train) THEN 'already_seen'
            ELSE 'reachable' END AS status,
        count(*) AS holdouts
    FROM held GROUP BY ALL
)
SELECT *, holdouts / sum(holdouts) OVER (PARTITION BY split_name) AS share FROM counted
"""


def evaluate_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Recall and NDCG at 20 and 50 for the saved ranker on labelled val and test rows."""
    examples = inputs.examples(spark, data_dir)
    return ranker_quality.ranker_metrics(examples, inputs.ranker(spark, data_dir))


RANKER_QUALITY_SQL = f"""
WITH RECURSIVE {TREE_TRAVERSAL_CTE},
ordered AS (
    SELECT split_name, list(item_id ORDER BY pred DESC, item_id) AS items,
        list(DISTINCT item_id) FILTER (label = 1) AS truth
    FROM scored GROUP BY split_name, user_id
),
judged AS (SELECT *, unnest([20, 50]) AS k FROM ordered WHERE truth IS NOT NULL)
SELECT split_name, k, count(*) AS users, avg({LIST_RECALL_EXPR}) AS recall, avg({LIST_NDCG_EXPR}) AS ndcg
FROM judged GROUP BY ALL
"""


def ranker_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved ranker's NDCG after every ten trees, to choose how many trees to serve."""
    examples = inputs.examples(spark, data_dir)
    return ranker_quality.learning_curve(examples, inputs.ranker(spark, data_dir))


LEARNING_CURVE_SQL = f"""
WITH RECURSIVE {TREE_TRAVERSAL_CTE},
staged AS (
    SELECT example_id, (tree_no + 1)::INT AS trees,
        sum(leaf_value) OVER (PARTITION BY example_id ORDER BY tree_no) AS pred
    FROM reached
    QUALIFY trees % 10 = 0 OR tree_no = (SELECT max(tree_no) FROM ranker_nodes)
),
ordered AS (
    SELECT split_name, trees, list(item_id ORDER BY pred DESC, item_id) AS items,
        list(DISTINCT item_id) FILTER (label = 1) AS truth
    FROM staged JOIN ranker_examples USING (example_id) GROUP BY split_name, trees, user_id
),
judged AS (SELECT *, unnest([10, 20, 50]) AS k FROM ordered WHERE truth IS NOT NULL)
SELECT split_name, trees, k, avg({LIST_NDCG_EXPR}) AS ndcg FROM judged GROUP BY ALL
"""


def ranker_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the saved ranker's drop in test quality when each feature in turn is zero-filled."""
    examples = inputs.examples(spark, data_dir)
    return ranker_quality.feature_ablation(examples, inputs.ranker(spark, data_dir))
