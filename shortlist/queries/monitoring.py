"""Monitoring queries for the event log, the saved models and the deployed recommenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shortlist.models.ranker import ordered_feature_names
from shortlist.operators import monitoring
from shortlist.operators.events import audit_loads
from shortlist.queries import inputs
from shortlist.queries.shared_sql import ENTRIES_CTE, GENRES_CTE, SPLITS_CTE
from shortlist.sources.tables import load_table


def ratings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues that would distort splits and features, per load date."""
    event_log, catalog = (
        load_table(spark, data_dir, name) for name in ("ratings", "movies")
    )
    return audit_loads(event_log, catalog)


RATINGS_AUDIT_SQL = """
WITH marked AS (
    SELECT *, user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL AS whole,
        row_number() OVER (PARTITION BY user_id, item_id, rated_at ORDER BY loaded_at) AS sending
    FROM ratings
)
SELECT make_timestamp(epoch_us(loaded_at))::DATE AS load_day, count(*) AS row_count,
    count(*) FILTER (NOT whole) AS incomplete,
    count(*) FILTER (whole AND sending > 1) AS resent,
    count(*) FILTER (whole AND epoch(loaded_at) - rated_at > 86400) AS late,
    count(*) FILTER (whole AND item_id NOT IN (SELECT item_id FROM movies)) AS uncatalogued
FROM marked GROUP BY load_day
"""


def model_bundle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistencies between the saved models and the current train split and catalog."""
    table_names = ("movies", "item_factors", "ranker_features")
    tables = (load_table(spark, data_dir, name) for name in table_names)
    return monitoring.validate_model_bundle(inputs.splits(spark, data_dir), *tables)


MODEL_BUNDLE_CHECK_SQL = f"""
WITH {SPLITS_CTE}, {GENRES_CTE},
offered AS (
    SELECT unnest(['als_score', 'item_pop', 'user_act']) AS feature_name
    UNION ALL SELECT 'genre_' || genre FROM vocabulary
),
about_items AS (
    SELECT 'no_vector' AS finding, item_id FROM popularity ANTI JOIN item_factors USING (item_id)
    UNION ALL
    SELECT 'zero_vector', item_id FROM item_factors
    WHERE list_min(factors) = 0 AND list_max(factors) = 0
    UNION ALL
    SELECT 'not_in_train', item_id FROM item_factors ANTI JOIN popularity USING (item_id)
    UNION ALL
    SELECT 'not_in_catalog', item_id FROM item_factors ANTI JOIN movies USING (item_id)
)
SELECT finding, item_id::VARCHAR AS subject, coalesce(item_pop, 0) AS train_rows
FROM about_items LEFT JOIN popularity USING (item_id)
UNION ALL
SELECT 'missing_feature', feature_name, NULL
FROM ranker_features ANTI JOIN offered USING (feature_name)
UNION ALL
SELECT 'unused_feature', feature_name, NULL
FROM offered ANTI JOIN ranker_features USING (feature_name)
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the ranker's training examples and the current candidates."""
    return monitoring.compute_feature_drift(
        inputs.examples(spark, data_dir),
        inputs.splits(spark, data_dir),
        load_table(spark, data_dir, "movies"),
        inputs.load_retriever(spark, data_dir),
        ordered_feature_names(load_table(spark, data_dir, "ranker_features")),
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recommender's catalog coverage and popularity bias."""
    lists, catalog = (
        load_table(spark, data_dir, name) for name in ("ranked_lists", "movies")
    )
    return monitoring.coverage(lists, catalog, inputs.splits(spark, data_dir))


CATALOG_COVERAGE_SQL = f"""
WITH {SPLITS_CTE}, {ENTRIES_CTE},
shown AS (
    SELECT recommender, item_id, count(*) AS c FROM entries WHERE entry_no <= 10 GROUP BY ALL
),
shelves AS (
    SELECT recommender, unnest((SELECT list(item_id) FROM movies)) AS item_id
    FROM (SELECT DISTINCT recommender FROM ranked_lists)
),
ascending AS (
    SELECT recommender, coalesce(c, 0) AS c, coalesce(item_pop, 0) AS item_pop,
        row_number() OVER (PARTITION BY recommender ORDER BY coalesce(c, 0)) AS i,
        count(*) OVER (PARTITION BY recommender) AS n
    FROM shelves LEFT JOIN shown USING (recommender, item_id) LEFT JOIN popularity USING (item_id)
)
SELECT recommender, sum(c)::BIGINT AS exposures, count(*) FILTER (c > 0) AS items_shown,
    items_shown / n AS coverage, sum(c * item_pop) / nullif(exposures, 0) AS mean_item_pop,
    sum((2 * i - n - 1) * c) / (n * nullif(exposures, 0)) AS gini
FROM ascending GROUP BY recommender, n
"""
