"""Monitoring checks for deployed models and recommenders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    forall,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from shortlist.functions.columns import array_literal
from shortlist.functions.genres import GENRE_PREFIX
from shortlist.operators.features import NUMERIC_FEATURES, Examples, distinct_genres
from shortlist.operators.lists import explode_ranked
from shortlist.operators.requests import DEFAULT_CANDIDATES, DEFAULT_K
from shortlist.operators.reranking import item_feature_names, item_features
from shortlist.operators.retrieval import Retriever
from shortlist.operators.skew import lookup_join, disable_broadcast
from shortlist.operators.splits import VAL, Splits
from shortlist.sources.scratch import materialize


def validate_model_bundle(
    splits: Splits,
    catalog: DataFrame,
    item_vectors: DataFrame,
    ranker_features: DataFrame,
) -> DataFrame:
    """Report mismatches between saved models and current data as ``finding, subject, train_rows``."""
    vectors = item_vectors.select(
        "item_id", forall("factors", lambda x: x == 0).alias("is_zero")
    )
    catalog_items = catalog.select("item_id", lit(True).alias("listed"))
    model_items = vectors.join(catalog_items, "item_id", "left")
    items = splits.item_popularity().join(model_items, "item_id", "full")
    has_vector = isnotnull("is_zero")
    findings = array(
        when(~has_vector, "no_vector"),
        when(col("is_zero"), "zero_vector"),
        when(has_vector & isnull("item_pop"), "not_in_train"),
        when(has_vector & isnull("listed"), "not_in_catalog"),
    )
    item_findings = items.select(
        explode(array_compact(findings)).alias("finding"),
        col("item_id").cast("string").alias("subject"),
        coalesce("item_pop", lit(0)).alias("train_rows"),
    )

    genre_features = distinct_genres(catalog).select(concat(lit(GENRE_PREFIX), "genre"))
    numeric_features = catalog.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(NUMERIC_FEATURES)))
    )
    available_features = genre_features.union(numeric_features).toDF("offered")
    feature_findings = (
        ranker_features.join(
            available_features, col("feature_name") == col("offered"), "full"
        )
        .filter("feature_name IS NULL OR offered IS NULL")
        .selectExpr(
            "IF(offered IS NULL, 'missing_feature', 'unused_feature') AS finding",
            "coalesce(feature_name, offered) AS subject",
        )
    )
    return item_findings.unionByName(feature_findings, allowMissingColumns=True)


def compute_feature_drift(
    examples: Examples,
    splits: Splits,
    catalog: DataFrame,
    retriever: Retriever,
    features: Sequence[str],
) -> DataFrame:
    """Return each feature's mean and standard deviation in training rows and current candidates.

    Sampled negatives, which have a retrieval score of exactly 0, are excluded from the training
    statistics.
    """
    retrieved = examples.split(VAL).rows.filter("als_score != 0")
    train_columns = dict(zip(features, examples.aligned(features)))
    train_stats = _feature_stats(
        retrieved,
        {name: (avg(x), stddev_pop(x)) for name, x in train_columns.items()},
        "train",
    )

    # Pre-aggregate candidates by item so that item features are joined only once per item.
    candidate_lists = retriever.candidates(splits.cells, DEFAULT_CANDIDATES)
    candidates = explode_ranked(
        candidate_lists, "user_act", item_id="item_ids", als_score="als_scores"
    )
    user_dependent_features = ("als_score", "user_act")
    per_item = candidates.groupBy("item_id").agg(
        count("*").alias("n"),
        *(avg(name).alias(name) for name in user_dependent_features),
        *(var_pop(name).alias(f"{name}_variance") for name in user_dependent_features),
    )
    feature_table = disable_broadcast(
        item_features(splits.item_popularity(), catalog, features)
    )
    zero = lit(0.0)
    moments_by_name = {
        name: (col(name), col(f"{name}_variance")) for name in user_dependent_features
    }
    for i, name in enumerate(item_feature_names(features)):
        moments_by_name[name] = coalesce(col("factors")[i], zero), zero

    moments = [moments_by_name.get(name, (zero, zero)) for name in features]
    means, variances = (
        array(*(pair[i] for pair in moments)).cast("array<double>") for i in (0, 1)
    )
    item_moments = per_item.join(feature_table, "item_id", "left").select(
        "n", means.alias("m"), variances.alias("v")
    )
    item_moments = materialize(item_moments, "item-moments")

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("n") * value) / F.sum("n")

    # Pool variances around the global mean to avoid precision loss on large, nearly equal values.
    mean, variance = col("m"), col("v")
    _, *global_means = item_moments.agg(
        count("*"), *(weighted_mean(mean[i]) for i in range(len(features)))
    ).first()
    serve_moments = {
        name: (
            weighted_mean(mean[i]),
            sqrt(weighted_mean(variance[i] + (mean[i] - global_mean) ** 2)),
        )
        for i, (name, global_mean) in enumerate(zip(features, global_means))
    }
    serve_stats = _feature_stats(item_moments, serve_moments, "serve")
    return train_stats.join(serve_stats, "feature_name")


def _feature_stats(
    df: DataFrame, moments: Mapping[str, tuple[Column, Column]], prefix: str
) -> DataFrame:
    means, stddevs = (array(*(pair[i] for pair in moments.values())) for i in (0, 1))
    summary = df.agg(
        count("*"),
        means.cast("array<double>").alias(f"{prefix}_mean"),
        stddevs.cast("array<double>").alias(f"{prefix}_sd"),
    ).withColumn("feature_name", array_literal(moments, "array<string>"))
    return summary.select(
        inline(arrays_zip("feature_name", f"{prefix}_mean", f"{prefix}_sd"))
    )


def coverage(
    lists: DataFrame, catalog: DataFrame, splits: Splits, k: int = DEFAULT_K
) -> DataFrame:
    """Compute catalog coverage and the Gini index of exposure for each recommender's top ``k``."""
    catalog_size = catalog.count()
    items = (
        catalog.select("item_id")
        .join(splits.item_popularity(), "item_id", "left")
        .fillna(0)
    )
    top_k_item = explode_outer(F.slice("item_ids", 1, k))
    recommendations = lists.select("recommender", top_k_item.alias("item_id"))
    per_item = lookup_join(
        recommendations.groupBy("recommender", "item_id").count(), items, "item_id"
    )

    # Group items by exposure count. A recommender has at most sqrt(2 x exposures) distinct counts,
    # so the sort for the Gini index stays small regardless of catalog size.
    histogram = per_item.groupBy("recommender", "count").agg(
        count("item_pop").alias("items"),
        F.sum("item_pop").cast("double").alias("popularity"),
    )
    cumulative_items = F.sum("items").over(
        Window.partitionBy("recommender").orderBy(desc("count"))
    )
    weight = col("items").cast("double") * (
        catalog_size - 2 * cumulative_items + col("items")
    )
    exposures = F.sum(col("count") * col("items"))
    gini_numerator = F.sum(col("count") * col("weight"))
    return (
        histogram.withColumn("weight", weight)
        .groupBy("recommender")
        .agg(
            exposures.alias("exposures"),
            F.sum("items").alias("items_shown"),
            try_divide(F.sum("items"), lit(catalog_size)).alias("coverage"),
            try_divide(expr("sum(count * popularity)"), exposures).alias(
                "mean_item_pop"
            ),
            try_divide(gini_numerator, exposures * float(catalog_size)).alias("gini"),
        )
    )


def estimate_reach(train: DataFrame) -> DataFrame:
    """Return ``item_id, item_pop, reach``: event counts and HyperLogLog distinct user estimates."""
    sketch = hll_sketch_agg("user_id", lgConfigK=12)
    counts = train.groupBy("item_id").agg(
        count("*").alias("item_pop"), hll_sketch_estimate(sketch).alias("reach")
    )
    return counts.withColumn("reach", expr("greatest(1, least(reach, item_pop))"))
