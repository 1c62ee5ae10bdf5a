"""Recall and binary-relevance NDCG for a single ranked list. Positions are 1-based."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    coalesce,
    get,
    least,
    lit,
    log2,
    size,
    transform,
    when,
)

from shortlist.functions.columns import array_literal


def dcg_discount(position: Column) -> Column:
    return 1.0 / log2(position + 1)


def ideal_dcg(truth_size: Column, k: int) -> Column:
    """Return the ideal DCG@k for ``truth_size`` relevant items, or null if there are none."""
    cumulative_gains = accumulate(
        1.0 / math.log2(position + 1) for position in range(1, k + 1)
    )
    return get(
        array_literal(cumulative_gains, "array<double>"), least(truth_size, lit(k)) - 1
    )


def ground_truth_set(relevant_items: Column) -> Column:
    """Return the distinct non-null items, or null if there are none, as metrics are undefined."""
    truth = array_distinct(array_compact(relevant_items))
    return when(size(truth) > 0, truth)


def _top_k(items: Column, k: int) -> Column:
    return F.slice(coalesce(items, array()), 1, k)


def recall(items: Column, truth: Column, k: int) -> Column:
    """Return the fraction of ``truth`` in the top ``k`` items, or null if ``truth`` is null."""
    num_hits = size(array_intersect(_top_k(items, k), truth))
    return when(truth.isNotNull(), num_hits / size(truth))


def ndcg(items: Column, truth: Column, k: int) -> Column:
    """Return NDCG@k, or null if ``truth`` is null. Every occurrence of a relevant item counts."""
    gains = transform(
        _top_k(items, k),
        lambda item, i: when(
            array_contains(truth, item), dcg_discount(i + 1)
        ).otherwise(0.0),
    )
    dcg = aggregate(gains, lit(0.0), lambda acc, x: acc + x)
    return when(truth.isNotNull(), dcg / ideal_dcg(size(truth), k))
