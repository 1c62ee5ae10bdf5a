"""Genre parsing and encoding. Tokens match exactly: no trimming, case folding or normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    lit,
    split,
    transform,
)

from shortlist.functions.columns import evaluate_once

GENRE_PREFIX = "genre_"


def split_genres(genres: Column | str = "genres") -> Column:
    """Split a pipe-delimited string into distinct non-empty tokens; null gives an empty array."""
    tokens = split(coalesce(genres, lit("")), r"\|")
    return array_distinct(array_remove(tokens, ""))


def multi_hot_encode(tokens: Column, vocabulary: Column) -> Column:
    """Return one 0/1 flag per vocabulary entry, or all zeros if ``tokens`` is null."""
    return evaluate_once(
        coalesce(tokens, array()),
        lambda arr: transform(
            vocabulary, lambda term: array_contains(arr, term).cast("byte")
        ),
    )
