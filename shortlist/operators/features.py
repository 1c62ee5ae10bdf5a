"""Ranker features: retrieval score, training set counts and genre flags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    struct,
)

from shortlist import settings
from shortlist.functions.columns import array_literal, quoted_col
from shortlist.functions.genres import GENRE_PREFIX, split_genres, multi_hot_encode
from shortlist.operators.ordering import count_before
from shortlist.operators.skew import lookup_join
from shortlist.operators.splits import Splits
from shortlist.sources.scratch import materialize

NUMERIC_FEATURES = ("als_score", "item_pop", "user_act")
NON_FEATURE_COLUMNS = (
    "example_id",
    "split_name",
    "user_id",
    "item_id",
    "label",
    "qid",
    "origin",
    "slot",
)


def distinct_genres(catalog: DataFrame) -> DataFrame:
    return catalog.select(explode(split_genres()).alias("genre")).distinct()


def build_genre_vocabulary(catalog: DataFrame) -> DataFrame:
    """Return ``genre, idx``, indexing the catalog's genres from 0 in code point order."""
    numbered = count_before(
        materialize(distinct_genres(catalog), "genres"), [], ["genre"], "idx"
    )
    return numbered.withColumn("idx", col("idx").cast("int"))


@dataclass(frozen=True)
class GenreEncoding:
    """Multi-hot encoding of the catalog's genres.

    ``vocabulary`` is ``genre, idx``; ``flags`` is ``item_id, genre_flags``, with each array in
    vocabulary order.
    """

    vocabulary: DataFrame
    flags: DataFrame
    width: int

    @classmethod
    def of_catalog(cls, catalog: DataFrame) -> GenreEncoding:
        """Encode genres using an array literal, or a join if the vocabulary is too large."""
        spark = catalog.sparkSession
        limit = settings.block_rows(spark)
        genres = sorted(
            row.genre for row in distinct_genres(catalog).limit(limit + 1).collect()
        )
        if len(genres) > limit:
            return cls._by_join(catalog)
        genre_array = array_literal(genres, "array<string>")
        vocabulary = spark.range(0, 1, 1, 1).select(
            posexplode(genre_array).alias("idx", "genre")
        )
        flags = catalog.select(
            "item_id",
            multi_hot_encode(split_genres(), genre_array).alias("genre_flags"),
        )
        return cls(vocabulary.select("genre", "idx"), flags, len(genres))

    @classmethod
    def _by_join(cls, catalog: DataFrame) -> GenreEncoding:
        vocabulary = build_genre_vocabulary(catalog)
        width = vocabulary.count()
        genre_indices = (
            catalog.select("item_id", explode_outer(split_genres()).alias("genre"))
            .join(vocabulary, "genre", "left")
            .groupBy("item_id")
            .agg(collect_list("idx").alias("slots"))
        )
        flags = multi_hot_encode(col("slots"), sequence(lit(0), lit(width - 1)))
        return cls(
            vocabulary,
            genre_indices.select("item_id", flags.alias("genre_flags")),
            width,
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``genre_flags``; items missing from the catalog get all zeros."""
        zeros = array_repeat(lit(0).cast("tinyint"), self.width)
        return lookup_join(df, self.flags, "item_id").withColumn(
            "genre_flags", coalesce("genre_flags", zeros)
        )


def add_count_features(df: DataFrame, splits: Splits) -> DataFrame:
    """Add ``item_pop`` and ``user_act``, defaulting to 0 for ids with no training events."""
    with_item_pop = lookup_join(df, splits.item_popularity(), "item_id")
    with_counts = lookup_join(with_item_pop, splits.user_activity(), "user_id")
    return with_counts.fillna(0, ["item_pop", "user_act"])


@dataclass(frozen=True)
class Examples:
    """Labelled rows and a mapping from feature name to column expression, in table order.

    Rows have ``example_id, split_name, user_id, item_id, label``. Rows with the same split and user
    form a ranking group, within which ``example_id`` is unique.
    """

    rows: DataFrame
    features: Mapping[str, Column]

    @classmethod
    def of_table(cls, df: DataFrame, genres: Sequence[str] = ()) -> Examples:
        """Build examples, treating every column not in ``NON_FEATURE_COLUMNS`` as a feature.

        ``genres`` names the elements of ``genre_flags``. Flags are stored as an array because
        genres may differ only in case, while column names are case-insensitive.
        """
        features = {}
        for name in df.columns:
            if name == "genre_flags":
                flags = col(name)
                features |= {
                    GENRE_PREFIX + genre: flags[idx] for idx, genre in enumerate(genres)
                }
            elif name not in NON_FEATURE_COLUMNS:
                features[name] = quoted_col(name)
        return cls(df, features)

    def split(self, split_name: str) -> Examples:
        return self.with_rows(self.rows.filter(col("split_name") == split_name))

    def with_rows(self, df: DataFrame) -> Examples:
        return Examples(df, self.features)

    def aligned(self, feature_names: Sequence[str]) -> list[Column]:
        """Return the named feature columns in order, using 0 for nulls and missing features."""
        zero = lit(0).cast("tinyint")
        return [
            coalesce(self.features[name], zero) if name in self.features else zero
            for name in feature_names
        ]

    def vector(self, feature_names: Sequence[str]) -> Column:
        return array(*self.aligned(feature_names)).cast("array<double>")

    def groups(self) -> DataFrame:
        """Return each ranking group's size and number of positive-negative training pairs."""
        item_counts = self.rows.groupBy(
            "split_name", col("user_id").alias("qid"), "item_id"
        ).agg(count("*").alias("copies"), F.sum("label").alias("positives"))
        group_sizes = item_counts.groupBy("split_name", "qid").agg(
            F.sum("copies").alias("group_size"),
            count("*").alias("distinct_items"),
            F.sum("positives").alias("positives"),
        )
        return group_sizes.withColumn(
            "pairs", expr("positives * (group_size - positives)")
        )

    def percentiles(self, feature_names: Sequence[str]) -> DataFrame:
        """Approximate percentiles 1 to 99 per split and feature, with at most 0.01% rank error."""
        probabilities = array_literal(
            [pct / 100 for pct in range(1, 100)], "array<double>"
        )
        sketches = (
            struct(
                lit(name).alias("feature_name"),
                percentile_approx(value.cast("double"), probabilities, 10_000).alias(
                    "estimates"
                ),
            )
            for name, value in zip(feature_names, self.aligned(feature_names))
        )
        return (
            self.rows.groupBy("split_name")
            .agg(count("*").alias("row_count"), array(*sketches).alias("sketches"))
            .selectExpr("split_name", "row_count", "inline(sketches)")
            .selectExpr("*", "posexplode(estimates) AS (at, estimate)")
            .selectExpr(
                "split_name", "feature_name", "at + 1 AS pct", "row_count", "estimate"
            )
        )

    def truth(self) -> DataFrame:
        """Return the ground truth: distinct ``split_name, user_id, item_id`` with label 1."""
        return (
            self.rows.filter("label = 1")
            .select("split_name", "user_id", "item_id")
            .distinct()
        )
