"""Helpers that load the standard tables as library objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shortlist.models.ranker import Ranker
from shortlist.models.retrieval import RetrievalModel
from shortlist.operators.events import filter_complete_events
from shortlist.operators.features import Examples
from shortlist.operators.recommender import Recommender
from shortlist.operators.retrieval import Retriever
from shortlist.operators.splits import Splits
from shortlist.sources import text
from shortlist.sources.scratch import scratch_folder
from shortlist.sources.tables import load_table

DELIVERY = "delivery"
DELIVERY_START = "2024-12-01 00:00:00Z"


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_events(load_table(spark, data_dir, "ratings"))


def splits(spark: SparkSession, data_dir: str) -> Splits:
    return Splits.of_log(load_table(spark, data_dir, "ratings"))


def examples(spark: SparkSession, data_dir: str) -> Examples:
    return Examples.of_table(load_table(spark, data_dir, "ranker_examples"))


def load_retrieval_model(spark: SparkSession, data_dir: str) -> RetrievalModel:
    return RetrievalModel.of_vectors(load_table(spark, data_dir, "item_factors"))


def load_retriever(spark: SparkSession, data_dir: str) -> Retriever:
    return Retriever(load_table(spark, data_dir, "item_factors"))


def ranker(spark: SparkSession, data_dir: str) -> Ranker:
    nodes = load_table(spark, data_dir, "ranker_nodes")
    return Ranker.of_tables(nodes, load_table(spark, data_dir, "ranker_features"))


def recommender(
    spark: SparkSession, data_dir: str, history: Splits | None = None
) -> Recommender:
    """Build a recommender from the saved retrieval model and ranker.

    ``history`` defaults to the train split of all ratings.
    """
    history = (history or splits(spark, data_dir)).materialized()
    catalog = load_table(spark, data_dir, "movies")
    return Recommender(
        history, catalog, load_retriever(spark, data_dir), ranker(spark, data_dir)
    )


def text_files_dir(spark: SparkSession, data_dir: str, table: str, column: str) -> str:
    """Write a table's raw lines to text files in a scratch folder and return the folder path."""
    folder = f"{scratch_folder(spark, 'text')}/{table}"
    text.write_lines(load_table(spark, data_dir, table), column, folder)
    return folder


def is_newly_loaded(start: str) -> Column:
    """Return a predicate matching rows loaded at or after the ``start`` timestamp."""
    return col("loaded_at") >= lit(start).cast("timestamp")
