"""Corpus pipeline: language identification, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages but the last preserve their input columns, including extra columns with arbitrary names. The
first stage drops rows with a null ``doc_id`` or a null or empty text; for duplicate ids, it keeps
the row whose text sorts first. Deduplication keeps the smallest id, texts are never truncated, and
empty input produces empty output. Each stage also handles these edge cases when run standalone.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from shortlist.llm import bpe
from shortlist.llm.decontamination import drop_leaks
from shortlist.llm.documents import materialize_result
from shortlist.llm.language import drop_unidentified, fit_trigram_model
from shortlist.llm.near_duplicates import drop_near_duplicates
from shortlist.llm.passages import strip_repeated_passages
from shortlist.llm.queries import RANKS_FILE
from shortlist.llm.vocabulary import vocabulary_path
from shortlist.sources.scratch import RollingScratch
from shortlist.sources.tables import load_table


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified and correct ``lang`` for the rest."""
    return drop_unidentified(docs, fit_trigram_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each long passage only in the first document containing it; recompute ``n_chars``."""
    return strip_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_leaks(docs, load_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and SHA-256 of the decoded bytes."""
    return bpe.encode(docs, vocabulary_path(RANKS_FILE), and_decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    scratch = RollingScratch()
    for name, stage in STAGES:
        with scratch.step():
            docs = materialize_result(partial(stage, spark, docs, sf_dir), name)
    return docs
