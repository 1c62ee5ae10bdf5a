"""Command-line interface for the corpus jobs: ``python -m shortlist.llm <command> --help``.

An input is plain Parquet or the output directory of another command, so commands can be chained.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from shortlist.commands import Args, CommandLineApp, settings_from_args
from shortlist.llm import (
    collocations,
    decontamination,
    jaccard_join,
    manifest,
    near_duplicates,
    passages,
)
from shortlist.sources import versions
from shortlist.sources.scratch import scratch_scope
from shortlist.sources.stored_table import StoredTable

PROGRAM = CommandLineApp(
    "shortlist.llm", "Prepare text corpora for language-model training on Spark."
)
command, main = PROGRAM.command, PROGRAM.main


@dataclass(frozen=True)
class SimilarityOptions:
    shingle_words: int = 5
    threshold: float = 0.8


@command("documents output", SimilarityOptions)
def drop_near_duplicates(spark: SparkSession, args: Args):
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    _run_operator(
        spark,
        args,
        near_duplicates.drop_near_duplicates,
        args.shingle_words,
        args.threshold,
    )


@command("documents output")
def strip_passages(spark: SparkSession, args: Args):
    """Deduplicate long passages, keeping each only in the first document that contains it."""
    _run_operator(spark, args, passages.strip_repeated_passages)


@command("documents benchmark output")
def drop_leaks(spark: SparkSession, args: Args):
    """Drop documents that contain a benchmark item, verbatim or lightly edited."""
    _run_operator(spark, args, decontamination.drop_leaks, _read(spark, args.benchmark))


@command("documents output", SimilarityOptions)
def jaccard_classes(spark: SparkSession, args: Args):
    """Assign each document a class using an exact Jaccard similarity join on word shingles."""
    _run_operator(
        spark, args, jaccard_join.jaccard_classes, args.shingle_words, args.threshold
    )


@command("documents output", collocations.CollocationConfig)
def mine_collocations(spark: SparkSession, args: Args):
    """Count and score each language's frequent phrases."""
    _run_operator(
        spark,
        args,
        collocations.mine_collocations,
        settings_from_args(collocations.CollocationConfig, args),
    )


@command("documents manifest")
def build_manifest(spark: SparkSession, args: Args):
    """Write a proof for every document and print the root hash, which should be stored securely."""
    with scratch_scope():
        corpus_manifest = manifest.build_manifest(_read(spark, args.documents))
        corpus_manifest.save(args.manifest)
    return {"root": corpus_manifest.root}


@command("documents manifest root output")
def verify_manifest(spark: SparkSession, args: Args):
    """Write the audit findings, and fail if the documents do not match the trusted root hash."""
    trusted_manifest = replace(
        manifest.Manifest.load(spark, args.manifest), root=args.root
    )
    with scratch_scope():
        audit = trusted_manifest.audit(_read(spark, args.documents))
        StoredTable(spark, args.output).replace(audit.findings)
    if not audit.intact:
        raise SystemExit(
            f"the documents do not have the root {args.root}; see {args.output}"
        )


def _read(spark: SparkSession, path: str) -> DataFrame:
    if versions.live_versions(spark, path):
        return StoredTable(spark, path).read()
    return spark.read.parquet(path)


def _run_operator(
    spark: SparkSession,
    args: Args,
    operator: Callable[..., DataFrame],
    *options: object,
) -> None:
    """Apply ``operator`` to the documents, write the result and clean up intermediate tables."""
    with scratch_scope():
        StoredTable(spark, args.output).replace(
            operator(_read(spark, args.documents), *options)
        )
