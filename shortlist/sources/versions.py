"""Atomic, versioned publishing of job output.

A job writes to a new subdirectory of its output directory and then creates an empty commit marker
with the same name under ``_commits``. Readers only use committed versions, so they never see partial
output, and an interrupted job leaves the previous version current. Nothing is overwritten or
deleted. Each directory supports a single writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shortlist.sources import files

FULL = "full"
CHANGE = "change"
# Supersedes the live versions starting from the version number stored in its label.
COMPACTED = "folded"
VERSION_NAME_PATTERN = re.compile(rf"\d+-({FULL}|{CHANGE}|{COMPACTED})-[0-9a-f]{{8}}-")


class Version(NamedTuple):
    number: int
    kind: str
    label: str
    path: str


def committed_versions(spark: SparkSession, folder: str) -> list[Version]:
    """Return all committed versions, oldest first."""
    versions = []
    for name in files.list_names(spark, f"{folder}/_commits"):
        number, kind, _, label = name.split("-", 3)
        versions.append(Version(int(number), kind, label, f"{folder}/{name}"))
    return versions


def live_versions(spark: SparkSession, folder: str) -> list[Version]:
    """Return the versions that make up the current snapshot. All others can be archived."""
    live: list[Version] = []
    for version in _versions_since_last_full(spark, folder):
        while (
            version.kind == COMPACTED and live and live[-1].number >= int(version.label)
        ):
            live.pop()
        live.append(version)
    return live


def superseded_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the directories no reader needs: superseded versions and uncommitted writes."""
    live_paths = {version.path for version in live_versions(spark, folder)}
    names = filter(VERSION_NAME_PATTERN.match, files.list_names(spark, folder))
    return sorted({f"{folder}/{name}" for name in names} - live_paths)


def applied_change_labels(spark: SparkSession, folder: str) -> list[str]:
    """Return the labels of the changes in the current snapshot. Only a full version resets them."""
    return [
        version.label
        for version in _versions_since_last_full(spark, folder)
        if version.kind == CHANGE
    ]


def base_label(spark: SparkSession, folder: str) -> str | None:
    """Return the label of the full version that the current snapshot is based on, if any."""
    return next(
        (v.label for v in _versions_since_last_full(spark, folder) if v.kind == FULL),
        None,
    )


def is_published(spark: SparkSession, folder: str, label: str) -> bool:
    """Return whether any committed version has this label, including superseded versions."""
    return any(version.label == label for version in committed_versions(spark, folder))


def current_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest version, or ``folder`` itself if it has no versions."""
    versions = committed_versions(spark, folder)
    return versions[-1].path if versions else folder


@contextmanager
def publish(
    spark: SparkSession, folder: str, label: str = "run", kind: str = FULL
) -> Iterator[str]:
    """Yield an output path and commit it as the latest version if the block succeeds.

    ``label`` identifies the version's input, so a rerun can detect that it was already processed.
    """
    if not all(char.isalnum() or char in "-_." for char in label):
        raise ValueError(
            f"a label holds only letters, digits, '-', '_' and '.': {label!r}"
        )
    previous_versions = committed_versions(spark, folder)
    number = previous_versions[-1].number + 1 if previous_versions else 0
    name = f"{number:09d}-{kind}-{uuid.uuid4().hex[:8]}-{label}"
    yield f"{folder}/{name}"
    if committed_versions(spark, folder)[-1:] != previous_versions[-1:]:
        raise RuntimeError(f"another job published to {folder} in the meantime")
    files.write_bytes(spark, f"{folder}/_commits/{name}", b"")


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet with a sidecar schema file, so that even an empty table can be read back."""
    if partition_by:
        df = df.select(*df.drop(*partition_by).columns, *partition_by)
    df.write.partitionBy(*partition_by).parquet(path)
    write_schema(df, path)


def write_partitions(
    df: DataFrame, path: str, partition_col: str, values: Sequence[str]
) -> None:
    """Write the ``partitionBy`` layout with one pass per partition value. Use this when
    recomputing ``df`` is cheaper than sorting it."""
    data_cols = df.drop(partition_col).columns
    for value in values:
        df.filter(df[partition_col] == value).select(*data_cols).write.parquet(
            f"{path}/{partition_col}={value}"
        )
    write_schema(df.select(*data_cols, partition_col), path)


def read_parquet(spark: SparkSession, *paths: str, **options: object) -> DataFrame:
    """Read Parquet directories that share a schema, using the sidecar schema file if present."""
    if not files.exists(spark, f"{paths[0]}/_schema.json"):
        return spark.read.parquet(*paths, **options)
    return spark.read.schema(read_schema(spark, paths[0])).parquet(*paths, **options)


def read_schema(spark: SparkSession, path: str) -> StructType:
    return StructType.fromJson(files.read_json(spark, f"{path}/_schema.json"))


def write_schema(df: DataFrame, path: str) -> None:
    files.write_json(df.sparkSession, f"{path}/_schema.json", df.schema.jsonValue())


def _versions_since_last_full(spark: SparkSession, folder: str) -> list[Version]:
    versions = committed_versions(spark, folder)
    start = max(
        (index for index, version in enumerate(versions) if version.kind == FULL),
        default=0,
    )
    return versions[start:]
