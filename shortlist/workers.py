"""Helpers for distributing code and size-checked data to Python workers."""

from __future__ import annotations

import functools
import gc
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shortlist.sources import files, scratch

Batches = Iterator[pa.RecordBatch]

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = scratch.create_temp_folder(spark, scratch.shared_root(spark), "code")
        zip_path = f"{folder.path}/{Path(folder.path).name}.zip"
        files.write_bytes(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value until the enclosing scratch scope exits. The caller must check its size."""
    ship_package(spark)
    broadcast = spark.sparkContext.broadcast(value)
    scratch.register_cleanup(broadcast.destroy)
    return broadcast


def map_partitions(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``kernel`` to the Arrow batches of each partition."""
    ship_package(df.sparkSession)

    def apply_kernel(batches: Batches) -> Batches:
        _freeze_worker_gc()
        return kernel(batches)

    return df.mapInArrow(apply_kernel, schema)


def map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``kernel`` to each non-empty Arrow batch independently."""
    return map_partitions(df, lambda batches: map(kernel, filter(len, batches)), schema)


def map_objects(rdd: RDD, kernel: Callable[[Iterator], Iterable]) -> RDD:
    """Apply ``kernel`` to each partition of an RDD. The package must already be shipped."""

    def apply_kernel(partition: Iterator) -> Iterable:
        _freeze_worker_gc()
        return kernel(partition)

    return rdd.mapPartitions(apply_kernel)


@functools.cache
def _freeze_worker_gc() -> None:
    # Spark runs a full garbage collection after every task, and traversing the imported modules
    # takes longer than a short task itself. Freezing them once excludes them from later collections.
    gc.freeze()
