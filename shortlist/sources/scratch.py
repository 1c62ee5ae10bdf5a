"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table cuts lineage, survives the loss of any executor and gives the planner true sizes.
Scratch data lasts until the enclosing ``scratch_scope`` ends, or else until the application does.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from shortlist.sources.files import TemporaryFolder

T = TypeVar("T")

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_root(spark: SparkSession) -> str:
    """Return the scratch root directory, which is accessible to all executors."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local_mode(spark):
        return local_temp_root()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def local_temp_root() -> str:
    """Return the URI of the local temp directory. Only suitable for single-machine sessions."""
    return Path(tempfile.gettempdir()).as_uri()


def create_temp_folder(spark: SparkSession, root: str, label: str) -> TemporaryFolder:
    return TemporaryFolder(spark, f"{root}/shortlist-{label}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release the scratch directories, caches and broadcasts created in the block on exit."""
    with ExitStack() as resources, owned_by(resources):
        yield


@contextmanager
def owned_by(resources: ExitStack) -> Iterator[None]:
    """Retain scratch data created in the block until ``resources`` is closed."""
    token = _scope.set(resources)
    try:
        yield
    finally:
        _scope.reset(token)


def register_cleanup(callback: Callable[[], object]) -> None:
    """Run ``callback`` when the enclosing scope exits. Does nothing outside a scope."""
    resources = _scope.get()
    if resources is not None:
        resources.callback(callback)


def lazy_in_scope(factory: Callable[[], T]) -> Callable[[], T]:
    """Return a lazy, memoized ``factory`` whose scratch data belongs to the current scope."""
    return functools.cache(functools.partial(copy_context().run, factory))


def scratch_folder(spark: SparkSession, label: str) -> str:
    folder = create_temp_folder(spark, shared_root(spark), label)
    register_cleanup(folder.remove)
    return folder.path


def materialize(
    df: DataFrame,
    label: str,
    reader_session: SparkSession | None = None,
    options: Mapping[str, int] | None = None,
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, using ``reader_session`` if given."""
    spark = reader_session or df.sparkSession
    path = f"{scratch_folder(spark, label)}/rows"
    df.write.options(**options or {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def register_shuffle_cleanup(df: DataFrame) -> None:
    """Delete the shuffle files of a collected or cached ``df`` when the enclosing scope exits.

    Spark only cleans them up after a driver garbage collection, so a loop can fill the disks first.
    Shuffle files backing a cache that is still in use at that point are retained.
    """
    register_cleanup(df.rdd.cleanShuffleDependencies)


def release_shuffles(df: DataFrame) -> None:
    """Delete the shuffle files of a collected ``df`` immediately. Reusing it recomputes them."""
    df.rdd.cleanShuffleDependencies(blocking=True)


def release_finished_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files from completed writes, which no DataFrame references.

    This is the garbage collection that ``spark.cleaner.periodicGC.interval`` runs every 30 minutes.
    It pauses the driver, so call it between the large stages of a job rather than in a loop.
    """
    spark._jvm.System.gc()


class RollingScratch:
    """Scratch storage for iterative jobs that retains only the latest ``keep`` steps on disk."""

    def __init__(self, keep: int = 1):
        self._keep = keep
        self._live: list[ExitStack] = []
        register_cleanup(self.close)

    @contextmanager
    def step(self) -> Iterator[None]:
        self._live.append(ExitStack())
        with owned_by(self._live[-1]):
            yield
        while len(self._live) > self._keep:
            self._live.pop(0).close()

    def close(self) -> None:
        while self._live:
            self._live.pop().close()
