"""SparkSession setup for the jobs. The library also works with any existing session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shortlist.sources.scratch import is_local_mode

# Streaming state holds a row per user, item or request, which exceeds executor heaps on a cluster.
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # List aggregations have many small groups; the default falls back to sorting after 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Python workers reallocate the same buffers for every batch, so let malloc retain the memory.
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(128 * 2**20),
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 * 2**20),
}

# Text data fills Spark's default 64 MiB Arrow batch, and a task holds several copies off-heap.
TEXT_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20)}


def build_session(
    app_name: str = "shortlist",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    if (
        not is_local_mode(spark)
        and spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None
    ):
        spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_STATE_STORE_PROVIDER)
    return spark


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
