"""A hash-bucketed Parquet layout for looking up keys without a full table scan.

Each row stores a hash of its key in a hidden column. The top bits of the hash select a bucket
directory, and files are sorted by hash and written with small pages. Reads filter on the hash, so
Spark opens only the matching buckets and Parquet's page index prunes to about one page per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, shiftleft, shiftright, xxhash64

from shortlist import settings
from shortlist.kernels.arrays import batch_slices
from shortlist.sources import files, versions

BLOCKS_PER_BUCKET = 16
PAGES_PER_BLOCK = 128
MAX_BUCKET_BITS = 16
INNER_BITS = 46
# Parquet prunes by individual value for IN lists up to this size, and only by min/max beyond it.
HASHES_PER_LIST = 10
# A predicate on this many hashes still compiles into a single method of generated code.
HASHES_PER_SCAN = 1024
MAX_SCANS = 16

# Files are stored in NUMBER-.../_bucket=N/, or directly in NUMBER-.../, which counts as bucket 1.
_FROM_PARENT, _FROM_GRANDPARENT = (
    f"substring_index(_metadata.file_path, '/', -{n})" for n in "23"
)
_IN_BUCKET_DIR_EXPR = f"startswith({_FROM_PARENT}, '_bucket=')"
FILE_BUCKET_EXPR = f"IF({_IN_BUCKET_DIR_EXPR}, int(substr(substring_index({_FROM_PARENT}, '/', 1), 9)), 1)"
FILE_VERSION_EXPR = f"bigint(substring_index(IF({_IN_BUCKET_DIR_EXPR}, {_FROM_GRANDPARENT}, {_FROM_PARENT}), '-', 1))"


@dataclass(frozen=True)
class KeyLayout:
    """Buckets rows by the first of ``columns`` and sorts each bucket by a hash of all of them.

    Buckets use binary heap numbering: bucket b splits into 2b and 2b + 1 at the next level. This
    allows directories with different bucket counts to be read together.
    """

    columns: Sequence[str]

    def write(self, rows: DataFrame, path: str, in_buckets: bool) -> None:
        """Write ``rows`` sorted by key hash. Skips the count and shuffle unless ``in_buckets``."""
        block_rows = settings.block_rows(rows.sparkSession)
        bucket_bits = (
            (rows.count() // (BLOCKS_PER_BUCKET * block_rows)).bit_length()
            if in_buckets
            else 0
        )
        hashed_df = rows.withColumn("_hash", self._hash())
        partition_cols = []
        if bucket_bits:
            bucket = shiftright(
                self._finest_bucket(), max(MAX_BUCKET_BITS - bucket_bits, 0)
            )
            hashed_df = hashed_df.withColumn("_bucket", bucket).hint(
                "rebalance", "_bucket"
            )
            partition_cols = ["_bucket"]
        writer = hashed_df.sortWithinPartitions(
            *partition_cols, "_hash"
        ).write.partitionBy(*partition_cols)
        page_rows = max(block_rows // PAGES_PER_BLOCK, 1)
        writer.option("parquet.page.row.count.limit", page_rows).parquet(path)
        versions.write_schema(rows, path)

    def conditions(self, near: DataFrame, paths: Sequence[str]) -> list[str]:
        """Return disjoint predicates for ``scan_versions`` that together cover the keys in ``near``.

        Small key sets are filtered by individual hash. If there are too many keys, their buckets
        are read in full. A table that is too small to be bucketed gets a full scan.
        """
        spark = near.sparkSession
        names = (name for path in paths for name in files.list_names(spark, path))
        stored_buckets = {
            int(name.partition("=")[2]) for name in names if name.startswith("_bucket=")
        }
        if not stored_buckets:
            return ["true"]

        def build_bucket_predicate(leaf_ids: Sequence[int]) -> str:
            buckets = stored_buckets & {
                leaf >> shift for leaf in leaf_ids for shift in range(MAX_BUCKET_BITS)
            }
            return (
                f"{FILE_BUCKET_EXPR} IN ({', '.join(map(str, [1, *sorted(buckets)]))})"
            )

        num_pages = len(stored_buckets) * BLOCKS_PER_BUCKET * PAGES_PER_BLOCK
        max_hashes = min(num_pages, MAX_SCANS * HASHES_PER_SCAN)
        hashes = sorted(
            _collect_values(near.select(self._hash()).distinct().limit(max_hashes + 1))
        )
        if len(hashes) > max_hashes:
            return [
                build_bucket_predicate(
                    _collect_values(near.select(self._finest_bucket()).distinct())
                )
            ]
        batches = [
            hashes[batch_slice]
            for batch_slice in batch_slices(len(hashes), HASHES_PER_SCAN)
        ]
        return [
            f"{build_bucket_predicate([value >> INNER_BITS for value in batch])} AND {_build_hash_predicate(batch)}"
            for batch in batches
        ] or ["false"]

    def _finest_bucket(self) -> Column:
        return _hash_bits(self.columns[:1], MAX_BUCKET_BITS) + 2**MAX_BUCKET_BITS

    def _hash(self) -> Column:
        return shiftleft(self._finest_bucket(), INNER_BITS) + _hash_bits(
            self.columns, INNER_BITS
        )


def scan_versions(
    spark: SparkSession, paths: Sequence[str], conditions: Sequence[str]
) -> DataFrame:
    """Read rows matching any of ``conditions`` from version directories, adding ``_version``."""
    schema = versions.read_schema(spark, paths[0])
    df = spark.read.schema(schema.add("_hash", "long")).parquet(
        *paths, recursiveFileLookup=True
    )
    version_col = expr(FILE_VERSION_EXPR).alias("_version")
    filtered_dfs = (
        df.filter(condition).select("*", version_col).drop("_hash")
        for condition in conditions
    )
    return reduce(DataFrame.union, filtered_dfs)


def _hash_bits(columns: Sequence[str], num_bits: int) -> Column:
    """Hash key columns as strings, so the result does not depend on their integer width."""
    return pmod(
        xxhash64(*(col(name).cast("string") for name in columns)), lit(2**num_bits)
    )


def _collect_values(df: DataFrame) -> list[int]:
    return df.toArrow()[0].to_pylist()


def _build_hash_predicate(hashes: Sequence[int]) -> str:
    """Build a binary search over sorted hashes as a predicate Spark can push down to Parquet."""
    if len(hashes) <= HASHES_PER_LIST:
        return f"_hash IN ({', '.join(map(str, hashes))})"
    mid = len(hashes) // 2
    lower = _build_hash_predicate(hashes[:mid])
    upper = _build_hash_predicate(hashes[mid:])
    pivot = hashes[mid]
    return f"(_hash < {pivot} AND {lower} OR _hash >= {pivot} AND {upper})"
