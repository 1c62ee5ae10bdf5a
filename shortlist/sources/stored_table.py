"""A Parquet table with atomic appends and upserts that are idempotent per label."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from shortlist.sources import key_layout, versions
from shortlist.sources.key_layout import KeyLayout
from shortlist.sources.scratch import materialize, scratch_scope
from shortlist.sources.versions import Version

FOLD_EVERY = 8


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table of a base plus change sets. Write cost scales with the change size.

    With a ``key``, a change set replaces all earlier rows for the keys it contains; keys must not
    be null. Without one, changes are appended. ``schema`` allows reads before the first write.

    Compaction is tiered: every eight changes are merged into one version, every eight of those
    again, and so on. After n changes there are O(log n) live directories, and a row has been
    rewritten O(log n) times. ``bucket_by`` names the lookup column or columns (see ``KeyLayout``),
    which must be part of the key if there is one.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str] = ()
    schema: str | None = None
    bucket_by: str | Sequence[str] = ()

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read all rows, or prune to a superset of those matching ``near`` on ``bucket_by``."""
        live_versions = versions.live_versions(self.spark, self.folder)
        if not live_versions:
            if self.schema is None:
                raise FileNotFoundError(f"no table has been stored in {self.folder}")
            return self._no_rows()
        if near is None:
            return self._merged(live_versions)
        return self._merged(
            live_versions,
            self._layout.conditions(near, [version.path for version in live_versions]),
        )

    def has(self, label: str) -> bool:
        return label in versions.applied_change_labels(self.spark, self.folder)

    def stamp(self) -> str:
        """Return an identifier for the current table version, which changes on every write."""
        return versions.current_path(self.spark, self.folder).rpartition("/")[2]

    def replace(self, rows: DataFrame, label: str = "run") -> None:
        """Overwrite the table with ``rows`` and allow earlier changes to be applied again."""
        self._publish(rows, label, versions.FULL)

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, keeping earlier changes marked as applied."""
        base_version = versions.live_versions(self.spark, self.folder)[0]
        self._publish(rows, str(base_version.number), versions.COMPACTED)

    def apply(self, rows: DataFrame, label: str) -> None:
        """Append or upsert ``rows``, unless a change with this ``label`` was already applied."""
        applied_labels = versions.applied_change_labels(self.spark, self.folder)
        if label in applied_labels:
            return
        self._publish(rows, label, versions.CHANGE)
        count, num_to_compact = len(applied_labels) + 1, 1
        while count % FOLD_EVERY == 0:
            count = count // FOLD_EVERY
            num_to_compact = num_to_compact + FOLD_EVERY - 1
        if num_to_compact > 1:
            self._fold(
                versions.live_versions(self.spark, self.folder)[-num_to_compact:]
            )

    def mirror(self, dfs_by_label: Mapping[str, DataFrame]) -> None:
        """Sync the table to ``dfs_by_label``: the first entry is the base, the rest are changes.

        Entries that are already stored are skipped, and the others are computed only once.
        """
        (base_label, df), *changes = dfs_by_label.items()
        if versions.base_label(self.spark, self.folder) != base_label:
            with scratch_scope():
                self.replace(materialize(df, "base"), base_label)
        for label, df in changes:
            self.apply(df, label)

    def compact(self) -> None:
        """Compact the base and all changes into a single version."""
        self._fold(versions.live_versions(self.spark, self.folder))

    @property
    def _layout(self) -> KeyLayout:
        return KeyLayout(
            [self.bucket_by] if isinstance(self.bucket_by, str) else self.bucket_by
        )

    def _fold(self, latest_versions: list[Version]) -> None:
        if len(latest_versions) > 1:
            self._publish(
                self._merged(latest_versions),
                str(latest_versions[0].number),
                versions.COMPACTED,
            )

    def _no_rows(self) -> DataFrame:
        null_struct = lit(None).cast(f"struct<{self.schema}>")
        return (
            self.spark.range(1)
            .limit(0)
            .select(null_struct.alias("row"))
            .select("row.*")
        )

    def _merged(
        self, live_versions: list[Version], conditions: Sequence[str] = ("true",)
    ) -> DataFrame:
        def scan(selected_versions: list[Version]) -> DataFrame:
            return key_layout.scan_versions(
                self.spark, [version.path for version in selected_versions], conditions
            )

        if not self.key or len(live_versions) == 1:
            return scan(live_versions).drop("_version")
        # Aggregate only the changed keys to avoid shuffling a large base for a small change.
        latest_df = (
            scan(live_versions[1:])
            .groupBy(*self.key)
            .agg(F.max("_version").alias("_version"))
        )
        key_condition = " AND ".join(f"old.{name} = latest.{name}" for name in self.key)
        is_superseded = expr(f"{key_condition} AND old._version < latest._version")
        current_df = (
            scan(live_versions)
            .alias("old")
            .join(latest_df.alias("latest"), is_superseded, "left_anti")
        )
        return current_df.drop("_version")

    def _publish(self, rows: DataFrame, label: str, kind: str) -> None:
        with versions.publish(self.spark, self.folder, label, kind) as path:
            if self.bucket_by:
                self._layout.write(rows, path, in_buckets=kind != versions.CHANGE)
            else:
                versions.write_parquet(rows, path)
