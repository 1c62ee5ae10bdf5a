"""Map sparse 64-bit ids to dense indices and build the user-item interaction matrix."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shortlist.operators.ordering import count_before
from shortlist.operators.skew import lookup_join
from shortlist.operators.splits import Splits
from shortlist.sources.scratch import materialize

USER, ITEM = "user", "item"


def union_by_kind(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union a user table and an item table as ``kind, raw_id`` plus their other columns."""

    def tag_with_kind(df: DataFrame, kind: str) -> DataFrame:
        renamed = df.withColumnRenamed(f"{kind}_id", "raw_id")
        return renamed.select(lit(kind).alias("kind"), "*")

    return tag_with_kind(users, USER).unionByName(tag_with_kind(items, ITEM))


@dataclass(frozen=True)
class IdMaps:
    """Mapping table of ``kind, raw_id, idx``; each kind is indexed from 0 in ascending id order."""

    table: DataFrame

    @classmethod
    def of_ids(cls, users: DataFrame, items: DataFrame) -> IdMaps:
        """Build the mappings from tables with one row per ``user_id`` and per ``item_id``."""
        ids = materialize(
            union_by_kind(users.select("user_id"), items.select("item_id")), "ids"
        )
        return cls(count_before(ids, ["kind"], ["raw_id"], "idx"))

    @classmethod
    def of_train(cls, splits: Splits) -> IdMaps:
        return cls.of_ids(splits.user_activity(), splits.item_popularity())

    def side(self, kind: str) -> DataFrame:
        """Return the mapping for one kind as ``<kind>_id, <kind>_idx``."""
        mapping = self.table.filter(col("kind") == kind)
        return mapping.selectExpr(f"raw_id AS {kind}_id", f"idx AS {kind}_idx")

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``user_idx`` and ``item_idx``, dropping rows with an unmapped id."""
        with_user_idx = lookup_join(df, self.side(USER), "user_id", "inner")
        return lookup_join(with_user_idx, self.side(ITEM), "item_id", "inner")

    def decode(self, df: DataFrame, kind: str) -> DataFrame:
        """Add ``<kind>_id`` for ``<kind>_idx``, dropping rows with an unmapped index."""
        return lookup_join(df, self.side(kind), f"{kind}_idx", "inner")

    def decode_lists(self, entries: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``item_id`` to scored list entries of ``keys, entry_no, item_idx, als_score``.

        Entries with an unmapped index are dropped, and ``rank_no`` ranks the rest without gaps.
        """
        decoded = materialize(self.decode(entries, ITEM), "decoded")
        return count_before(decoded, keys, ["entry_no"], "before").selectExpr(
            *keys,
            "int(before + 1) AS rank_no",
            "entry_no",
            "item_idx",
            "item_id",
            "als_score",
        )


def build_interaction_matrix(splits: Splits, id_maps: IdMaps) -> DataFrame:
    """Build the sparse training matrix, one row per non-zero cell, with indices and decoded ids.

    Repeated events are summed.
    """
    id_maps = IdMaps(materialize(id_maps.table, "id-maps"))
    matrix = id_maps.encode(splits.cells).select(
        "user_idx", "item_idx", col("strength").cast("double")
    )
    decoded = id_maps.decode(id_maps.decode(matrix, USER), ITEM)
    return decoded.select("user_idx", "item_idx", "user_id", "item_id", "strength")
