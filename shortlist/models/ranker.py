"""The ranking model: gradient-boosted trees and the ordered feature names they were trained on."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shortlist import settings
from shortlist.functions.columns import array_literal
from shortlist.kernels.forest import Node, Tree
from shortlist.sources import files, versions
from shortlist.sources.tables import SCHEMAS

# Model size depends on hyperparameters, not data volume: 500 trees of 63 leaves have 62,500
# nodes. Every worker holds the whole model, so a larger one must fit the broadcast limit.
TYPICAL_MODEL_ROWS = 2**16
BYTES_PER_NODE = 256


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters.

    Rows and features are resampled for each tree by ``row_fraction`` and ``feature_fraction``. A
    split's gain must exceed ``min_gain``, and both children must meet ``min_leaf_rows`` and
    ``min_leaf_hessian``.
    """

    trees: int = 500
    learning_rate: float = 0.05
    max_leaves: int = 63
    min_leaf_rows: int = 50
    row_fraction: float = 0.8
    feature_fraction: float = 0.8
    seed: int = 42
    leaf_penalty: float = 1.0
    max_bins: int = 64
    min_leaf_hessian: float = 1e-3
    min_gain: float = 1e-6

    def __post_init__(self) -> None:
        if min(self.max_leaves, self.max_bins) < 2:
            raise ValueError(f"a split takes two leaves and two bins: {self}")
        if not (0 < self.row_fraction <= 1 and 0 < self.feature_fraction <= 1):
            raise ValueError(f"fractions must be above 0 and at most 1: {self}")
        if min(self.trees, self.min_leaf_rows, self.min_leaf_hessian) <= 0:
            raise ValueError(
                f"trees and a leaf's rows and hessian must be positive: {self}"
            )
        if min(self.leaf_penalty, self.min_gain) < 0:
            raise ValueError(
                f"the penalty and the least gain can't be negative: {self}"
            )


@dataclass(frozen=True)
class Ranker:
    """A tree ensemble whose ``nodes`` follow the ``ranker_nodes`` table schema."""

    nodes: DataFrame
    features: Sequence[str]

    @classmethod
    def of_tables(cls, nodes: DataFrame, features: DataFrame) -> Ranker:
        return cls(nodes, ordered_feature_names(features))

    @classmethod
    def of_trees(
        cls, spark: SparkSession, trees: Sequence[Tree], features: Sequence[str]
    ) -> Ranker:
        schema = StructType.fromDDL(SCHEMAS["ranker_nodes"])
        rows = [
            {"tree_no": tree_no, "node_no": node_no, **node._asdict()}
            for tree_no, tree in enumerate(trees)
            for node_no, node in tree.items()
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        return cls(spark.createDataFrame(table, schema), list(features))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Ranker:
        path = versions.current_path(spark, folder)
        features = files.read_json(spark, f"{path}/features.json")
        return cls(versions.read_parquet(spark, f"{path}/nodes"), features)

    @cached_property
    def trees(self) -> list[Tree]:
        trees: dict[int, dict[int, Node]] = {}
        for row in _collect_as_arrow(
            self.nodes.select("tree_no", "node_no", *Node._fields)
        ).to_pylist():
            tree_no, node_no = row.pop("tree_no"), row.pop("node_no")
            trees.setdefault(tree_no, {})[node_no] = Node(**row)
        return [trees[tree_no] for tree_no in sorted(trees)]

    def save(self, folder: str, label: str = "run") -> None:
        """Publish the model as the folder's latest version."""
        with versions.publish(self.nodes.sparkSession, folder, label) as path:
            self.write(path)

    def write(self, path: str) -> None:
        """Write the trees and feature order to a version directory that is being published."""
        versions.write_parquet(self.nodes, f"{path}/nodes")
        files.write_json(
            self.nodes.sparkSession, f"{path}/features.json", list(self.features)
        )

    def describe(self) -> DataFrame:
        """Return the nodes with each split feature's ``slot``; inapplicable fields are null."""
        feature_names = array_literal(self.features, "array<string>")
        nodes = self.nodes.withColumn(
            "slot", array_position(feature_names, col("feature_name")) - 1
        )
        split_columns = ("feature_name", "slot", "threshold", "left_no", "right_no")
        return nodes.selectExpr(
            "tree_no",
            "node_no",
            *(f"IF(is_leaf, NULL, {name}) AS {name}" for name in split_columns),
            "IF(is_leaf, leaf_value, NULL) AS leaf_value",
        )


def ordered_feature_names(features: DataFrame) -> list[str]:
    """Return the feature names from a ``feature_name, slot`` table, sorted by slot."""
    return _collect_as_arrow(features).sort_by("slot")["feature_name"].to_pylist()


def _collect_as_arrow(df: DataFrame) -> pa.Table:
    limit = max(
        TYPICAL_MODEL_ROWS, settings.broadcast_bytes(df.sparkSession) // BYTES_PER_NODE
    )
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(
            f"raise {settings.BROADCAST_BYTES_KEY} for a ranker of over {limit:,} nodes"
        )
    return table
