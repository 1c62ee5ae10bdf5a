"""A tamper-evident dataset manifest: one root digest, and an inclusion proof for every row.

Rows form one Merkle tree per partition (e.g. per language), and the partition roots (subroots)
form a top-level tree. Given a trusted root, any row can be verified using only its proof.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    every,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from shortlist import settings
from shortlist.functions.columns import quoted_col
from shortlist.llm import merkle
from shortlist.llm.documents import materialize, materialize_result
from shortlist.operators.ordering import count_before
from shortlist.sources import files, versions
from shortlist.sources.scratch import scratch_scope

# Partition tree ids are "-" for null or "=" plus the hex-encoded value, which preserves sort order.
TOP_TREE = "top"


@dataclass(frozen=True)
class ManifestLayout:
    """The ``columns`` hashed into each leaf, the partition column and the tree's branching factor."""

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    partition_by: str = "lang"
    arity: int = 2

    def __post_init__(self) -> None:
        if self.arity < 2 or not self.columns:
            raise ValueError(
                f"need a column, and two or more children per parent: {self}"
            )

    def leaf(self) -> Column:
        """Return the row digest, encoding nulls as ``-`` and values as ``<byte length>:<text>``."""
        values = (quoted_col(name).cast("string") for name in self.columns)
        fields = (concat(octet_length(value), lit(":"), value) for value in values)
        return merkle.compute_digest(
            *(coalesce(field, lit("-")) for field in fields)
        ).alias("leaf")


class AuditResult(NamedTuple):
    """Whether a copy is ``intact``, with ``doc_id``, ``leaf`` and ``finding`` for each mismatch."""

    intact: bool
    findings: DataFrame


@dataclass(frozen=True)
class Manifest:
    """A Merkle ``root``, with ``entries`` of ``doc_id``, ``leaf``, ``subroot`` and ``proof`` per row."""

    root: str | None
    entries: DataFrame
    layout: ManifestLayout

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        path = versions.current_path(spark, folder)
        metadata = files.read_json(spark, f"{path}/manifest.json")
        entries = versions.read_parquet(spark, f"{path}/entries")
        return cls(metadata.pop("root"), entries, ManifestLayout(**metadata))

    def save(self, folder: str) -> None:
        """Publish the entries as Parquet, and the root and layout as JSON."""
        spark = self.entries.sparkSession
        metadata = {"root": self.root, **asdict(self.layout)}
        with versions.publish(spark, folder) as path:
            versions.write_parquet(self.entries, f"{path}/entries")
            files.write_json(spark, f"{path}/manifest.json", metadata)

    def verify(self, documents: DataFrame) -> DataFrame:
        """Return the entries with ``root``, ``folded_root`` and ``verified`` (whether they match).

        ``folded_root`` is the root recomputed from an entry's proof and the leaf of the input row
        with the same id. If several rows share the id, an unchanged row takes precedence, then the
        smallest unlisted leaf; if there is neither, it is null. Ids are joined with null-safe
        equality. Only digests are shuffled.
        """
        missing, unlisted = self._differences(documents)
        replacements = unlisted.groupBy(col("doc_id").alias("id")).agg(
            F.min("leaf").alias("now")
        )
        changes = missing.join(replacements, expr("doc_id <=> id"), "left").select(
            col("doc_id").alias("id"), col("leaf").alias("was"), "now"
        )
        current_leaf = when(col("was").isNull(), col("leaf")).otherwise(col("now"))
        recomputed = self.entries.join(
            changes, expr("doc_id <=> id AND leaf = was"), "left"
        ).select(
            *self.entries.columns,
            lit(self.root).cast("string").alias("root"),
            merkle.folded(current_leaf, col("proof")).alias("folded_root"),
        )
        return recomputed.withColumn("verified", expr("folded_root <=> root"))

    def unlisted(self, documents: DataFrame) -> DataFrame:
        """Return the distinct ``doc_id`` and ``leaf`` of input rows that were added or changed."""
        return self._differences(documents)[1]

    def audit(self, documents: DataFrame) -> AuditResult:
        """Check a full copy against the root, using the entries only to locate differences.

        Proofs only verify the rows that are present. Recomputing the root also detects duplicated
        rows and rows deleted along with their entries, though neither produces a finding. Rows
        found only in the manifest are ``missing``, rows found only in the copy are ``unlisted``,
        and changed rows are reported as both.
        """
        if compute_merkle_root(documents, self.layout) == self.root:
            empty_findings = self.entries.selectExpr(
                "doc_id", "leaf", "'' AS finding"
            ).limit(0)
            return AuditResult(True, empty_findings)
        labeled_diffs = zip(self._differences(documents), ("missing", "unlisted"))
        missing, unlisted = (
            rows.withColumn("finding", lit(label)) for rows, label in labeled_diffs
        )
        return AuditResult(False, missing.union(unlisted))

    def _differences(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the leaves found only in the manifest, and those found only in the documents."""
        manifest_leaves = self.entries.select(
            "doc_id", "leaf", lit(True).alias("listed")
        )
        all_leaves = manifest_leaves.union(
            documents.select("doc_id", self.layout.leaf(), lit(False))
        )
        flagged_leaves = all_leaves.groupBy("doc_id", "leaf").agg(
            every("listed").alias("gone"), every(~col("listed")).alias("new")
        )
        differences = materialize(flagged_leaves.filter("gone OR new"), "differences")
        return tuple(
            differences.filter(flag).select("doc_id", "leaf")
            for flag in ("gone", "new")
        )


def build_manifest(
    documents: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> Manifest:
    """Build a manifest with a leaf and an inclusion proof for every row.

    Leaves are sorted by ``doc_id`` within a partition, and partitions in byte order, both with
    nulls first. Ties on id are broken by digest, and each duplicate row gets its own leaf. A single
    leaf is its own subroot, and a single subroot is the root. Null and empty values hash
    differently, texts are hashed in full and never shuffled, and other columns are ignored. Empty
    input gives no entries and no root.
    """
    entries = materialize_result(
        partial(_build_proof_entries, documents, layout), "proofs"
    )
    root_row = entries.select(merkle.folded(col("leaf"), col("proof"))).first()
    return Manifest(root_row and root_row[0], entries, layout)


def compute_merkle_root(
    documents: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> str | None:
    """Compute the same root as ``build_manifest``, without building the proofs."""
    with scratch_scope():
        *_, top_tree = _build_trees(
            _build_indexed_leaves(documents, layout), layout.arity
        )
        root_row = top_tree.roots.first()
    return root_row and root_row["digest"]


def _build_trees(
    leaves: DataFrame, arity: int
) -> tuple[merkle.Forest, DataFrame, merkle.Forest]:
    """Return the partition trees, their roots indexed by ``place``, and the top-level tree."""
    partition_trees = merkle.build_forest(leaves, arity)
    subroots = count_before(
        materialize(partition_trees.roots, "subroots"), [], ["tree"], "place"
    )
    subroots = materialize(subroots, "placed-subroots")
    top_leaves = subroots.select(
        lit(TOP_TREE).alias("tree"), col("place").alias("index"), "digest"
    )
    return partition_trees, subroots, merkle.build_forest(top_leaves, arity)


def _build_proof_entries(documents: DataFrame, layout: ManifestLayout) -> DataFrame:
    leaves = _build_indexed_leaves(documents, layout)
    top_tree_id = lit(TOP_TREE)
    partition_trees, subroots, top_tree = _build_trees(leaves, layout.arity)

    # Rows point to their leaves and subroots to their top-tree leaves; neither adds a proof step.
    node_id = merkle.node_name()
    distance = col("height") + 1
    node_dfs = [
        leaves.select(
            struct("doc_id", col("digest").alias("leaf")).alias("entry"),
            "index",
            lit(0).alias("distance"),
            merkle.node_name(height=lit(0)).alias("ancestor"),
        ),
        partition_trees.edges.withColumn("distance", distance),
        subroots.withColumnRenamed("digest", "subroot").withColumns(
            {
                "distance": distance,
                "ancestor": merkle.node_name(top_tree_id, lit(0), "place"),
            }
        ),
        top_tree.edges,
        top_tree.roots.withColumn("ancestor", node_id),
    ]
    proof = coalesce("proof", array().cast(merkle.PROOF_SCHEMA)).alias("proof")
    nodes = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), node_dfs
    ).select(
        "entry",
        node_id.alias("node"),
        "index",
        "distance",
        "ancestor",
        proof,
        "subroot",
    )
    total_height = sum(
        roots.agg(F.max("height")).first()[0] or 0
        for roots in (subroots, top_tree.roots)
    )
    salt_bucket_size = 1 + leaves.count() // settings.task_count(documents.sparkSession)
    proofs = merkle.resolve_root_proofs(
        materialize(nodes, "nodes"), total_height + 2, salt_bucket_size
    )
    return proofs.select("entry.*", "subroot", "proof")


def _build_indexed_leaves(documents: DataFrame, layout: ManifestLayout) -> DataFrame:
    """Return one leaf per row, with ``doc_id``, ``tree``, ``index`` and ``digest``."""
    partition_value = quoted_col(layout.partition_by).cast("string")
    tree = coalesce(concat(lit("="), F.hex(partition_value)), lit("-")).alias("tree")
    tiebreaker = monotonically_increasing_id().alias("copy_no")
    rows = materialize(
        documents.select("doc_id", tree, layout.leaf(), tiebreaker), "rows"
    )
    indexed_rows = count_before(rows, ["tree"], ["doc_id", "leaf", "copy_no"], "index")
    return materialize(
        indexed_rows.selectExpr("doc_id", "tree", "index", "leaf AS digest"), "leaves"
    )
