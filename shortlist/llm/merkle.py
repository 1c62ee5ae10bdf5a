"""Merkle trees stored as node tables, with inclusion proofs computed by pointer jumping.

Each node points to an ancestor, initially its parent, and stores the siblings along that path. A
self-join replaces each pointer with the ancestor's pointer and concatenates the two proof segments
(Wyllie, 1979). The distance doubles each round, so a billion leaves need only six joins.

Digests are SHA-256 in lowercase hex, and a parent is the hash of its children's concatenated hex
digests. Each proof step holds the siblings ``before`` and ``after`` the path, as raw bytes.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    get,
    lit,
    lower,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from shortlist.functions.columns import array_literal, floor_div
from shortlist.llm.documents import materialize
from shortlist.operators.skew import disable_broadcast, salted_join
from shortlist.sources.scratch import RollingScratch

PROOF_SCHEMA = "array<struct<before: binary, after: binary>>"
NODES_PER_RUN = 512


class Forest(NamedTuple):
    """Merkle trees as two tables, both keyed by ``tree``, ``height`` and ``index``.

    ``edges`` holds every non-root node, with its ``ancestor`` and the ``proof`` up to that ancestor.
    ``roots`` holds each tree's root ``digest``.
    """

    edges: DataFrame
    roots: DataFrame


def compute_digest(*parts: Column) -> Column:
    return sha2(concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """Recompute the root digest from ``leaf`` and its inclusion proof."""

    def hash_parent(child: Column, step: Column) -> Column:
        return compute_digest(_to_hex(step["before"]), child, _to_hex(step["after"]))

    return aggregate(proof, leaf, hash_parent)


def concat_sibling_digests(proof: Column) -> Column:
    """Concatenate a proof's digests level by level, and left to right within a level."""
    steps = transform(
        proof, lambda step: _to_hex(concat(step["before"], step["after"]))
    )
    return array_join(steps, "")


def node_name(
    tree: Column | str = "tree",
    height: Column | str = "height",
    index: Column | str = "index",
) -> Column:
    return concat_ws("/", tree, height, index)


def build_forest(leaves: DataFrame, arity: int) -> Forest:
    """Build a Merkle tree per ``tree`` value from ``digest`` leaves with a zero-based ``index``.

    Every ``arity`` consecutive nodes get a parent, as does any remainder, until one node is left.
    Each shuffle groups runs of a few hundred nodes and builds all the levels that a run spans.
    """
    levels_per_run = max(
        levels for levels in range(1, 64) if arity**levels <= max(NODES_PER_RUN, arity)
    )
    level = leaves.select("tree", lit(0).alias("height"), "index", "digest")
    edges = []
    roots = []
    while not edges or not level.isEmpty():
        subtrees = materialize(_build_subtrees(level, arity, levels_per_run), "levels")
        subtree_roots = subtrees.select(
            "tree",
            (col("height") + size("levels") - 1).alias("height"),
            col("run").alias("index"),
            element_at("levels", -1)[0].alias("digest"),
            "is_whole_tree",
        )
        edges.append(_build_edges(subtrees, arity, levels_per_run))
        roots.append(subtree_roots.filter("is_whole_tree").drop("is_whole_tree"))
        level = subtree_roots.filter("NOT is_whole_tree")
    return Forest(reduce(DataFrame.union, edges), reduce(DataFrame.union, roots))


def resolve_root_proofs(
    nodes: DataFrame, max_path_length: int, salt_bucket_size: int
) -> DataFrame:
    """Return the nodes at ``distance`` 0, with the full ``proof`` and the ``subroot`` on each path.

    Input rows have a ``node``, its ``ancestor`` and the ``proof`` between them; the root is its own
    ancestor. ``distance`` is the number of hops up to a node if that is the same on every path, and
    null otherwise. Where it is set, each round jumps over every second node and drops it. To avoid
    skew on nodes with many descendants, the join is salted by ranges of ``salt_bucket_size``
    consecutive ``index`` values.
    """
    scratch, stride = RollingScratch(), 1
    while stride < max_path_length:
        phase = col("distance") % (2 * stride)
        active_nodes = nodes.filter(phase.isNull() | (phase == 0))
        ancestors = nodes.filter(phase.isNull() | (phase == stride)).select(
            col("node").alias("ancestor"),
            struct("ancestor", "proof", "subroot").alias("next"),
        )
        salt = floor_div(col("index"), salt_bucket_size)
        updated_nodes = salted_join(
            active_nodes, disable_broadcast(ancestors), ["ancestor"], salt
        ).withColumns(
            {
                "ancestor": col("next.ancestor"),
                "proof": concat("proof", "next.proof"),
                "subroot": coalesce("subroot", "next.subroot"),
            }
        )
        with scratch.step():
            nodes, stride = (
                materialize(updated_nodes.drop("next"), "pointers"),
                2 * stride,
            )
    return nodes.filter("distance = 0")


def _to_hex(digests: Column) -> Column:
    return lower(F.hex(digests))


def _group_siblings(level: Column, arity: int) -> Column:
    starts = sequence(lit(1), size(level), lit(arity))
    return transform(starts, lambda start: F.slice(level, start, arity))


def _build_subtrees(level: DataFrame, arity: int, levels_per_run: int) -> DataFrame:
    """Build a subtree per ``run`` of consecutive nodes, with its digests bottom-up in ``levels``."""

    def append_parent_level(levels: Column, _: Column) -> Column:
        top_level = element_at(levels, -1)
        parents = transform(
            _group_siblings(top_level, arity),
            lambda children: compute_digest(array_join(children, "")),
        )
        needs_parent = (col("run") > 0) | (size(top_level) > 1)
        return when(needs_parent, array_append(levels, parents)).otherwise(levels)

    run = floor_div(col("index"), arity**levels_per_run).alias("run")
    ordered_digests = sort_array(collect_list(struct("index", "digest")))["digest"]
    initial_levels = array("digests").cast("array<array<string>>")
    levels = aggregate(
        sequence(lit(1), lit(levels_per_run)), initial_levels, append_parent_level
    )
    is_whole_tree = (col("run") == 0) & (size("digests") < arity**levels_per_run)
    runs = level.groupBy("tree", "height", run).agg(ordered_digests.alias("digests"))
    return runs.withColumns({"levels": levels, "is_whole_tree": is_whole_tree}).drop(
        "digests"
    )


def _build_edges(subtrees: DataFrame, arity: int, levels_per_run: int) -> DataFrame:
    non_root_levels = F.slice("levels", 1, size("levels") - 1)
    parents_per_run = array_literal(
        (arity**exponent for exponent in reversed(range(levels_per_run))), "array<long>"
    )
    siblings = col("family")
    position = col("place")
    height = col("height") + col("up")
    parent_index = col("run") * get(parents_per_run, "up") + col("family_no")
    sides = {
        "before": F.slice(siblings, 1, position),
        "after": F.slice(siblings, position + 2, arity),
    }
    step = struct(
        *(unhex(array_join(side, "")).alias(name) for name, side in sides.items())
    )
    return (
        subtrees.select(
            "tree", "height", "run", posexplode(non_root_levels).alias("up", "level")
        )
        .select(
            "*",
            posexplode(_group_siblings(col("level"), arity)).alias(
                "family_no", "family"
            ),
        )
        .withColumn("place", explode(sequence(lit(0), size(siblings) - 1)))
        .select(
            "tree",
            height.alias("height"),
            (parent_index * arity + position).alias("index"),
            node_name("tree", height + 1, parent_index).alias("ancestor"),
            array(step).cast(PROOF_SCHEMA).alias("proof"),
        )
    )
