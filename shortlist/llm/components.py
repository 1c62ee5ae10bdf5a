"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from shortlist.llm.documents import materialize
from shortlist.sources import scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in a (``node``, ``root``) edge list to the smallest node in its component.

    Isolated nodes are omitted. Edges are rewired until every component is a star (Kiveris et al.,
    2014), in a number of iterations logarithmic in the component size. Each iteration uses only
    min aggregations and many-to-one joins, so a high-degree node never overloads one task.
    """
    edges = edges.filter("node <> root").select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    checkpoints = scratch.RollingScratch()
    with checkpoints.step():
        nodes = _summarize_nodes(edges)
    while not nodes.filter("NOT in_star").isEmpty():
        with checkpoints.step():
            edges = materialize(_rewire(edges, nodes.select("node", "lowest")), "links")
            nodes = _summarize_nodes(edges)
    return nodes.select("node", col("lowest").alias("root"))


def _summarize_nodes(edges: DataFrame) -> DataFrame:
    """Compute each node's neighbourhood minimum and whether it is only a star centre or a leaf."""
    endpoints = edges.selectExpr("stack(2, node, root, root, root) AS (node, root)")
    aggregates = F.min("root").alias("lowest"), (F.min("root") == F.max("root")).alias(
        "in_star"
    )
    return materialize(endpoints.groupBy("node").agg(*aggregates), "nodes")


def _rewire(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Attach each node's smaller neighbours to the smallest one, then do one pointer jump."""
    reattached = edges.join(min_neighbours, "node").selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest"
    )
    return (
        reattached.join(min_neighbours.toDF("lowest", "root"), "lowest")
        .select("node", "root")
        .distinct()
    )
