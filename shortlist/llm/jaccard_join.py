"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

Sets in the same size band that share a chunk of their parity sketches become candidate pairs.
Candidates are pruned by the Hamming distance between their sketches, and the rest are verified on
the full sets. Unlike MinHash, this produces no false negatives.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shortlist.llm import similarity
from shortlist.llm.documents import (
    select_id_and_text,
    map_text_batches,
    deduplicate_by_id,
    materialize,
    materialize_result,
    to_utf8_bytes,
)
from shortlist.llm.linking import with_block_counts
from shortlist.llm.minhash import ShingleSets
from shortlist.llm.parity import ParitySketcher
from shortlist.operators.skew import repartition_by_keys

SKETCH_SCHEMA = f"{similarity.SET_STATS_SCHEMA}, signature binary, keys array<long>"


def jaccard_classes(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicates, returning each ``doc_id`` with ``n_shingles`` and ``component_id``.

    Two documents are linked if their word shingle sets, with A-Z lower-cased, have a Jaccard
    similarity of at least ``threshold``. ``component_id`` is the smallest id in the connected
    component. ``count_links`` adds ``n_links``, the number of other documents linked directly.
    Clustering needs only a spanning tree, but counting compares all pairs of distinct sets in a
    component.

    A text shorter than a shingle counts as one shingle. A null or wordless text has no shingles and
    is never linked. Long texts are not truncated, and the threshold is inclusive. Null and
    duplicate ids are handled by ``deduplicate_by_id``, other columns are ignored, and empty input
    gives an empty result.
    """
    texts = deduplicate_by_id(select_id_and_text(documents))
    sketcher = ParitySketcher(similarity.exact_ratio(threshold))
    sketch_batch = partial(_compute_sketches, shingle_words, sketcher)
    sketches = materialize(
        map_text_batches(texts, sketch_batch, SKETCH_SCHEMA), "sketches"
    )
    sets = similarity.distinct_sets(sketches)
    blocking_keys = sets.select(explode("keys").alias("key"), "node")
    candidates = similarity.with_texts(
        similarity.neighbourhoods(sets, blocking_keys, sketcher.close), texts
    )
    clusters = similarity.find_verified_clusters(candidates, shingle_words, threshold)
    components = similarity.with_component_ids(sketches, sets, clusters)
    columns = ["doc_id", "n_shingles", "component_id"]
    if not count_links:
        return components.select(*columns)
    count_similar = partial(
        _count_similar_documents,
        sets,
        clusters,
        texts,
        shingle_words,
        sketcher.threshold,
    )
    with_counts = components.join(
        materialize_result(count_similar, "link-counts"), "node", "left"
    )
    return with_counts.selectExpr(
        *columns, "coalesce(similar, copies, 1) - 1 AS n_links"
    )


def _compute_sketches(
    shingle_words: int, sketcher: ParitySketcher, batch: pa.RecordBatch
) -> pa.RecordBatch:
    sets = ShingleSets.of_texts(to_utf8_bytes(batch["text"]), shingle_words)
    sketch_columns = {
        "signature": sketcher.signatures(sets),
        "keys": sketcher.keys(sets),
    }
    return pa.record_batch(similarity.compute_set_stats(batch, sets) | sketch_columns)


def _count_similar_documents(
    sets: DataFrame,
    clusters: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Count the documents ``similar`` to each clustered ``node``, including its own copies."""

    def count_in_tile(tile: pa.Table) -> pa.Table:
        adjacency = ShingleSets.of_texts(to_utf8_bytes(tile["payload"]), width).similar(
            slice(0, len(tile)), threshold
        )
        adjacency &= tile["other"].to_numpy()[:, None] == tile["own"].to_numpy()
        return pa.table(
            {"node": tile["node"], "similar": adjacency @ tile["copies"].to_numpy()}
        )

    node_loads = sets.select("node", "copies", similarity.block_load(sets.sparkSession))
    members = with_block_counts(clusters.toDF("node", "group").join(node_loads, "node"))
    tiles = (
        similarity.with_texts(members, texts)
        .withColumn("own", pmod(xxhash64("node"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn(
            "tile", least("own", "other") * col("blocks") + greatest("own", "other")
        )
    )
    by_tile = repartition_by_keys(tiles, "group", "tile").groupBy("group", "tile")
    partial_counts = by_tile.applyInArrow(count_in_tile, "node long, similar long")
    return partial_counts.groupBy("node").agg(F.sum("similar").alias("similar"))
