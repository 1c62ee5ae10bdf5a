"""Cluster similar texts by finding candidates from sketches and verifying on full shingle sets.

Sketches are first used to build candidate groups. Only texts in a candidate group are then
shuffled, each of them once. Each operator supplies its own sketch, bucket keys and signature
matcher.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, struct

from shortlist import settings, workers
from shortlist.llm.components import connected_components
from shortlist.llm.documents import materialize, materialize_result, to_utf8_bytes
from shortlist.llm.linking import with_block_counts, find_spanning_links
from shortlist.llm.minhash import ShingleSets, SignatureBuckets, to_binary
from shortlist.llm.prefix_filter import regroup_by_rare_shingles

BLOCK_BYTES = 2 * 2**20
SET_STATS_SCHEMA = "doc_id long, bytes int, n_shingles long, fingerprint binary"

# Takes one tile's signatures and returns a function from a signature's index to its match mask.
SignatureMatcher = Callable[[pa.Array], Callable[[int], np.ndarray]]


def exact_ratio(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(f"a similarity must be above 0 and at most 1: {threshold}")
    return Fraction(threshold).limit_denominator(10**6)


def compute_set_stats(
    batch: pa.RecordBatch, shingle_sets: ShingleSets
) -> dict[str, object]:
    """Return the ``SET_STATS_SCHEMA`` columns for a batch of documents and their shingle sets."""
    return {
        "doc_id": batch["doc_id"],
        "bytes": pc.binary_length(batch["text"]).cast(pa.int32()),
        "n_shingles": shingle_sets.sizes,
        "fingerprint": to_binary(shingle_sets.fingerprints()),
    }


def distinct_sets(sketches: DataFrame) -> DataFrame:
    """Deduplicate non-empty shingle sets, counting ``copies`` and using the lowest id as ``node``."""
    sketch_cols = sketches.drop("doc_id", "n_shingles", "fingerprint").columns
    representative = F.min(struct(col("doc_id").alias("node"), *sketch_cols)).alias(
        "first"
    )
    non_empty = sketches.filter("n_shingles > 0")
    unique_sets = non_empty.groupBy("fingerprint").agg(
        representative, count("*").alias("copies")
    )
    return materialize(
        unique_sets.select("fingerprint", "copies", "first.*"), "distinct-sets"
    )


def with_component_ids(
    sketches: DataFrame, unique_sets: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Add the ``node``, ``copies`` and ``component_id`` of each document's shingle set."""
    roots = unique_sets.select("fingerprint", "node", "copies").join(
        clusters, "node", "left"
    )
    component_id = coalesce("root", "node", "doc_id")
    return sketches.join(roots, "fingerprint", "left").withColumn(
        "component_id", component_id
    )


def find_minhash_candidates(
    sketches: DataFrame, buckets: SignatureBuckets
) -> DataFrame:
    signatures = sketches.select("node", "signature")
    bucket_keys = workers.map_batches(signatures, buckets.keys, "key long, node long")
    return neighbourhoods(sketches, bucket_keys, buckets.close)


def neighbourhoods(
    sketches: DataFrame, bucket_keys: DataFrame, close: SignatureMatcher
) -> DataFrame:
    """Build candidate groups from a materialized table of ``node``, ``signature`` and ``bytes``.

    Two nodes are a candidate pair if they share a bucket key and match according to ``close``. In
    a bucket too large for one task, all nodes are candidates, because dissimilar texts can be ruled
    out in linear time and their signatures cannot. Each ``group`` is a connected component of
    candidate pairs; nodes without candidates are omitted. Add the text as ``payload`` before
    passing the result to ``find_verified_clusters``.
    """

    def build_candidate_groups() -> DataFrame:
        node_loads = sketches.select(
            "node", block_load(sketches.sparkSession), "signature"
        )
        members = with_block_counts(
            _find_bucket_collisions(bucket_keys).join(
                node_loads.toDF("node", "load", "payload"), "node"
            )
        )
        matched_edges = find_spanning_links(
            members.filter("blocks = 1"), partial(_make_signature_matcher, close)
        )
        oversized_edges = members.filter("blocks > 1").select("node", "group")
        roots = connected_components(matched_edges.union(oversized_edges))
        return with_block_counts(
            roots.toDF("node", "group").join(node_loads.drop("signature"), "node")
        )

    return materialize_result(build_candidate_groups, "neighbourhoods")


def with_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Join the document text of each ``node`` as the ``payload`` column."""
    return texts.toDF("node", "payload").join(members.hint("shuffle_hash"), "node")


def confirmed_links(
    members: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return ``node``, ``root`` edges that connect all similar texts in each candidate group."""
    jaccard_args = shingle_words, exact_ratio(threshold)
    matcher = partial(_make_jaccard_matcher, *jaccard_args)
    regroup = partial(regroup_by_rare_shingles, *jaccard_args)
    return find_spanning_links(members, matcher, regroup)


def find_verified_clusters(
    members: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each ``node`` with a verified match and the lowest id in its component as ``root``."""
    find_edges = partial(confirmed_links, members, shingle_words, threshold)
    return materialize_result(lambda: connected_components(find_edges()), "clusters")


def block_load(spark: SparkSession) -> Column:
    """Return a text's ``load`` as a fraction of a block, limiting pairs to about ``block_rows``."""
    load = greatest(col("bytes") / BLOCK_BYTES, lit(settings.block_rows(spark) ** -0.5))
    return least(load, lit(1.0)).alias("load")


def _find_bucket_collisions(bucket_keys: DataFrame) -> DataFrame:
    """Return ``group, node`` rows for buckets with at least two members.

    Similar sketches collide in dozens of buckets, most of which have the same lowest node. Those
    buckets are merged into one group, so each signature is shuffled only a few times.
    """
    buckets = bucket_keys.groupBy("key").agg(
        F.min("node").alias("group"), count("*").alias("size")
    )
    shared_buckets = materialize(
        buckets.filter("size > 1").drop("size"), "buckets"
    ).hint("shuffle_hash")
    return bucket_keys.join(shared_buckets, "key").select("group", "node").distinct()


def _make_signature_matcher(
    close: SignatureMatcher, signatures: pa.Array
) -> Callable[[slice], np.ndarray]:
    def build_adjacency_matrix(tile: slice) -> np.ndarray:
        get_matches = close(signatures[tile])
        # Signatures that match the first are connected through it, so skip comparing them pairwise.
        adjacency = np.ones([tile.stop - tile.start] * 2, bool)
        for unmatched_idx in np.flatnonzero(~get_matches(0)):
            adjacency[unmatched_idx] = adjacency[:, unmatched_idx] = get_matches(
                unmatched_idx
            )
        return adjacency

    return build_adjacency_matrix


def _make_jaccard_matcher(
    width: int, threshold: Fraction, payloads: pa.Array
) -> Callable[[slice], np.ndarray]:
    return partial(
        ShingleSets.of_texts(to_utf8_bytes(payloads), width).similar,
        threshold=threshold,
    )
