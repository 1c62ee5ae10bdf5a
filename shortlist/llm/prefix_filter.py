"""Split an oversized group of texts by prefix filtering on rare shingles, without losing any link.

Shingles are counted across the group, and each set is sorted by ascending frequency. The overlap of
two sets is at most what either has left from their first shared shingle onward. This bounds the
size of a set that can still be similar, called the shingle's *reach* (after Xiao et al., PPJoin,
2008). A page's unique content sorts first, so if that alone rules out the threshold, its template
shingles generate no candidates.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from shortlist.kernels.arrays import parent_indices, positions_in_list
from shortlist.llm.documents import materialize, materialize_result, to_utf8_bytes
from shortlist.llm.linking import with_block_counts
from shortlist.llm.minhash import ShingleSets
from shortlist.operators.skew import lookup_join, disable_broadcast, repartition_by_keys

SHINGLE_COUNT_SCHEMA = "holder long, shingle long, holders long"
PREFIX_SCHEMA = "shingle long, node long, root long, size long, reach long, slack long"


def regroup_by_rare_shingles(
    width: int, threshold: Fraction, members: DataFrame
) -> DataFrame:
    """Implement ``linking.Regroup`` for texts linked by their shingles of ``width`` words."""
    groups_df = materialize_result(
        lambda: _build_candidate_groups(_compute_prefixes(members, width, threshold)),
        "regrouped",
    )
    return with_block_counts(
        groups_df.join(
            disable_broadcast(members.select("node", "load", "payload")), "node"
        )
    )


def _compute_prefixes(members: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each member's shared shingles that could be its first match with a similar set.

    Counts are pre-aggregated per block, so a template shingle shuffles only one row per block.
    """
    grouped_blocks = repartition_by_keys(
        members.select("block", "node", "root", "payload"), "block"
    ).groupBy("block")
    block_counts_df = materialize(
        grouped_blocks.applyInArrow(
            lambda block: _count_block_shingles(width, block), SHINGLE_COUNT_SCHEMA
        ),
        "shingles",
    )
    total_counts_df = (
        block_counts_df.groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
        .filter("holders > 1")
    )
    shared_shingles_df = lookup_join(
        block_counts_df.drop("holders"),
        disable_broadcast(total_counts_df),
        "shingle",
        "inner",
    )
    cogrouped = grouped_blocks.cogroup(
        repartition_by_keys(shared_shingles_df, "holder").groupBy("holder")
    )
    prefixes_df = cogrouped.applyInArrow(
        lambda block, counts: _compute_block_prefixes(width, threshold, block, counts),
        PREFIX_SCHEMA,
    )
    return materialize(prefixes_df, "prefixes")


def _build_candidate_groups(prefixes_df: DataFrame) -> DataFrame:
    """Return ``group, node`` rows for the candidates that share a prefix shingle.

    Shingles whose candidates are all connected already are skipped. Shingles with the same
    highest-``slack`` member form one group, keyed by that member's node id. That member then acts
    as a pivot, pulling every node linked to it into the group's core.
    """
    size, reach = col("size"), col("reach")
    # The smaller set of a similar pair has a reach of at least its own size.
    bounds_df = prefixes_df.groupBy("shingle").agg(
        F.min(when(size <= reach, size)).alias("smallest"),
        F.max(reach).alias("furthest"),
    )
    with_bounds_df = lookup_join(
        prefixes_df, bounds_df.filter("smallest IS NOT NULL"), "shingle", "inner"
    )
    candidates_df = materialize(
        with_bounds_df.filter("smallest <= reach AND size <= furthest"), "hopeful"
    )
    max_slack_node = F.max(struct("slack", "node"))["node"]
    buckets_df = candidates_df.groupBy("shingle").agg(
        max_slack_node.alias("group"), (F.min("root") < F.max("root")).alias("is_open")
    )
    with_groups_df = lookup_join(
        candidates_df, buckets_df.filter("is_open"), "shingle", "inner"
    )
    return with_groups_df.select("group", "node").distinct()


def _count_block_shingles(width: int, block: pa.Table) -> pa.Table:
    sets = ShingleSets.of_texts(to_utf8_bytes(block["payload"]), width)
    shingles, doc_freqs = np.unique(sets.hashes.view(np.int64), return_counts=True)
    block_ids = pa.repeat(block["block"][0], len(shingles))
    return pa.table({"holder": block_ids, "shingle": shingles, "holders": doc_freqs})


def _compute_block_prefixes(
    width: int, threshold: Fraction, block: pa.Table, counts: pa.Table
) -> pa.Table:
    sets = ShingleSets.of_texts(to_utf8_bytes(block["payload"]), width)
    shingles = sets.hashes.view(np.int64)
    set_indices = parent_indices(sets.sizes)
    count_indices = pc.index_in(shingles, counts["shingle"])
    doc_freqs = counts["holders"].take(count_indices).fill_null(1).to_numpy()
    rarest_first = np.lexsort((doc_freqs, set_indices))
    size = sets.sizes[set_indices]
    numerator, denominator = threshold.as_integer_ratio()
    reach = (size - positions_in_list(sets.sizes)) * (
        denominator + numerator
    ) // numerator - size
    is_shared_prefix = (doc_freqs[rarest_first] > 1) & (
        denominator * reach >= numerator * size
    )
    set_indices = set_indices[is_shared_prefix]
    size = size[is_shared_prefix]
    reach = reach[is_shared_prefix]
    return pa.table(
        {
            "shingle": shingles[rarest_first[is_shared_prefix]],
            "node": block["node"].take(set_indices),
            "root": block["root"].take(set_indices),
            "size": size,
            "reach": reach,
            "slack": reach[np.searchsorted(set_indices, set_indices)] - size,
        }
    )
