"""Link similar members within groups of any size, without materializing all pairs.

Each task compares one bounded tile of members at a time and emits a spanning forest, with at most
one link per member. A group larger than one block is processed in two passes:

1. The group is split into blocks, with a small sample of pivots replicated to each. Every block
   finds the same largest component of pivots, and the members connected to it form the core.
2. Members outside the core are compared against every block of the group. Pairs inside the core
   are skipped, as they can't change a component. If many members are outside the core, the group
   is first split into smaller groups by a filter that never separates a linked pair.

No link is lost, and the cost stays linear in group size both for large sets of near-duplicates
and for large sets of pages that share a template.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shortlist import workers
from shortlist.llm.documents import slice_by_budget, materialize
from shortlist.operators.skew import repartition_by_keys

# Each group samples about (members per block / this value) pivots.
PIVOT_SAMPLING_INTERVAL = 16
# With up to this many non-core blocks, comparing against every block is cheaper than regrouping.
SMALL_GROUP_MAX_BLOCKS = 2
FOREST_SCHEMA = (
    "group long, node long, load double, payload binary, root long, in_core boolean"
)

# Takes the payloads of several tiles and returns a function from a tile's row slice to its
# adjacency matrix.
PairMatcher = Callable[[pa.Array], Callable[[slice], np.ndarray]]
# Takes members with a bounded ``block`` and the ``root`` they are known to be connected to. Returns
# groups with block counts, such that any two linked members with different roots share a group.
Regroup = Callable[[DataFrame], DataFrame]


def with_block_counts(members: DataFrame) -> DataFrame:
    """Add each group's number of ``blocks``; ``load`` is the fraction of a block a member fills."""
    members = materialize(members, "members")
    block_counts = members.groupBy("group").agg(ceil(F.sum("load")).alias("blocks"))
    return members.join(materialize(block_counts, "groups"), "group")


def find_spanning_links(
    members: DataFrame, judge: PairMatcher, regroup: Regroup | None = None
) -> DataFrame:
    """Return ``node``, ``root`` links that connect all pairs ``judge`` matches within a ``group``.

    ``members`` is the output of ``with_block_counts``, with ``group``, ``node``, ``load`` and a
    ``payload``. A group's id is the id of one of its members, which is always a pivot.
    """
    blocks = col("blocks")
    node_hash = xxhash64("node")
    primary_block = pmod(node_hash, blocks)
    is_pivot = (col("node") == col("group")) | (
        pmod(node_hash, PIVOT_SAMPLING_INTERVAL * blocks) == 0
    )
    tiles = when(is_pivot, sequence(lit(0), blocks - 1)).otherwise(array(primary_block))
    tiled_members = members.withColumn("tile", explode(tiles)).withColumns(
        {
            "leads": is_pivot & (blocks > 1),
            "again": (col("tile") == primary_block) & (blocks > 1),
        }
    )
    intra_block_links = materialize(_link_tiles(tiled_members, judge), "block-links")
    links = intra_block_links.select("node", "root")
    multi_block_members = intra_block_links.filter("payload IS NOT NULL")
    if multi_block_members.filter("NOT in_core").isEmpty():
        return links
    unresolved_groups = _find_unresolved_groups(multi_block_members)
    large_groups = unresolved_groups.filter(col("outer") > SMALL_GROUP_MAX_BLOCKS)
    if regroup and not large_groups.isEmpty():
        block = xxhash64("group", pmod(node_hash, col("outer") + col("inner")))
        regrouped = regroup(
            multi_block_members.join(large_groups, "group").withColumn("block", block)
        )
        links = links.union(find_spanning_links(regrouped, judge))
        unresolved_groups = unresolved_groups.filter(
            col("outer") <= SMALL_GROUP_MAX_BLOCKS
        )
    cross_block_links = _link_tiles(
        _assign_tiles(multi_block_members.join(unresolved_groups, "group")), judge
    )
    return links.union(
        materialize(cross_block_links.select("node", "root"), "tile-links")
    )


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Count ``outer`` (non-core) and ``inner`` (core) blocks for groups with non-core members."""
    in_core = col("in_core")
    block_counts = members.groupBy("group").agg(
        ceil(F.sum(when(~in_core, col("load")))).alias("outer"),
        ceil(F.sum(when(in_core, col("load")))).alias("inner"),
    )
    return materialize(block_counts.filter(col("outer") > 0), "split-groups")


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles so that every pair shares a tile, unless both are in the core.

    Node ids are replaced by their roots and core members sort first, so only new links are emitted.
    """
    in_core = col("in_core")
    # The outer blocks are numbered first. A tile is a pair of different blocks.
    outer = col("outer")
    inner = col("inner")
    node_hash = xxhash64("node")
    block = when(in_core, outer + pmod(node_hash, inner)).otherwise(
        pmod(node_hash, outer)
    )
    candidate_blocks = sequence(
        lit(0), when(in_core, outer).otherwise(outer + inner) - 1
    )
    tile = least(block, "other") * (outer + inner) + greatest(block, "other")
    return members.withColumn(
        "other", explode(array_remove(candidate_blocks, block))
    ).withColumns(
        {"tile": tile, "node": col("root"), "leads": in_core, "again": lit(False)}
    )


def _link_tiles(dealt: DataFrame, judge: PairMatcher) -> DataFrame:
    """Link each member to the first member of its connected component within its tile.

    Members flagged ``again`` keep their payload for the second pass. They are marked ``in_core``
    if connected to the largest component formed by the tile's ``leads`` rows alone.
    """
    rows = dealt.select(
        "group", "tile", "leads", "again", "node", "load", col("payload").cast("binary")
    )
    sorted_rows = repartition_by_keys(rows, "group", "tile").sortWithinPartitions(
        "group", "tile", desc("leads"), "node"
    )
    return workers.map_partitions(
        sorted_rows, partial(_build_spanning_forests, judge), FOREST_SCHEMA
    )


def _build_spanning_forests(
    judge: PairMatcher, batches: workers.Batches
) -> workers.Batches:
    for rows, bounds in _rebatch_by_tile(batches):
        compute_adjacency = judge(rows["payload"])
        is_pivot, needs_second_pass = (
            rows[name].to_numpy(zero_copy_only=False) for name in ("leads", "again")
        )
        roots = np.empty(len(rows), np.int64)
        in_core = np.zeros(len(rows), bool)
        for tile in starmap(slice, pairwise(bounds)):
            adjacency = compute_adjacency(tile)
            roots[tile] = tile.start + _label_components(adjacency)
            if needs_second_pass[tile].any():
                pivot_count = np.count_nonzero(is_pivot[tile])
                core_pivot = np.bincount(
                    _label_components(adjacency[:pivot_count, :pivot_count])
                ).argmax()
                in_core[tile] = roots[tile] == roots[tile][core_pivot]
        nodes = rows["node"].to_numpy()
        forest = {
            **{name: rows[name] for name in ("group", "node", "load")},
            "payload": rows["payload"].take(
                pa.array(np.arange(len(rows)), mask=~needs_second_pass)
            ),
            "root": nodes[roots],
            "in_core": in_core,
        }
        yield pa.record_batch(forest).filter(
            needs_second_pass | (nodes[roots] != nodes)
        )


def _rebatch_by_tile(
    batches: workers.Batches,
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch sorted rows into roughly block-sized batches of whole tiles, with the tile offsets."""
    remainder = None
    for batch in filter(len, batches):
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        group = rows["group"].to_numpy()
        tile = rows["tile"].to_numpy()
        starts = np.flatnonzero(
            np.r_[True, (group[1:] != group[:-1]) | (tile[1:] != tile[:-1])]
        )
        for tile_range in slice_by_budget(
            np.add.reduceat(rows["load"].to_numpy(), starts)[:-1], 1
        ):
            bounds = starts[tile_range.start : tile_range.stop + 1]
            yield rows[bounds[0] : bounds[-1]], (bounds - bounds[0]).tolist()
        remainder = rows[starts[-1] :]
    if remainder is not None:
        yield remainder, [0, len(remainder)]


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = adjacency.argmax(axis=1)
    while labels.any():
        min_labels = np.where(adjacency, labels, len(labels)).min(axis=1)
        if np.array_equal(min_labels, labels):
            break
        labels = min_labels[min_labels]
    return labels
