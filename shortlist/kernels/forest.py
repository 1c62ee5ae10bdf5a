"""Tree scoring with bitmasks instead of traversal (based on Lucchese et al., QuickScorer, 2015).

Each leaf maps to one bit. Each feature code has a mask of the leaves reachable with that code, so
the bitwise AND of a row's masks has exactly one bit set per tree: the exit leaf. A tree uses one
64-bit word per 64 leaves; a word with no bits set selects a 65th padding value, which is 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple, Protocol

import numpy as np

from shortlist.kernels.arrays import batch_slices
from shortlist.kernels.binning import Binning

WORD_BITS = 64
TREES_PER_TABLE = 64
ROWS_PER_BATCH = 1024


class Node(NamedTuple):
    """A tree node. Rows with ``feature <= threshold`` go to ``left_no``; node 0 is the root."""

    is_leaf: bool = True
    feature_name: str = ""
    threshold: float = 0.0
    left_no: int = -1
    right_no: int = -1
    leaf_value: float = 0.0


Tree = Mapping[int, Node]


class MaskLayout(Protocol):
    """Maps each row of the code matrix to its slice of the masks. Implemented by ``Binning``."""

    @property
    def spans(self) -> Sequence[slice]: ...


class LeafTable(NamedTuple):
    """Lookup tables ``masks[code, word]`` and ``values[word, bit]`` for trees sharing a binning."""

    masks: np.ndarray
    values: np.ndarray

    @classmethod
    def of_leaves(cls, masks: np.ndarray, leaf_values: Sequence[float]) -> LeafTable:
        """Build the table for a single tree; ``leaf_values`` must be in bit order."""
        values = np.zeros((masks.shape[1], WORD_BITS + 1))
        values[np.divmod(np.arange(len(leaf_values)), WORD_BITS)] = leaf_values
        return cls(masks, values)

    @classmethod
    def of_tree(
        cls, tree: Tree, binning: Binning, features: Sequence[str]
    ) -> LeafTable:
        masks, leaf_ids = build_leaf_masks(tree, binning, features)
        return cls.of_leaves(masks, [tree[node_id].leaf_value for node_id in leaf_ids])

    @classmethod
    def joined(cls, tables: Sequence[LeafTable]) -> LeafTable:
        return cls(
            np.hstack([t.masks for t in tables]), np.vstack([t.values for t in tables])
        )

    def scores(self, layout: MaskLayout, codes: np.ndarray) -> np.ndarray:
        scores = np.empty(codes.shape[1])
        flat_values = self.values.ravel()
        word_offsets = np.arange(0, flat_values.size, WORD_BITS + 1)
        for batch in batch_slices(len(scores), ROWS_PER_BATCH):
            bits = compute_exit_leaf_bits(self.masks, layout, codes[:, batch])
            scores[batch] = flat_values.take(word_offsets + bits).sum(axis=1)
        return scores


def compute_exit_leaf_masks(
    masks: np.ndarray, layout: MaskLayout, codes: np.ndarray
) -> np.ndarray:
    """Return the bitmask of reachable leaves per row and word, by ANDing the row's code masks."""
    reachable = masks[layout.spans[0]].take(codes[0], axis=0)
    for span, bundle_codes in zip(layout.spans[1:], codes[1:]):
        reachable &= masks[span].take(bundle_codes, axis=0)
    return reachable


def compute_exit_leaf_bits(
    masks: np.ndarray, layout: MaskLayout, codes: np.ndarray
) -> np.ndarray:
    """Return the exit leaf's bit index per row and word, or 64 if the leaf is in another word."""
    reachable = compute_exit_leaf_masks(masks, layout, codes)
    reachable -= np.uint64(1)
    return np.bitwise_count(reachable)


def compute_leaf_indices(
    masks: np.ndarray, layout: MaskLayout, codes: np.ndarray
) -> np.ndarray:
    """Return each row's exit leaf index in a single tree, or -1 if no leaf in ``masks`` matches."""
    bits = compute_exit_leaf_bits(masks, layout, codes)
    if bits.shape[1] == 1:
        return np.append(np.arange(WORD_BITS), -1).take(bits[:, 0])
    min_bit = bits.min(axis=1)
    return np.where(min_bit < WORD_BITS, bits.argmin(axis=1) * WORD_BITS + min_bit, -1)


def pack_masks(code_masks: Sequence[np.ndarray]) -> np.ndarray:
    """Pack boolean masks of allowed codes into 64-bit words, using one bit per input mask."""
    bits = np.zeros(
        (len(code_masks[0]), -(-len(code_masks) // WORD_BITS) * WORD_BITS), bool
    )
    bits[:, : len(code_masks)] = np.transpose(code_masks)
    return np.packbits(bits, axis=1, bitorder="little").view("<u8")


def build_binning(trees: Sequence[Tree], features: Sequence[str]) -> Binning:
    thresholds = {name: set() for name in features}
    for tree in trees:
        for node in tree.values():
            if not node.is_leaf:
                thresholds[node.feature_name].add(node.threshold)
    return Binning([sorted(thresholds[name]) for name in features])


def build_leaf_masks(
    tree: Tree, binning: Binning, features: Sequence[str]
) -> tuple[np.ndarray, list[int]]:
    """Return the tree's bitmasks and its leaf node ids in bit order."""
    leaf_ids = []
    code_masks = []
    stack = [(0, np.ones(binning.size, bool))]
    while stack:
        node_id, node_mask = stack.pop()
        node = tree[node_id]
        if node.is_leaf:
            leaf_ids.append(node_id)
            code_masks.append(node_mask)
            continue
        span, goes_left = binning.at_most(
            features.index(node.feature_name), node.threshold
        )
        for child_id, branch_mask in (
            (node.left_no, goes_left),
            (node.right_no, ~goes_left),
        ):
            child_mask = node_mask.copy()
            child_mask[span] &= branch_mask
            stack.append((child_id, child_mask))
    return pack_masks(code_masks), leaf_ids


class Forest:
    """A compiled tree ensemble. Trees are binned in batches so mask size grows only linearly."""

    def __init__(self, trees: Sequence[Tree], features: Sequence[str]):
        self._runs = []
        for batch in batch_slices(len(trees), TREES_PER_TABLE):
            binning = build_binning(trees[batch], features)
            tables = [
                LeafTable.of_tree(tree, binning, features) for tree in trees[batch]
            ]
            self._runs.append((binning, LeafTable.joined(tables)))

    def scores(self, columns: Sequence[np.ndarray], num_rows: int) -> np.ndarray:
        """Return the sum of exit leaf values per row; ``columns`` holds one array per feature."""
        total = np.zeros(num_rows)
        for binning, table in self._runs:
            total += table.scores(binning, binning.encode(columns, num_rows))
        return total
