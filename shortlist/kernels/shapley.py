"""Exact Shapley values for a tree ensemble, marginalizing absent features by node cover.

A leaf contributes its value times one factor per feature on its path. For a known feature, the
factor o is 1 if the row satisfies its split conditions and 0 otherwise. For an absent feature, it
is the fraction z of rows that follow the path at those splits. In this product game, feature i gets
``(o_i - z_i)`` times the integral over t from 0 to 1 of the product of the other features'
``z + t (o - z)``. The integrand is a polynomial, so Gauss-Legendre quadrature is exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from shortlist.kernels.forest import Tree


class Path(NamedTuple):
    """A root-to-leaf path. A row follows it if each feature in ``slots`` is in ``(low, high]``."""

    value: float
    slots: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    shares: np.ndarray


def extract_leaf_paths(
    tree: Tree, features: Sequence[str], leaf_counts: Mapping[int, int]
) -> Iterator[Path]:
    """Yield the path to each leaf.

    ``leaf_counts`` holds the row count per leaf. A node that no row reaches splits evenly.
    """
    bfs_order, row_counts = [0], {}
    for node in map(tree.__getitem__, bfs_order):
        bfs_order += [] if node.is_leaf else [node.left_no, node.right_no]
    for node_id in reversed(bfs_order):
        node = tree[node_id]
        child_rows = (
            0 if node.is_leaf else row_counts[node.left_no] + row_counts[node.right_no]
        )
        row_counts[node_id] = leaf_counts.get(node_id, child_rows)

    conditions_by_node = {0: {}}
    for node_id in bfs_order:
        node = tree[node_id]
        conditions = conditions_by_node.pop(node_id)
        if node.is_leaf:
            bounds = np.array(list(conditions.values())).reshape(-1, 3).T
            yield Path(node.leaf_value, np.array(list(conditions), np.int64), *bounds)
            continue
        feature_index = features.index(node.feature_name)
        low, high, fraction = conditions.get(feature_index, (-np.inf, np.inf, 1.0))
        left_fraction = (
            row_counts[node.left_no] / row_counts[node_id]
            if row_counts[node_id]
            else 0.5
        )
        conditions_by_node[node.left_no] = conditions | {
            feature_index: (low, min(high, node.threshold), fraction * left_fraction)
        }
        conditions_by_node[node.right_no] = conditions | {
            feature_index: (
                max(low, node.threshold),
                high,
                fraction * (1 - left_fraction),
            )
        }


def compute_base_value(paths: Sequence[Path]) -> float:
    return float(sum(path.value * path.shares.prod() for path in paths))


def compute_shapley_values(paths: Sequence[Path], columns: np.ndarray) -> np.ndarray:
    """Return Shapley values in the same shape as ``columns``: (features, samples)."""
    result = np.zeros(columns.shape)
    for path in (path for path in paths if len(path.slots)):
        values = columns[path.slots]
        depth = len(path.slots)
        in_bounds = (values > path.lows[:, None]) & (values <= path.highs[:, None])
        if 2**depth >= columns.shape[1]:
            result[path.slots] += _compute_leaf_contributions(path, in_bounds)
            continue
        # There are fewer possible bit patterns than samples, so compute each pattern only once.
        bits = np.arange(depth)[:, None]
        by_pattern = _compute_leaf_contributions(path, np.arange(2**depth) >> bits & 1)
        result[path.slots] += by_pattern.take((in_bounds << bits).sum(axis=0), axis=1)
    return result


def _compute_leaf_contributions(path: Path, in_bounds: np.ndarray) -> np.ndarray:
    deltas = in_bounds - path.shares[:, None]
    integral = np.zeros(deltas.shape)
    ones = np.ones((1, deltas.shape[1]))
    for point, weight in zip(*_gauss_legendre_rule(len(deltas) // 2 + 1)):
        factors = path.shares[:, None] + (point + 1) / 2 * deltas
        prefix_products = np.cumprod(np.vstack([ones, factors[:-1]]), axis=0)
        suffix_products = np.cumprod(np.vstack([ones, factors[:0:-1]]), axis=0)[::-1]
        integral += weight / 2 * prefix_products * suffix_products
    return path.value * deltas * integral


_gauss_legendre_rule = cache(np.polynomial.legendre.leggauss)
