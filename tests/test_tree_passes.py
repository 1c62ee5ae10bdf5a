"""Test the pairwise feature sums that build the same trees as histograms in half the passes."""

from itertools import combinations_with_replacement

import numpy as np
import pytest

from shortlist.kernels.binning import Binning
from shortlist.settings import BLOCK_ROWS_KEY


@pytest.mark.parametrize("seed", range(5))
@pytest.mark.parametrize("count", [0, 300])
def test_joint_sums_match_sums_over_filtered_rows(seed, count):
    rng = np.random.default_rng(seed)
    columns = rng.normal(size=(5, count))
    weights = rng.normal(size=(2, count))
    binning = Binning(
        [np.sort(rng.normal(size=n_edges)) for n_edges in (40, 0, 1, 3, 20)]
    )
    split_indices = np.flatnonzero(rng.random(len(binning.splits)) < seed / 4)
    actual_sums = binning.joint_sums(
        binning.encode(columns, count), weights, split_indices
    )

    conditions = [binning.splits[split_idx] for split_idx in split_indices]
    left_masks = [
        np.ones(count, bool),
        *(columns[col] <= threshold for col, threshold in conditions),
    ]
    for i, j in combinations_with_replacement(range(len(left_masks)), 2):
        joint_mask = left_masks[i] & left_masks[j]
        expected_sums = [joint_mask.sum(), *weights[:, joint_mask].sum(axis=1)]
        np.testing.assert_allclose(actual_sums[:, i, j], expected_sums, atol=1e-10)
