from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from shortlist.models.ranker import BoostingParams, Ranker
from shortlist.settings import BLOCK_ROWS_KEY
from tests.brute_force import (
    BruteForceReference,
    mean_group_ndcg,
    find_leaf,
    build_trees_from_nodes,
)

SMALL_BOOSTING_PARAMS = BoostingParams(trees=7, max_leaves=7, min_leaf_rows=20)


def get_tree_dicts(ranker: Ranker) -> list[dict]:
    return build_trees_from_nodes(ranker.nodes.toArrow().to_pylist())


def compute_test_ndcg(result_df, data_dir: str, *score_cols: str) -> list[float]:
    results_by_id = {row["example_id"]: row for row in result_df.toArrow().to_pylist()}
    rows = [
        row | results_by_id[row["example_id"]]
        for row in BruteForceReference(data_dir).examples("test")
    ]
    return [mean_group_ndcg(rows, [row[name] for row in rows]) for name in score_cols]


def test_rejects_invalid_boosting_params():
    for invalid_params in ({"max_leaves": 1}, {"row_fraction": 0.0}, {"trees": 0}):
        with pytest.raises(ValueError):
            BoostingParams(**invalid_params)
