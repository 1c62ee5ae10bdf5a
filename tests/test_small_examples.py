"""Test small examples with hand-verified results."""

import numpy as np
import pytest
from shortlist.functions import metrics
from shortlist.kernels.forest import Node
from shortlist.operators.retrieval import Retriever
from shortlist.operators.splits import Splits
from tests.support import assert_same_rows

HISTORIES = {
    1: [(10, 100), (20, 200), (30, 300), (40, 400)],
    2: [(10, 100), (10, 150), (30, 200), (50, 300), (20, 300)],
    3: [(20, 100), (60, 200)],
    4: [(10, 100)],
    5: [(40, 100), (50, 110), (100, 120), (70, 200), (40, 300)],
}
VECTORS = {
    10: (1, 0),
    20: (0, 1),
    30: (1, 1),
    40: (0.5, 0),
    50: (0, 0.5),
    100: (-1, 0.5),
}
GENRES = {
    10: "Children's|Comedy",
    20: "Sci-Fi",
    30: "Comedy|Comedy",
    50: "Drama||Sci-Fi",
}
EVENT_LOG_SCHEMA = "user_id long, item_id long, rated_at long"


@pytest.fixture(scope="module")
def splits(spark):
    rows = [(user, *event) for user, events in HISTORIES.items() for event in events]
    return Splits.of_log(spark.createDataFrame(rows, EVENT_LOG_SCHEMA)).materialized()


@pytest.fixture(scope="module")
def retriever(spark):
    rows = [
        (item, [float(value) for value in vector]) for item, vector in VECTORS.items()
    ]
    return Retriever(spark.createDataFrame(rows, "item_id long, factors array<float>"))


def make_stump(
    feature: str, threshold: float, left_value: float, right_value: float
) -> dict[int, Node]:
    return {
        0: Node(False, feature, threshold, 1, 2),
        1: Node(leaf_value=left_value),
        2: Node(leaf_value=right_value),
    }


def test_timestamp_ties_break_by_item_id_and_short_histories_have_no_train_rows(splits):
    expected_holdouts = [
        (1, 30, 40),
        (2, 20, 50),
        (3, 20, 60),
        (4, None, 10),
        (5, 70, 40),
    ]
    assert_same_rows(splits.held_items(), expected_holdouts)
    assert_same_rows(splits.user_activity(), [(1, 2), (2, 3), (5, 3)])


def test_fold_in_computes_user_vectors(splits, retriever):
    expected_vectors = [
        (1, [0.402336, 0.499676]),
        (2, [0.727802, 0.252305]),
        (5, [-0.215054, 0.634921]),
    ]
    assert_same_rows(
        retriever.user_vectors(splits.cells).select("user_id", "factors"),
        expected_vectors,
        1e-6,
    )
