"""Test that keyed reads scan only the buckets and Parquet pages that hold the requested keys."""

from pathlib import Path

import pytest

from shortlist import settings
from shortlist.operators.events import to_implicit
from shortlist.operators.splits import (
    read_user_interactions,
    history_table,
    filter_known_users,
)
from shortlist.queries import history
from shortlist.sources import key_layout
from shortlist.sources.stored_table import StoredTable
from tests.support import assert_same_rows, sum_scan_metric, session_settings

USERS, ITEMS_EACH, ID_STEP = 80_000, 10, 2**33 + 7
TOTAL_ROWS = USERS * ITEMS_EACH


@pytest.fixture(scope="module")
def histories(spark, tmp_path_factory):
    """Create a history table with 16 buckets and 32 rows per Parquet page."""
    table = history_table(spark, str(tmp_path_factory.mktemp("histories")))
    interactions_df = spark.range(TOTAL_ROWS).selectExpr(
        f"id % {USERS} * {ID_STEP} AS user_id",
        f"id div {USERS} AS item_id",
        "1L AS strength",
    )
    with session_settings(spark, {settings.BLOCK_ROWS_KEY: "4096"}):
        table.replace(interactions_df)
    assert len(list(Path(table.folder).glob("*/_bucket=*"))) == 16
    return table


def make_user_batch(spark, user_indices):
    rows = [(None if idx is None else idx * ID_STEP,) for idx in user_indices]
    return spark.createDataFrame(rows, "user_id long")


def get_expected_cells(user_indices):
    known_indices = {idx for idx in user_indices if idx in range(USERS)}
    return [
        (idx * ID_STEP, item, 1) for idx in known_indices for item in range(ITEMS_EACH)
    ]


@pytest.mark.parametrize("per_scan", [1024, 64], ids=["one scan", "five scans"])
def test_reading_300_users_scans_under_2_percent_of_table(
    spark, histories, monkeypatch, per_scan
):
    monkeypatch.setattr(key_layout, "HASHES_PER_SCAN", per_scan)
    user_indices = [*range(0, 300 * 263, 263), 0, 0, None, -5]
    interactions_df = read_user_interactions(
        histories, make_user_batch(spark, user_indices)
    )
    assert_same_rows(interactions_df, get_expected_cells(user_indices))
    assert sum_scan_metric(interactions_df, "numFiles") >= 16
    assert sum_scan_metric(interactions_df, "numOutputRows") < 0.02 * TOTAL_ROWS


def test_returns_all_rows_when_users_exceed_pushdown_limit(
    spark, histories, monkeypatch
):
    monkeypatch.setattr(key_layout, "HASHES_PER_SCAN", 2)
    monkeypatch.setattr(key_layout, "MAX_SCANS", 2)
    interactions_df = read_user_interactions(
        histories, make_user_batch(spark, range(5))
    )
    assert_same_rows(interactions_df, get_expected_cells(range(5)))
    assert sum_scan_metric(interactions_df, "numFiles") <= 5


def test_filter_known_users_scans_under_2_percent_of_table(spark, histories):
    user_indices = range(0, 300 * 263, 263)
    known_df = filter_known_users(
        histories, make_user_batch(spark, [*user_indices, 0, 0, None, -5, USERS])
    )
    assert_same_rows(known_df, [(idx * ID_STEP,) for idx in user_indices])
    assert sum_scan_metric(known_df, "numOutputRows") < 0.02 * TOTAL_ROWS


def test_empty_batch_scans_no_rows(spark, histories):
    assert (
        sum_scan_metric(
            histories.read(near=make_user_batch(spark, [])), "numOutputRows"
        )
        == 0
    )


def test_second_bucket_column_prunes_rows_within_bucket(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), bucket_by=("day", "user_id"))
    with session_settings(spark, {settings.BLOCK_ROWS_KEY: "1024"}):
        table.replace(
            spark.range(60_000).selectExpr("id % 3 AS day", "id div 6 AS user_id")
        )
    pruned_df = table.read(near=spark.sql("SELECT 2 AS day, 77 AS user_id"))
    assert_same_rows(pruned_df, [(2, 77)] * 2)
    assert sum_scan_metric(pruned_df, "numOutputRows") <= 16
