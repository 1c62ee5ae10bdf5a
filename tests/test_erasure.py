"""Test user erasure: deleted rows, audit counts, idempotency, crash recovery and file purging."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from shortlist.plans import erasure
from shortlist.plans.erasure import UserStores, erase_users_with_audit, erase_users
from shortlist.sources.tables import SCHEMAS
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    to_tuples,
    crash_before_commit,
)

TABLE_NAMES = (
    erasure.EVENTS,
    erasure.LISTS,
    erasure.EXAMPLES,
    erasure.POPULARITY_TABLE,
)
LARGE_USER_ID = 2**40
# Train events are 10, 10 and 11 for user 1, 10 and 12 for LARGE_USER_ID, and 12 for user 3.
HISTORIES = {
    1: [10, 10, 11, 20, 21],
    LARGE_USER_ID: [10, 12, 20, 21],
    3: [12, 20, 21],
    4: [10],
}
EVENTS_WITH_NULLS = [
    (1, None, 1.0, 9, None),
    (1, None, 1.0, 9, None),
    (None, 10, None, 9, None),
]
EVENTS = EVENTS_WITH_NULLS + [
    (user, item, 3.0, item, None) for user, items in HISTORIES.items() for item in items
]
LISTS = [(1, [10, None]), (None, []), (3, None)]
EXAMPLES = [(LARGE_USER_ID, 10, 1), (LARGE_USER_ID, 10, 1), (4, 12, 0)]


@pytest.fixture
def stores(spark, tmp_path):
    return UserStores.create(
        spark.createDataFrame(EVENTS, SCHEMAS["ratings"]),
        spark.createDataFrame(LISTS, "user_id long, item_ids array<long>"),
        spark.createDataFrame(
            EXAMPLES, "user_id long, item_id long, `genre_sci.fi` byte"
        ),
        f"{tmp_path}/stores",
    )


def users(spark, *user_ids):
    return spark.createDataFrame([(user_id,) for user_id in user_ids], "user_id long")


def get_erased_row_counts(report):
    return [entry["rows_erased"] for entry in report]


def assert_erased(stores, erased_ids, expected_popularity):
    for table, rows in zip(stores.by_user.values(), (EVENTS, LISTS, EXAMPLES)):
        assert_same_rows(
            table.read(), [row for row in rows if row[0] not in erased_ids]
        )
    assert dict(to_tuples(stores.popularity.read())) == expected_popularity


def test_erasure_deletes_only_requested_users_and_is_idempotent(
    spark, stores, tmp_path
):
    requested_df = users(spark, 1, 1, None, 99)
    assert get_erased_row_counts(erase_users(requested_df, stores)) == [7, 1, 0, 1]
    assert_erased(stores, {1}, {10: 1, 12: 2})
    paths_before = sorted(tmp_path.rglob("*"))
    for rerun_df in (requested_df, users(spark)):
        assert get_erased_row_counts(erase_users(rerun_df, stores)) == [0, 0, 0, 0]
    assert sorted(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize(
    "stopped_at", [erasure.EVENTS, erasure.LISTS, erasure.POPULARITY_TABLE]
)
def test_interrupted_erasure_is_completed_by_retry_with_more_users(
    spark, stores, stopped_at
):
    with crash_before_commit(f"/stores/{stopped_at}/"), pytest.raises(SimulatedCrash):
        erase_users(users(spark, 1), stores)
    erase_users(users(spark, 1, 3), stores)
    assert_erased(stores, {1, 3}, {10: 1, 12: 1})


def test_purging_reported_directories_removes_erased_users_from_disk(
    spark, stores, tmp_path
):
    with crash_before_commit("/stores/"), pytest.raises(SimulatedCrash):
        erase_users(users(spark, 1), stores)
    report = erase_users(users(spark, 1, LARGE_USER_ID), stores)
    to_purge = [
        Path(directory).name for entry in report for directory in entry["to_purge"]
    ]
    purged_dir = tmp_path / "purged"
    shutil.copytree(
        tmp_path / "stores", purged_dir, ignore=shutil.ignore_patterns(*to_purge)
    )
    on_disk = [
        row
        for path in purged_dir.rglob("*.parquet")
        for row in pq.read_table(path).to_pylist()
    ]
    assert {row.get("user_id") for row in on_disk} == {3, 4, None}
    reopened = UserStores.open(spark, *(f"{purged_dir}/{name}" for name in TABLE_NAMES))
    assert_erased(reopened, {1, LARGE_USER_ID}, {12: 1})
    final_report = erase_users(users(spark, 1, LARGE_USER_ID), reopened)
    assert [(entry["rows_erased"], entry["to_purge"]) for entry in final_report] == [
        (0, [])
    ] * 4


def test_audit_counts_every_pre_erasure_key_without_broadcast_joins(
    spark, stores, many_tasks
):
    audit_df = erase_users_with_audit(users(spark, LARGE_USER_ID, 4), stores)
    expected_by_table = {
        erasure.EVENTS: [
            (1, 7, 7),
            (LARGE_USER_ID, 4, 0),
            (3, 3, 3),
            (4, 1, 0),
            ("", 1, 1),
        ],
        erasure.LISTS: [(1, 1, 1), (3, 1, 1), ("", 1, 1)],
        erasure.EXAMPLES: [(LARGE_USER_ID, 2, 0), (4, 1, 0)],
        erasure.POPULARITY_TABLE: [(10, 3, 2), (11, 1, 1), (12, 2, 1)],
    }
    expected_rows = [
        (name, str(key), *counts)
        for name, rows in expected_by_table.items()
        for key, *counts in rows
    ]
    assert_same_rows(audit_df, expected_rows)
