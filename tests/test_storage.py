from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from shortlist import settings, workers
from shortlist.sources import files, scratch, stored_table, versions
from shortlist.sources.stored_table import StoredTable
from tests.support import assert_same_rows, session_settings

SCHEMA = "key long, value string"


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    table_dir = str(tmp_path)
    (tmp_path / "notes.txt").write_text("not ours")
    with versions.publish(spark, table_dir) as first_path:
        versions.write_parquet(spark.range(2), first_path)
    with pytest.raises(KeyError), versions.publish(spark, table_dir) as second_path:
        versions.write_parquet(spark.range(5), second_path)
        raise KeyError
    assert versions.current_path(spark, table_dir) == first_path

    StoredTable(spark, table_dir).replace(spark.range(3))
    assert StoredTable(spark, table_dir).read().count() == 3
    assert versions.read_parquet(spark, first_path).count() == 2
    assert (tmp_path / "notes.txt").exists()


def test_detects_concurrent_writer(spark, tmp_path):
    with pytest.raises(RuntimeError), versions.publish(spark, str(tmp_path)):
        StoredTable(spark, str(tmp_path)).replace(spark.range(1))


def test_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError):
        StoredTable(spark, str(tmp_path)).apply(spark.range(1), "../elsewhere")


def test_upserts_replace_all_rows_per_key_and_are_idempotent_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "FOLD_EVERY", 3)
    table = StoredTable(spark, str(tmp_path), ["key"], SCHEMA)
    assert table.read().count() == 0
    changes = {
        "a": [(1, "x"), (1, "y"), (2, "x")],
        "b": [(1, None), (3, "z")],
        "c": [],
        "d": [(3, "w")],
    }
    for label in "abacbda":
        table.apply(spark.createDataFrame(changes[label], SCHEMA), label)
    assert_same_rows(table.read(), [(1, None), (2, "x"), (3, "w")])
    assert len(versions.live_versions(spark, table.folder)) == 2


def test_replace_resets_applied_labels_but_compaction_preserves_them(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for _ in range(2):
        table.replace(spark.range(1))
        table.apply(spark.range(1, 2), "run")
        table.compact()
        table.apply(spark.range(1, 2), "run")
        assert_same_rows(table.read(), [(0,), (1,)])
        assert len(versions.live_versions(spark, table.folder)) == 1


@pytest.mark.parametrize("key", [["key"], []], ids=["upserts", "appends"])
def test_read_prunes_buckets_after_many_batches(spark, tmp_path, key):
    table, expected_rows = StoredTable(spark, str(tmp_path), key, bucket_by="key"), []
    with session_settings(spark, {settings.BLOCK_ROWS_KEY: "4"}):
        for batch in range(41):
            batch_df = spark.range(50 * batch, 50 * batch + 60, 1, 1)
            table.apply(
                batch_df.selectExpr("id AS key", f"'{batch}' AS value"), f"batch{batch}"
            )
            expected_rows = [
                row for row in expected_rows if not key or row[0] < 50 * batch
            ]
            expected_rows += [(50 * batch + offset, str(batch)) for offset in range(60)]
    assert len(versions.live_versions(spark, table.folder)) == 6
    assert_same_rows(table.read(), expected_rows)

    pruned_df = table.read(near=spark.sql("SELECT 805 AS key"))
    assert_same_rows(
        pruned_df.filter("key = 805"), [row for row in expected_rows if row[0] == 805]
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        pruned_df.collect()
    scans = pruned_df._jdf.queryExecution().executedPlan().collectLeaves()
    assert scans.size() == 1 + len(key)
    assert (
        scans.head().metrics().apply("numFiles").value()
        == 6
        < len(pruned_df.inputFiles()) / 5
    )


def test_appends_keep_duplicate_rows_but_skip_applied_labels(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    for label in "aab":
        table.apply(spark.range(1), label)
    assert_same_rows(table.read(), [(0,), (0,)])


def test_scratch_data_is_written_to_checkpoint_dir_and_deleted_on_scope_exit(spark):
    with scratch.scratch_scope():
        df = scratch.materialize(spark.range(3), "numbers")
        file_path = Path(urlparse(df.inputFiles()[0]).path)
        assert file_path.exists() and file_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file_path.exists()


def test_rolling_scratch_retains_only_latest_steps_including_lazy_outputs(spark):
    with scratch.scratch_scope():
        rolling_scratch = scratch.RollingScratch(keep=2)
        step_dirs = []
        for _ in range(3):
            with rolling_scratch.step():
                create_dir = scratch.lazy_in_scope(
                    lambda: scratch.scratch_folder(spark, "step")
                )
            step_dirs.append(create_dir())
        assert [files.exists(spark, step_dir) for step_dir in step_dirs] == [
            False,
            True,
            True,
        ]
    assert not any(files.exists(spark, step_dir) for step_dir in step_dirs)


def test_code_archive_is_written_to_checkpoint_dir(spark):
    workers.ship_package(spark)
    assert list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("shortlist-code-*/*.zip")
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_temporary_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.TemporaryFolder(spark, str(tmp_path))
