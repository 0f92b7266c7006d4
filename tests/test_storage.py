"""Tests for stored tables and scratch directories."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from kerbline.operators.incremental import RunningTotals
from kerbline.sources import folders, stored
from kerbline.sources.pointer import Version
from kerbline.sources.stored import (
    BatchedTable,
    BucketedTable,
    StoredTable,
    overwrite_table,
)
from kerbline.sources.tables import read_table
from tests.support import column, crash_before_commit


def test_failed_overwrite_keeps_previous_version_and_retry_supersedes_both(
    spark, tmp_path
):
    path = str(tmp_path)
    overwrite_table(spark.range(2), path)
    with crash_before_commit():
        overwrite_table(spark.range(100), path)
    assert column(read_table(spark, path), "id") == [0, 1]
    assert column(overwrite_table(spark.range(5, 7), path), "id") == [5, 6]
    assert len(StoredTable(spark, path).unused_paths()) == 2


def test_overwrite_preserves_existing_files_in_output_path(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    overwrite_table(spark.range(1), str(tmp_path))
    paths_before = set(tmp_path.rglob("*"))
    table = StoredTable(spark, str(tmp_path))
    for n_rows in range(4):
        table.replace(spark.range(n_rows))
    assert paths_before <= set(tmp_path.rglob("*"))
    assert len(StoredTable(spark, str(tmp_path)).unused_paths()) == 2


def test_resolves_latest_version_and_rejects_conflicting_commit(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for version in range(20):
        stale_writer = StoredTable(spark, str(tmp_path))
        table.point_to(Version(version, []))
        assert StoredTable(spark, str(tmp_path)).label == version
    with pytest.raises(OSError, match="could not be renamed"):
        stale_writer.point_to(Version("late", []))


def test_running_totals_are_idempotent_and_drop_keys_with_zero_total(spark, tmp_path):
    for batch_id, sign in [(0, 1), (1, 1), (2, 1), (2, 1), (3, -1)]:
        totals = RunningTotals(spark, str(tmp_path), ["id"])
        totals.add(
            spark.range(batch_id + 1).selectExpr("id", f"{sign}L AS n"), batch_id
        )
    with pytest.raises(ValueError, match="past batch 0"):
        totals.add(spark.range(1).selectExpr("id", "1L AS n"), 0)
    assert dict(read_table(spark, str(tmp_path)).collect()) == {0: 2, 1: 1, 3: -1}


def test_upsert_rewrites_only_affected_buckets_as_plain_parquet(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), col("id"), ["id"], min_buckets=4)
    table.load(spark.range(100).selectExpr("id", "'old' AS age"))
    paths_before = table.paths()
    table.upsert(spark.range(7, 8).selectExpr("id", "'new' AS age"), "id")
    assert len(set(table.paths()) - set(paths_before)) == 1
    df = spark.read.parquet(*table.paths())
    assert column(df, "age") == ["old"] * 7 + ["new"] + ["old"] * 92


def test_table_is_rebucketed_when_buckets_exceed_size_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_BUCKET_BYTES", 8000)
    table = BucketedTable(spark, str(tmp_path), col("id"), ["id"], min_buckets=1)
    table.load(spark.range(10))
    table.upsert(spark.range(5, 3000), "id", "grown")
    table.upsert(spark.range(2990, 3010), "id", "after")
    assert len(table.paths()) > 4
    assert column(read_table(spark, str(tmp_path)), "id") == list(range(3010))


def test_large_batch_rebuckets_in_single_commit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "ROWS_PER_BUCKET", 100)
    small_df, large_df = (
        spark.range(n_rows).selectExpr("id", "1L AS n") for n_rows in (10, 550)
    )
    RunningTotals(spark, str(tmp_path), ["id"]).add(small_df, 0)
    with crash_before_commit():
        RunningTotals(spark, str(tmp_path), ["id"]).add(large_df, 1)
    assert column(read_table(spark, str(tmp_path)), "n") == [1] * 10
    totals = RunningTotals(spark, str(tmp_path), ["id"])
    for batch_id, batch_df in [(1, large_df), (1, large_df), (2, small_df)]:
        totals.add(batch_df, batch_id)
    assert (
        len(totals.paths()) == 6 and len(list(tmp_path.glob("_versions/*.json"))) == 3
    )
    assert dict(totals.read().collect()) == {
        key: 3 if key < 10 else 1 for key in range(550)
    }


def test_large_upsert_preserves_rows_in_unaffected_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "ROWS_PER_BUCKET", 25)
    table = BucketedTable(spark, str(tmp_path), col("hour"), ["id"], min_buckets=4)
    table.load(spark.range(40).selectExpr("id", "id AS hour"))
    table.upsert(spark.range(39, 139).selectExpr("id", "39L AS hour"), "id")
    assert len(table.paths()) == 8
    assert sorted(table.read().collect()) == [(key, min(key, 39)) for key in range(139)]


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchedTable(spark, str(tmp_path))
    table.append(spark.range(2), 0)
    with crash_before_commit():
        table.append(spark.range(2, 4), 1)
    assert column(spark.read.parquet(str(tmp_path)), "id") == [0, 1]
    for _ in range(2):
        table.append(spark.range(2, 4), 1)
    assert column(spark.read.parquet(str(tmp_path)), "batch") == [0, 0, 1, 1]


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_fingerprint_detects_same_size_edit_to_nested_file(spark, tmp_path):
    csv_path = tmp_path / "month" / "day.csv"
    csv_path.parent.mkdir()
    fingerprints = []
    for mtime, duration in enumerate([100, 900]):
        csv_path.write_text(f"id,trip_duration\na,{duration}\n")
        os.utime(csv_path, (mtime, mtime))
        fingerprints += [folders.fingerprint(spark, str(tmp_path)) for _ in range(2)]
    assert fingerprints[0] == fingerprints[1] != fingerprints[2] == fingerprints[3]


def test_clear_scratch_removes_only_its_subdirectory_of_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(folders, "_SCRATCH_ROOTS", {})
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(shared_dir.iterdir())
    assert folders.materialize(spark.range(3), "numbers").count() == 3
    assert len(set(shared_dir.iterdir()) - paths_before) == 1
    folders.clear_scratch(spark)
    assert set(shared_dir.iterdir()) == paths_before


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_partitioned_write_does_not_sort(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(
        spark.range(40).selectExpr("id", "string(id % 2) AS side"), split_by="side"
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    plan = write_execution.physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert table.read().columns == ["id", "side"]
    assert column(table.read(), "side") == ["0", "1"] * 20
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
