"""Test failure recovery and idempotent reruns for stored tables and scratch space."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from payrisk.session import run_concurrently
from payrisk.sources import files, stored
from payrisk.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from payrisk.sources.snapshot import Snapshot
from tests.support import settings, stopped_at


def ids(spark, path) -> list:
    return sorted((row.id for row in spark.read.parquet(str(path)).collect()), key=str)


def test_append_missing_adds_each_key_once(spark, tmp_path):
    for end in (2, 3, 3):
        stored.append_missing(
            spark.range(end).selectExpr("nullif(id, 0) AS id"), f"{tmp_path}/t", ["id"]
        )
    assert ids(spark, tmp_path / "t") == [1, 2, None]


def test_small_batch_merges_into_table_above_broadcast_threshold(spark, tmp_path):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        for start, end in ((0, 5000), (4998, 5002)):
            stored.append_missing(spark.range(start, end), f"{tmp_path}/t", ["id"])
    assert ids(spark, tmp_path / "t") == sorted(range(5002), key=str)


def test_write_batch_overwrites_same_batch_id(spark, tmp_path):
    for batch_id, start in ((0, 0), (1, 10), (1, 20)):
        stored.write_batch(spark.range(start, start + 1), f"{tmp_path}/t", batch_id)
    assert ids(spark, tmp_path / "t") == [0, 20]
    assert stored.read_batches(
        spark, f"{tmp_path}/t", "id bigint", before=1
    ).collect() == [(0,)]


def test_read_dated_batches_filters_by_date_and_batch_id(spark, tmp_path):
    table_path = f"{tmp_path}/t"
    second_day = date(2024, 2, 2)
    for batch_id in (0, 1):
        batch_df = spark.range(2).selectExpr(
            f"{10 * batch_id} + id AS id", "DATE '2024-02-01' + int(id) AS date"
        )
        stored.write_dated_batch(batch_df, table_path, "date", batch_id)
    day_df = stored.read_dated_batches(spark, table_path, "id bigint", [second_day])
    assert sorted(day_df.collect()) == [(1, second_day), (11, second_day)]
    assert all(f"date={second_day}" in file for file in day_df.inputFiles())
    assert stored.read_dated_batches(
        spark, table_path, "id bigint", [second_day], range(1)
    ).collect() == [(1, second_day)]
    assert stored.read_dated_batches(spark, table_path, "id bigint", []).isEmpty()


def test_snapshot_merge_is_idempotent_and_commit_files_do_not_grow(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path), "id bigint")
    for batch_id in (0, 1, 1, 2, 0, 4):
        snapshot.merge(batch_id, spark.range(batch_id, batch_id + 1).union)
    assert sorted(row.id for row in snapshot.read().collect()) == [0, 1, 2, 4]
    assert snapshot.next_number() == 5
    assert (
        len(
            {
                commit_file.stat().st_size
                for commit_file in tmp_path.glob("*/_commit.json")
            }
        )
        == 1
    )


def test_interrupted_overwrite_recovers_from_staged_rows(spark, tmp_path):
    table_path = f"{tmp_path}/t"
    spark.range(4).write.parquet(table_path)
    with stopped_at(
        DataFrameWriter, "parquet", lambda writer, path: path == table_path
    ):
        stored.replace_rows(spark.read.parquet(table_path).filter("id > 1"), table_path)
    # Simulate the empty table left by an interrupted overwrite.
    spark.range(0).write.mode("overwrite").parquet(table_path)

    stored.finish_pending_replacements(spark, str(tmp_path))
    assert ids(spark, table_path) == [2, 3]
    spark.range(9, 10).write.mode("append").parquet(table_path)
    stored.finish_pending_replacements(spark, str(tmp_path))
    assert ids(spark, table_path) == [2, 3, 9]


def test_failure_during_staging_leaves_table_unchanged(spark, tmp_path):
    table_path = f"{tmp_path}/t"
    spark.range(2).write.parquet(table_path)
    with stopped_at(files, "create_json"):
        stored.replace_rows(spark.range(0), table_path)
    stored.update_rows(
        spark, table_path, "id bigint", lambda df: df.selectExpr("id + 1 AS id")
    )
    assert ids(spark, table_path) == [1, 2]
    assert not list((tmp_path / "_staging").iterdir())


def test_metadata_files_are_never_overwritten(spark, tmp_path):
    path = f"{tmp_path}/note.json"
    assert files.read_json(spark, path) is None
    files.create_json(spark, path, {"text": "two\nlines é"})
    with pytest.raises(FileExistsError):
        files.create_json(spark, path, {})
    assert files.read_json(spark, path) == {"text": "two\nlines é"}


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_file_path(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_path = get_file_path(materialize(spark.range(1)))
    with scratch_scope(spark):
        (scoped_path,) = run_concurrently(
            spark, [lambda: get_file_path(materialize(spark.range(1)))]
        )
        assert scoped_path.exists()
    assert outer_path.exists() and not scoped_path.exists()
    assert outer_path.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)


def test_cluster_requires_explicit_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, key, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(spark)
