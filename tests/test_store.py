from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from forgelens.session import run_concurrently
from forgelens.sources.files import FileSystem
from forgelens.sources.scratch import new_scratch_path, stage, temporary_staging
from forgelens.tables import LONG, Table, columns
from tests.support import collect_multiset, write_parquet

NUMBERS = Table("numbers", columns(id=LONG))
OTHERS = Table("others", columns(id=LONG))


def ids(df, column="id"):
    return sorted(row[0] for row in collect_multiset(df, column).elements())


def test_missing_table_reads_as_empty_with_declared_schema(store):
    assert store.read(NUMBERS).dtypes == [("id", "bigint")]
    assert store.read(NUMBERS).isEmpty()


def test_tables_and_progress_are_published_atomically(spark, store):
    run = store.begin()
    run.replace(NUMBERS, spark.range(2))
    run.replace(OTHERS, spark.range(3))
    assert store.names() == [] and store.begin().progress == {}
    run.publish(position=7)
    assert ids(store.read(NUMBERS)) == [0, 1] and ids(store.read(OTHERS)) == [0, 1, 2]
    assert store.begin().progress == {"position": 7}


def test_task_failure_during_write_leaves_table_unchanged(spark, store):
    store.replace(NUMBERS, spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        store.replace(NUMBERS, failing_df)
    assert ids(store.read(NUMBERS)) == [0, 1]


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, store):
    original_df = store.replace(NUMBERS, spark.range(2))
    updated_df = store.replace(
        NUMBERS, original_df.select((col("id") + 10).alias("id"))
    )
    assert ids(original_df) == [0, 1] and ids(updated_df) == [10, 11]


def test_concurrent_write_conflict_fails_without_data_loss(spark, store):
    first_run = store.begin()
    second_run = store.begin()
    first_run.replace(NUMBERS, spark.range(1))
    second_run.replace(NUMBERS, spark.range(5))
    first_run.publish()
    with pytest.raises(FileExistsError):
        second_run.publish()
    assert ids(store.read(NUMBERS)) == [0]


def test_partially_renamed_run_is_ignored(spark, store):
    store.replace(NUMBERS, spark.range(1))
    run = store.begin()
    run.replace(NUMBERS, spark.range(5, 6))
    (pending_dir,) = Path(store.root, "_pending").iterdir()
    run.publish()
    pending_dir.mkdir()

    assert ids(store.read(NUMBERS)) == [0]
    store.replace(NUMBERS, spark.range(9, 10))
    assert ids(store.read(NUMBERS)) == [9]
    assert store.unused_folders() == [
        store.run_folder(1),
        store.run_folder(2),
        str(pending_dir),
    ]


def test_run_without_changes_is_not_published(store):
    for _ in range(2):
        store.begin().publish(position=7)
    assert store.begin().previous == 1 and store.unused_folders() == []


def test_superseded_table_is_unused_while_its_run_is_still_referenced(spark, store):
    store.replace_results({"numbers": spark.range(1), "others": spark.range(2)})
    store.replace(NUMBERS, spark.range(3))
    assert store.unused_folders() == [f"{store.root}/run=000001/numbers"]
    assert ids(store.table("others")) == [0, 1]


def test_external_files_are_read_in_place_and_never_modified(spark, store, tmp_path):
    path = write_parquet(tmp_path / "old.parquet", NUMBERS.schema, [(1,)])
    original_bytes = Path(path).read_bytes()
    assert ids(store.adopt({NUMBERS: path}).read(NUMBERS)) == [1]
    store.replace(NUMBERS, spark.range(0))
    assert (
        Path(path).read_bytes() == original_bytes and path not in store.unused_folders()
    )


def test_directory_listing_handles_special_characters(spark, tmp_path):
    folder = tmp_path / "a, b é"
    fs = FileSystem(spark, str(folder))
    assert fs.names(str(folder)) == []
    folder.mkdir()
    assert fs.names(str(folder)) == []
    for name in ("run=2", "run=1, x", "other"):
        (folder / name).mkdir()
    assert fs.names(str(folder), "run=") == ["run=1, x", "run=2"]


def test_staging_measures_uncompressed_bytes(spark):
    staged = stage(spark.range(100).withColumn("text", lit("é" * 500)), top=F.max("id"))
    assert (staged.rows, staged.metrics["top"]) == (100, 99)
    assert staged.size("id") == 1600 and staged.size() == 102_400


def test_temporary_staging_cleans_up_only_data_staged_in_its_context(spark):
    def exists(staged):
        return os.path.exists(staged.path.removeprefix("file:"))

    staged_outside = stage(spark.range(1))
    with temporary_staging():
        staged_inside = run_concurrently(
            spark, lambda: stage(spark.range(1)), lambda: stage(spark.range(2))
        )
        assert all(map(exists, staged_inside))
    assert exists(staged_outside) and not any(map(exists, staged_inside))


def test_cluster_requires_shared_scratch_directory():
    def make_cluster_session(conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_session, "x").startswith(
        "hdfs:///shared/forgelens/x-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "x")
