"""Tests for result tables and scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from matinee.storage import tables
from matinee.storage.files import OwnedFolder
from matinee.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_scope,
    get_checkpoint_folder,
)
from matinee.storage.tables import KeyedTable, Output, Table, open_table
from matinee.storage.versions import FULL, MERGED
from tests.support import assert_same_rows, create_df


def test_table_can_be_overwritten_from_its_own_rows(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(spark.range(3))
    table = Table(spark, str(tmp_path))
    table.replace(table.read().filter("id > 0"))
    assert_same_rows(open_table(spark, str(tmp_path)).read(), [(1,), (2,)])
    assert table.read(before=1).count() == 3


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    failing_col = F.when(F.col("id") < 7, F.col("id")).otherwise(
        F.raise_error("made-up failure")
    )
    with pytest.raises(PySparkException):
        table.replace(spark.range(8).select(failing_col.alias("id")))
    assert table.read().count() == 2
    assert table.replace(spark.range(5)).count() == 5


def test_versioned_write_is_idempotent_and_rejects_older_versions(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2), version=4)
    assert table.replace(spark.range(9), version=4).count() == 2
    with pytest.raises(ValueError, match="cannot go back to 0"):
        table.replace(spark.range(9), version=0)


def test_missing_table_reads_as_empty_only_with_schema(spark, tmp_path):
    assert Table(spark, str(tmp_path), "id bigint").read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_cleanup_deletes_only_stale_versions_from_current_run(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(spark.range(1))
    (tmp_path / "notes.txt").write_text("someone else's file")
    table = Table(spark, str(tmp_path))
    for n_rows in range(6):
        table.replace(spark.range(n_rows))
    assert [version.number for version in table.versions.complete()] == [0, 4, 5, 6]
    assert (tmp_path / "notes.txt").exists()


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


@pytest.mark.parametrize(("share", "kind"), [(0.0, FULL), (1e9, MERGED)])
def test_keyed_table_applies_upserts_and_deletes(
    spark, tmp_path, monkeypatch, share, kind
):
    monkeypatch.setattr(tables, "MAX_LAYERS", 3)
    monkeypatch.setattr(tables, "REWRITE_SHARE", share)
    schema = "key bigint, value bigint"
    table, rng, expected = (
        KeyedTable(spark, str(tmp_path), schema, ["key"]),
        random.Random(3),
        {},
    )
    for version in range(8):
        deleted_key, *keys = rng.sample(range(8), 4)
        previous = expected
        expected = {key: value for key, value in expected.items() if key != deleted_key}
        expected |= dict.fromkeys(keys, version)
        updates_df = create_df(spark, schema, [(key, version) for key in keys])
        table.upsert(
            updates_df,
            version,
            removed=create_df(spark, "key bigint", [(deleted_key,)]),
        )
        assert_same_rows(open_table(spark, str(tmp_path)).read(), expected.items())
    assert_same_rows(table.read(before=version), previous.items())
    assert kind in {version.kind for version in table.versions.complete()[1:]}


def test_user_lookup_on_sorted_table_skips_most_rows(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "user_id bigint, id bigint", ["id"], "user_id"
    )
    table.upsert(spark.range(1_000_000).withColumn("user_id", F.col("id") % 100_000))
    matched_df = table.near(create_df(spark, "user_id bigint", [(54_321,), (None,)]))
    assert len(matched_df.collect()) == 10
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 50_000


def test_export_overwrites_previous_export_but_not_unrelated_folder(spark, tmp_path):
    for n_rows in (5, 3):
        Output(spark, str(tmp_path)).export_json("numbers", spark.range(n_rows))
    assert_same_rows(spark.read.json(str(tmp_path / "numbers")), [(0,), (1,), (2,)])
    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError):
        Output(spark, str(tmp_path)).export_json("theirs", spark.range(1))


def test_scratch_tables_use_checkpoint_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert file.exists() and file.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
    assert not file.exists()


def test_checkpoint_folder_defaults_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    folder = get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert checkpoint_dirs == [folder] and Path(folder).parent == tmp_path


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_checkpoint_folder_must_be_configured_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
