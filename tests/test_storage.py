"""Tests for path resolution, the shared folder and atomic table updates."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ipcensus import storage, workspace
from ipcensus.errors import SharedFolderMissing
from ipcensus.sinks.table import Table
from tests.comparison import collect_sorted

SCHEMA = "name string, amount bigint"


def rows(spark, *values: tuple):
    return workspace.create_literal_frame(spark, values, SCHEMA)


def days(spark, name: str, *days_of_month: int):
    values = [(name, date(2025, 3, day)) for day in days_of_month]
    return workspace.create_literal_frame(spark, values, "name string, day date")


@pytest.mark.parametrize(
    "location", ["/a b/%20", "/a b/%20/", "file:/a b/%20", "file:///a b/%20"]
)
def test_local_paths_are_not_url_decoded(location):
    assert storage.resolve_location(location)[1] == "/a b/%20"


def test_paths_without_scheme_use_default_file_system(spark):
    sc = spark.sparkContext
    hadoop_conf = sc._jsc.hadoopConfiguration()
    original_fs = hadoop_conf.get("fs.defaultFS")
    # The hostname is a placeholder; no connection is made.
    hadoop_conf.set("fs.defaultFS", "hdfs://cluster.example:8020/")
    try:
        assert [
            storage.qualify(path) for path in ("/a b/", "c", "file:/d", "s3a://e/f")
        ] == [
            "hdfs://cluster.example:8020/a b",
            f"hdfs://cluster.example:8020/user/{sc.sparkUser()}/c",
            "file:/d",
            "s3a://e/f",
        ]
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)


def test_scratch_folder_does_not_delete_outside_paths(tmp_path):
    scratch = storage.ScratchFolder(str(tmp_path), "run")
    (tmp_path / "kept").touch()
    for outside_path in (
        str(tmp_path),
        scratch.path("..", "kept"),
        f"{scratch.location}-other",
    ):
        with pytest.raises(ValueError):
            scratch.remove(outside_path)
    scratch.discard()
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_workspace_is_created_under_checkpoint_dir(spark):
    path = storage.resolve_location(workspace.new_workspace(spark, "job").location)[1]
    assert path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_missing_shared_folder_raises_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SharedFolderMissing):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context)
        )


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    assert collect_sorted(table.read()) == []
    table.append(rows(spark, ("a", 1)), batch=0)
    table.append(rows(spark, ("b", 2)), batch=1)
    table.compact()
    Table(spark, str(tmp_path)).append(rows(spark, ("b", 2)), batch=1)
    assert collect_sorted(table.read()) == [("a", 1), ("b", 2)]
    assert len(table.folders()) == 1


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(rows(spark, ("a", 1)))
    failing_col = F.when(F.col("id") < 99, "b").otherwise(
        F.raise_error("made-up failure")
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            spark.range(100).select(
                failing_col.alias("name"), F.col("id").alias("amount")
            )
        )
    assert collect_sorted(table.read()) == [("a", 1)]


def test_append_to_keyed_table_upserts_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["name"])
    table.append(rows(spark, ("a", 5), ("b", 2)))
    table.append(rows(spark, ("a", 1)))
    assert collect_sorted(table.read()) == [("a", 1), ("b", 2)]


def test_writer_deletes_only_its_own_superseded_folders(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(rows(spark, ("earlier run", 0)))
    table = Table(spark, str(tmp_path))
    (previous_run_folder,) = table.folders()
    for amount in range(4):
        table.replace(rows(spark, ("this run", amount)))
    assert (tmp_path / previous_run_folder).is_dir()
    assert len(table.unused_folders()) == 2


def test_replace_overwrites_or_clears_only_selected_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="day")
    table.replace(days(spark, "old", 1, 2, 3))
    table.replace(days(spark, "new", 3, 4), partitions=lambda day: day >= "2025-03-02")
    actual = [(name, day.day) for name, day in collect_sorted(table.read())]
    assert actual == [("new", 3), ("new", 4), ("old", 1)]


def test_compaction_rewrites_only_fragmented_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="day")
    table.append(days(spark, "a", 1, 2))
    table.append(days(spark, "b", 2))
    rows_before = collect_sorted(table.read())
    unfragmented_folder = table.folders()[0]
    table.compact()
    assert collect_sorted(table.read()) == rows_before
    assert len(table.folders()) == 2 and unfragmented_folder in table.folders()


def test_short_lived_results_are_deleted_on_context_exit(spark):
    with workspace.short_lived_results():
        (file_path,) = workspace.materialize(rows(spark, ("a", 1))).inputFiles()
        assert storage.exists(file_path)
    assert not storage.exists(file_path)
    assert collect_sorted(workspace.materialize(rows(spark, ("b", 2)))) == [("b", 2)]
