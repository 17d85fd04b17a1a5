"""Tests for listing directory trees and reading their files in chunks."""

import os
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from ipcensus import settings, storage
from ipcensus.operators import inventory
from ipcensus.sources import chunks, logs
from ipcensus.sources.chunks import read_chunks
from ipcensus.sources.tree import list_tree, restore_tree
from tests import brute_force, samples
from tests.comparison import sort_rows, collect_sorted


@pytest.mark.parametrize("folders_per_task", [1, 1000])
def test_listing_includes_hidden_and_empty_files(
    spark, configure, tmp_path, folders_per_task
):
    configure(settings.FOLDERS_PER_TASK, folders_per_task)
    files = {path: b"x" * size for size, path in enumerate(samples.EDGE_CASE_PATHS)}
    listing = list_tree(spark, samples.write_files(tmp_path, files))
    expected_sizes = sort_rows((path, len(content)) for path, content in files.items())
    assert (
        collect_sorted(listing.files.select("file_path", "size_bytes"))
        == expected_sizes
    )
    assert (listing.file_count, listing.largest_bytes) == (len(files), len(files) - 1)


def test_directory_symlinks_are_not_followed(spark, tmp_path):
    root = samples.write_files(tmp_path, {"a/West Live.csv": b"x"})
    (tmp_path / "a" / "loop").symlink_to(tmp_path)
    assert collect_sorted(list_tree(spark, root).files.drop("modified_at")) == [
        ("a/West Live.csv", 1)
    ]


def test_restore_tree_preserves_file_contents(spark, tmp_path):
    files = dict(zip(samples.EDGE_CASE_PATHS, samples.EDGE_CASE_CONTENTS))
    restore_tree(samples.make_archive_df(spark, files), str(tmp_path))
    restored_paths = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert {
        str(path.relative_to(tmp_path)): path.read_bytes() for path in restored_paths
    } == {name: content or b"" for name, content in files.items()}


def test_restore_tree_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="not a plain path"):
        restore_tree(
            samples.make_archive_df(spark, {"../escaped": b"x"}), str(tmp_path / "root")
        )
    assert not (tmp_path / "escaped").exists()


def test_file_deleted_after_listing_is_marked_unfetched(spark, tmp_path):
    listing = list_tree(
        spark, samples.write_files(tmp_path, {"West Live.csv": samples.HEADER})
    )
    (tmp_path / "West Live.csv").unlink()
    assert collect_sorted(logs.inspect_logs(read_chunks(listing)).select("status")) == [
        ("unfetched",)
    ]


@pytest.mark.parametrize(
    "block_bytes, addresses, ignored",
    [(1 << 20, ["10.0.0.234", "10.0.0.9"], []), (8, [], [("A b.csv", "changed")])],
)
def test_file_growth_after_listing_does_not_truncate_addresses(
    spark, configure, tmp_path, block_bytes, addresses, ignored
):
    configure(settings.BLOCK_BYTES, block_bytes)
    listing = list_tree(
        spark, samples.write_files(tmp_path, {"A b.csv": b"Source IP\n10.0.0.1\n"})
    )
    (tmp_path / "A b.csv").write_bytes(b"Source IP\n10.0.0.234\n10.0.0.9\n")
    reduction = inventory.reduce_listing(listing)
    assert collect_sorted(reduction.pairs) == [
        (address, "A b") for address in addresses
    ]
    assert collect_sorted(reduction.ignored) == ignored


def test_large_file_modified_after_initial_scan_fails_job(spark, configure, tmp_path):
    configure(settings.BLOCK_BYTES, 8)
    root = samples.write_files(
        tmp_path, {"A b.csv": b"Source IP\n10.0.0.1\n10.0.0.234\n"}
    )
    chunks_df = read_chunks(list_tree(spark, root))
    (tmp_path / "A b.csv").write_bytes(b"Source IP\n10.0.0.234\n10.0.0.1\n")
    with pytest.raises(PythonException, match="has changed while it was read"):
        chunks_df.collect()


def test_unreadable_folder_is_skipped_and_reported(spark, tmp_path):
    def list_unless_locked(folder: str) -> list:
        if folder.endswith("locked"):
            raise PermissionError(folder)
        return storage.children(folder)

    files = {
        f"{folder}/{folder} x.csv": samples.make_log_file("10.0.0.1")
        for folder in ("locked", "a")
    }
    root = samples.write_files(tmp_path, files)
    reduction = inventory.reduce_listing(
        list_tree(spark, root, list_folder=list_unless_locked)
    )
    assert collect_sorted(reduction.pairs) == [("10.0.0.1", "a x")]
    assert collect_sorted(reduction.ignored) == [("locked", "unreadable_folder")]


@pytest.fixture
def few_tasks(monkeypatch) -> None:
    """Increase blocks per task so that tiny block sizes do not create thousands of tasks."""
    monkeypatch.setattr(chunks, "_BLOCKS_PER_TASK", 200)


def make_malformed_logs() -> dict[str, bytes]:
    """Generate synthetic logs with randomly misplaced quotes and line breaks."""
    rng = random.Random(3)
    prefixes = ["", "\ufeff", "\n \r\n\t\n", "\ufeff\n\n\n\n\n\n", "\n\n\n\n\n\ufeff"]
    headers = ["Source IP", 'x,"Source IP"', '"a\n\n""b\r\n",Source IP']
    tokens = ['"', '""', ",", ',"', "\n", "\n", "\r\n", "\r", " ", "7", "é", "\ufeff"]
    texts = [
        f"{rng.choice(prefixes)}{rng.choice(headers)}\n{''.join(rng.choices(tokens, k=30))}"
        for _ in range(300)
    ]
    contents = [*map(str.encode, texts), *samples.EDGE_CASE_CONTENTS[1:]]
    return {f"West Live {index}.csv": content for index, content in enumerate(contents)}


@pytest.mark.parametrize("block_bytes", [1, 5, 23, 1 << 20])
def test_records_and_statuses_are_independent_of_block_size(
    spark, configure, few_tasks, tmp_path, block_bytes
):
    configure(settings.BLOCK_BYTES, block_bytes)
    files = make_malformed_logs()
    expected = {path: brute_force.read_log(content) for path, content in files.items()}
    listing = list_tree(spark, samples.write_files(tmp_path, files))
    inspected_df = logs.inspect_logs(read_chunks(listing).checkpoint())

    assert collect_sorted(
        inspected_df.select("file_path", "status").distinct()
    ) == sort_rows((path, status) for path, (status, _) in expected.items())
    records_df = logs.parse_records(inspected_df).select(
        "file_path", "record_no", "source_ip"
    )
    assert collect_sorted(records_df) == sort_rows(
        (path, *record)
        for path, (_, addresses) in expected.items()
        for record in enumerate(addresses, 1)
    )


@pytest.mark.parametrize("block_bytes", [7, 1 << 20])
def test_parse_lines_preserves_all_addresses(
    spark, configure, few_tasks, tmp_path, block_bytes
):
    def is_data_field(field: str | None) -> bool:
        """Return False for blank fields and the header name, which never reach an inventory."""
        return (field or "").strip(" \t") not in ("", logs.ADDRESS_HEADER)

    configure(settings.BLOCK_BYTES, block_bytes)
    contents = enumerate(make_malformed_logs().values())
    files = {f"West {index % 20} {index}.csv": content for index, content in contents}
    listing = list_tree(spark, samples.write_files(tmp_path, files))
    lines_df = logs.parse_lines(logs.inspect_logs(read_chunks(listing)))
    rows = collect_sorted(
        lines_df.select("file_path", "status", "environment", "source_ip")
    )

    expected = {path: brute_force.read_log(content) for path, content in files.items()}
    assert {row[:2] for row in rows if row[1] != logs.USABLE} == {
        (path, status)
        for path, (status, _) in expected.items()
        if status != logs.USABLE
    }
    assert {row[2:] for row in rows if is_data_field(row[3])} == {
        (path.rpartition(" ")[0], address)
        for path, (_, addresses) in expected.items()
        for address in filter(is_data_field, addresses)
    }


def test_large_file_is_split_into_bounded_chunks_across_partitions(
    spark, configure, tmp_path
):
    configure(settings.BLOCK_BYTES, 1000)
    content = b"Note,Source IP\n" + b'"a\nb\nc\nd\ne",10.0.0.1\n' * 2000
    root = samples.write_files(tmp_path, {"West Live.csv": content})
    chunks_df = read_chunks(list_tree(spark, root))
    chunk_sizes = chunks_df.select(
        F.spark_partition_id(), F.length("file_bytes")
    ).collect()
    assert len({partition_id for partition_id, _ in chunk_sizes}) > 1
    assert max(length for _, length in chunk_sizes) < 1100


def test_partitions_are_balanced_by_bytes_not_file_count(spark, configure, tmp_path):
    configure(settings.BLOCK_BYTES, 1 << 20)
    num_tasks = spark.sparkContext.defaultParallelism
    files = {f"A b {index}.csv": bytes(1 << 20) for index in range(num_tasks)}
    files |= {f"C d {index}.csv": b"small" for index in range(num_tasks)}
    chunks_df = read_chunks(list_tree(spark, samples.write_files(tmp_path, files)))
    partition_sizes = (
        chunks_df.groupBy(F.spark_partition_id())
        .agg(F.sum(F.length("file_bytes")))
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 1.1 * (1 << 20)
