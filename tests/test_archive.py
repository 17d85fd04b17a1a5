"""Tests for packing a directory tree into an archive."""

import hashlib

from ipcensus import settings
from ipcensus.plans import archive
from tests.comparison import sort_rows, collect_sorted
from tests.samples import write_files


def get_manifest_rows(store: archive.Archive) -> list[tuple]:
    return collect_sorted(store.manifest().select("file_path", "sha256", "run_no"))


def expected_manifest_rows(files: dict[str, bytes], run_no: int) -> list[tuple]:
    return sort_rows(
        (path, hashlib.sha256(content).hexdigest(), run_no)
        for path, content in files.items()
    )


def test_pack_splits_output_by_size_and_is_idempotent(spark, configure, tmp_path):
    configure(settings.BLOCK_BYTES, 1000)
    files = {f".hidden/{i}": bytes([i]) * (i % 3) for i in range(200)}
    files["large"] = bytes(range(256)) * 30
    store = archive.Archive(spark, str(tmp_path / "archive"))
    for _ in range(2):
        store.pack(write_files(tmp_path / "logs", files), bytes_per_file=3000)
        assert get_manifest_rows(store) == expected_manifest_rows(files, 1)
        assert len(list(tmp_path.rglob("*.parquet"))) == 3


def test_file_modified_during_pack_is_deferred_to_next_run(
    spark, tmp_path, monkeypatch
):
    root = write_files(tmp_path / "logs", {"steady": b"a", "growing": b"b"})
    store = archive.Archive(spark, str(tmp_path / "archive"))
    original_read_blocks = archive.read_blocks

    def modify_then_read_blocks(listing, tasks):
        write_files(tmp_path / "logs", {"growing": b"bc"})
        return original_read_blocks(listing, tasks)

    monkeypatch.setattr(archive, "read_blocks", modify_then_read_blocks)
    store.pack(root)
    assert get_manifest_rows(store) == expected_manifest_rows({"steady": b"a"}, 1)
    store.pack(root)
    assert get_manifest_rows(store) == expected_manifest_rows(
        {"growing": b"bc"}, 2
    ) + expected_manifest_rows({"steady": b"a"}, 1)
