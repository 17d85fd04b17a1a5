"""Distributed listing of folder trees, and distributed restore of a tree from an archive table.

Unlike Spark's file index, the listing includes hidden folders, underscore-prefixed names and empty
files. It remains a DataFrame, so no single process has to hold all file names.
"""

import logging
import os
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ipcensus import settings, storage
from ipcensus.errors import InputFolderMissing
from ipcensus.tasks import for_each_row
from ipcensus.workspace import materialize_with_metrics

LISTING_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp"

UNREADABLE_FOLDER = "unreadable_folder"

# Returns a folder's direct children or raises PermissionError. Runs on executors.
FolderLister = Callable[[str], Sequence[fs.FileInfo]]

# A null size marks a folder that either denied access or has not been listed yet.
_ENTRY_TYPE = pa.struct(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_forbidden": pa.bool_(),
    }
)
_ENTRIES_PER_BATCH = 10_000
_PIECE_BYTES = 1 << 20

# In a large folder, each group of this many entries counts as an extra folder in the task budget.
_ENTRIES_PER_FOLDER = 100


@dataclass(frozen=True)
class Listing:
    """Files under ``root``, with at least their relative ``file_path`` and their ``size_bytes``.

    The count and size fields are upper bounds used to size the read job. ``unreadable`` holds the
    ``file_path`` and ``reason`` of any folders that could not be listed.
    """

    root: str
    files: DataFrame
    file_count: int
    total_bytes: int
    largest_bytes: int
    unreadable: DataFrame | None = None

    def where(self, condition: Column) -> "Listing":
        """Filter the listing by a condition. Excluded files are never opened."""
        return self.with_files(self.files.where(condition))

    def with_files(self, files: DataFrame) -> "Listing":
        """Return a copy with ``files`` replaced by a subset or a version with added columns."""
        return replace(self, files=files)


def build_listing(root: str, files: DataFrame) -> Listing:
    """Build a listing from an external file catalog, such as an object store inventory."""
    files, metrics = materialize_with_metrics(files, **_size_aggregates())
    return Listing(storage.qualify(root), files, **metrics)


def list_entries(
    spark: SparkSession, folder: str, entries: Sequence[fs.FileInfo]
) -> Listing:
    """Build a listing from a few already fetched entries, such as one job's part files."""
    batch = _entry_batch([_file_entry(entry.base_name, entry) for entry in entries])
    sizes = [entry.size for entry in entries]
    return Listing(
        storage.qualify(folder),
        spark.createDataFrame(pa.table(batch).drop_columns("is_forbidden")),
        file_count=len(sizes),
        total_bytes=sum(sizes),
        largest_bytes=max(sizes, default=0),
    )


def list_tree(
    spark: SparkSession,
    root: str,
    recursive: bool = True,
    list_folder: FolderLister = storage.children,
) -> Listing:
    """List the files under a folder. Symlinks to folders are not followed.

    Each task walks a bounded number of folders and returns the unvisited ones, which the next pass
    repartitions. A subtree that holds most of the files is therefore listed by many tasks.
    Each pass is materialized so that retried tasks in later jobs see the same files.
    Subfolders that deny access are recorded in ``unreadable`` and skipped.
    """
    if not storage.is_folder(root):
        raise InputFolderMissing(f"the input folder {root} does not exist")
    root = storage.qualify(root)
    walk = partial(
        _walk, list_folder, root, recursive, settings.FOLDERS_PER_TASK.of(spark)
    )
    is_file = F.col("size_bytes").isNotNull()
    is_forbidden = F.col("is_forbidden")
    is_pending = ~is_file & ~is_forbidden

    folders = spark.range(1, numPartitions=1).select(F.lit("").alias("file_path"))
    listing = None
    while True:
        entries, metrics = materialize_with_metrics(
            folders.mapInArrow(walk, f"{LISTING_SCHEMA}, is_forbidden boolean"),
            unlisted=F.count_if(is_pending),
            forbidden=F.count_if(is_forbidden),
            **_size_aggregates(),
        )
        num_pending = metrics.pop("unlisted")
        num_forbidden = metrics.pop("forbidden")
        pass_listing = Listing(
            root, entries.where(is_file).drop("is_forbidden"), **metrics
        )
        if num_forbidden:
            logging.getLogger(__name__).warning(
                "cannot list %d folders in %s", num_forbidden, root
            )
            reason = F.lit(UNREADABLE_FOLDER).alias("reason")
            unreadable = entries.where(is_forbidden).select("file_path", reason)
            pass_listing = replace(pass_listing, unreadable=unreadable)
        listing = (
            pass_listing if listing is None else _merge_listings(listing, pass_listing)
        )
        if not num_pending:
            return listing
        num_partitions = min(num_pending, spark.sparkContext.defaultParallelism)
        folders = (
            entries.where(is_pending).select("file_path").repartition(num_partitions)
        )


def _size_aggregates() -> dict[str, Column]:
    return {
        "file_count": F.count("size_bytes"),
        "total_bytes": F.coalesce(F.sum("size_bytes"), F.lit(0)),
        "largest_bytes": F.coalesce(F.max("size_bytes"), F.lit(0)),
    }


def _merge_listings(left: Listing, right: Listing) -> Listing:
    unreadable = [
        listing.unreadable
        for listing in (left, right)
        if listing.unreadable is not None
    ]
    return Listing(
        left.root,
        left.files.unionByName(right.files),
        left.file_count + right.file_count,
        left.total_bytes + right.total_bytes,
        max(left.largest_bytes, right.largest_bytes),
        reduce(DataFrame.union, unreadable) if unreadable else None,
    )


def _walk(
    list_folder: FolderLister,
    root: str,
    recursive: bool,
    budget: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = storage.resolve_location(root)
    prefix = storage.join(base_path, "")
    pending = deque(
        folder for batch in batches for folder in batch["file_path"].to_pylist()
    )
    rows = []
    while pending and budget > 0:
        folder = pending.popleft()
        try:
            entries = list_folder(storage.join(root, folder))
        except PermissionError:
            if not folder:
                raise
            entries = []
            rows.append((folder, None, None, True))
        budget -= 1 + len(entries) // _ENTRIES_PER_FOLDER
        for entry in entries:
            if entry.is_file:
                rows.append(_file_entry(entry.path.removeprefix(prefix), entry))
            elif recursive and _is_non_symlink_folder(filesystem, entry):
                pending.append(entry.path.removeprefix(prefix))
            if len(rows) >= _ENTRIES_PER_BATCH:
                yield _entry_batch(rows)
                rows = []
    yield _entry_batch(rows + [(folder, None, None, False) for folder in pending])


def _is_non_symlink_folder(system: fs.FileSystem, entry: fs.FileInfo) -> bool:
    is_symlink = storage.is_mounted(system) and os.path.islink(entry.path)
    return entry.type == fs.FileType.Directory and not is_symlink


def _file_entry(file_path: str, entry: fs.FileInfo) -> tuple:
    return file_path, entry.size, entry.mtime_ns // 1000, False


def _entry_batch(entries: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(entries, _ENTRY_TYPE))


def restore_tree(files: DataFrame, root: str) -> str:
    """Write rows of ``file_path`` and ``file_bytes`` as files under ``root``, and return ``root``.

    Each file is written atomically, so task retries are safe. A file with null bytes is restored
    as an empty file: it still appears in listings and is unusable either way. On a mounted file
    system, ``modified_at`` is also restored if present. Files are passed to Python workers in
    pieces, so worker memory does not depend on the size of the largest file.
    """
    root = storage.qualify(storage.make_folder(root))
    restore_mtime = "modified_at" in files.columns and storage.is_mounted(
        storage.resolve_location(root)[0]
    )
    mtime_micros = (
        F.unix_micros("modified_at") if restore_mtime else F.lit(None).cast("long")
    )
    contents = files.select("file_path", "file_bytes", mtime_micros.alias("micros"))
    cores = files.sparkSession.sparkContext.defaultParallelism
    if contents.rdd.getNumPartitions() < cores:
        contents = contents.repartition(cores, "file_path")
    for_each_row(
        _split_into_pieces(contents),
        partial(_restore_piece, *storage.resolve_location(root), {}),
    )
    return root


def _split_into_pieces(files: DataFrame) -> DataFrame:
    """Split each file into consecutive rows, one per ``piece``.

    ``place`` is the piece's 0-based index and ``to_follow`` is the number of remaining pieces.
    """
    last_index = (F.greatest(F.length("file_bytes") - 1, F.lit(0)) / _PIECE_BYTES).cast(
        "int"
    )
    piece = F.substring("file_bytes", F.col("place") * _PIECE_BYTES + 1, _PIECE_BYTES)
    return (
        files.select(
            "*",
            F.posexplode(F.sequence(last_index, F.lit(0))).alias("place", "to_follow"),
        )
        .withColumn("piece", piece)
        .drop("file_bytes")
    )


def _restore_piece(system: fs.FileSystem, base: str, draft: dict, file: dict) -> None:
    """Write one piece of a file. ``draft`` is per-task state that holds the open output stream."""
    if {"", ".", ".."} & set(file["file_path"].split("/")):
        raise ValueError(f"{file['file_path']!r} is not a plain path below the root")
    path = storage.join(base, file["file_path"])
    if file["place"] == 0:
        system.create_dir(path.rpartition("/")[0])
        draft["writing"] = ExitStack()
        draft["stream"] = draft["writing"].enter_context(
            storage.writing_whole(system, path)
        )
    draft["stream"].write(file["piece"] or b"")
    if file["to_follow"] == 0:
        draft["writing"].close()
        if file["micros"] is not None:
            os.utime(path, ns=(file["micros"] * 1000,) * 2)
