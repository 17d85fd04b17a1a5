"""Incrementally compact a tree of small files into a lossless archive of large Parquet files."""

import hashlib
import logging
import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipcensus.operators.joins import join_lookup
from ipcensus.sinks.table import Table
from ipcensus.sources.chunks import read_blocks
from ipcensus.sources.tree import LISTING_SCHEMA, list_tree, build_listing
from ipcensus.workspace import short_lived_results

BYTES_PER_ARCHIVE_FILE = 256 << 20

_FILE = ["file_path", "modified_at", "size_bytes", "run_no"]


class Archive:
    """A table at ``location`` with one row per block of each archived file; most have one block."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        schema = f"{LISTING_SCHEMA}, start bigint, content binary, run_no int"
        self.table = Table(spark, location, schema)

    def pack(
        self, input_dir: str, bytes_per_file: int = BYTES_PER_ARCHIVE_FILE
    ) -> None:
        """Append every file under ``input_dir`` whose path is not yet archived, in one commit.

        Files are not filtered by name or content. A file that is unreadable, or changes size while
        being read, is retried on the next run. Runs are numbered from 1, including empty runs.
        """
        with short_lived_results():
            source_files = list_tree(self.table.spark, input_dir).files
            archived_paths = (
                self.blocks().where("start = 0").select("file_path").hint("merge")
            )
            new_files = build_listing(
                input_dir, source_files.join(archived_paths, "file_path", "left_anti")
            )
            run_no = (self.table.last_batch() or 0) + 1
            blocks = read_blocks(
                new_files,
                tasks=max(1, math.ceil(new_files.total_bytes / bytes_per_file)),
            )
            self.table.append(blocks.withColumn("run_no", F.lit(run_no)), batch=run_no)
            for file in (
                self._incomplete().where(F.col("run_no") == run_no).toLocalIterator()
            ):
                logging.getLogger(__name__).warning("could not pack %s", file.file_path)

    def blocks(self) -> DataFrame:
        """Return the blocks of all fully archived files, with ``start`` offset and ``content``."""
        return join_lookup(
            self.table.read(), self._incomplete(), ["file_path", "run_no"], "anti"
        )

    def manifest(self) -> DataFrame:
        """Return one row per archived file, with the ``sha256`` checksum of its stored bytes."""
        blocks = self.blocks()
        is_single_block = F.length("content") == F.col("size_bytes")
        single_block_digests = blocks.where(is_single_block).select(
            *_FILE, F.sha2("content", 256).alias("sha256")
        )
        partial_blocks = blocks.where(~is_single_block).repartition("file_path")
        sorted_blocks = partial_blocks.sortWithinPartitions("file_path", "start")
        multi_block_digests = sorted_blocks.mapInArrow(
            _compute_digests, single_block_digests.schema
        )
        return single_block_digests.union(multi_block_digests).select(
            *_FILE[:-1], "sha256", "run_no"
        )

    def _incomplete(self) -> DataFrame:
        return (
            self.table.read()
            .where("content IS NULL")
            .select("file_path", "run_no")
            .distinct()
        )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each file's blocks in sequence, since per-block SHA-256 digests cannot be merged."""
    rows = (batch.slice(offset, 1) for batch in batches for offset in range(len(batch)))
    for _, blocks in groupby(rows, itemgetter("file_path")):
        digest = hashlib.sha256()
        for block in blocks:
            digest.update(block["content"][0].as_buffer())
        yield block.select(_FILE).append_column(
            "sha256", pa.array([digest.hexdigest()])
        )
