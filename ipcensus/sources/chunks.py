"""Read listed CSV files as size-bounded chunks, each a CSV text that includes its file's header.

A small file is a single chunk. A large file cannot be split at arbitrary line breaks, because a
line break may be inside a quoted field, which depends on all preceding text. Tasks therefore first
scan the file's blocks in parallel, each under both possible initial quote states. A window over
these summaries, a few numbers per block, then resolves each block's actual state, which determines
the record boundaries and whether the file as a whole is valid. (Ge et al., "Speculative Distributed
CSV Data Parsing for Big Data Analytics", SIGMOD 2019, describe this two-pass approach.)
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ipcensus import settings, storage
from ipcensus.functions.csv_text import BYTE_ORDER_MARK
from ipcensus.sources import csv_bytes
from ipcensus.sources.tree import Listing
from ipcensus.workspace import materialize

# Faults for which a lenient parser may still be able to recover data from the file.
LEGIBLE_FAULTS = ("bad_encoding", "open_quote")

_BLOCKS_PER_TASK = 8
_OPEN_COST_BYTES = 8 << 10
_RANGES_PER_DEALER = 100_000
_ARROW_BATCH_BYTES = 4 << 20
_LOOK_AHEAD_BYTES = 64 << 10
_SCAN_BYTES = 256 << 10

# Errors specific to a single file. Any other error fails the task so that Spark retries it.
_UNREADABLE = (FileNotFoundError, PermissionError)

_RANGE_COLUMNS = ("header_start", "header_end", "start", "end")
_READING = "struct<ends_quoted: boolean, records: bigint, first_end: bigint>"
_BLOCK_SUMMARY = f"has_changed boolean, length bigint, is_utf8 boolean, outside {_READING}, inside {_READING}"


def read_chunks(listing: Listing, with_damaged_lines: bool = False) -> DataFrame:
    """Read the listed files as chunks. Each chunk has the listing's columns plus the following.

    ``file_bytes``
        The header followed by consecutive complete records; null if the file cannot be opened.
    ``is_first``
        True for exactly one chunk per file. All other chunks repeat the header.
    ``fault``
        Why a large file was rejected as a whole. Such a file has no records and empty chunks.
    ``records_before``
        The number of data records in earlier chunks of the same file.
    ``damaged_lines``
        Optional, for a large file that has a fault or appears to be UTF-16: its first line followed
        by consecutive complete lines, in the original encoding. The chunks cover every line.

    Records are never truncated if a file changes after listing. A small file is read to its actual
    end. A large file gets the fault ``changed``, or fails the job if it was already inspected.
    """
    block_bytes = settings.BLOCK_BYTES.of(listing.files.sparkSession)
    tasks = _task_count(listing, block_bytes)
    is_small = F.col("size_bytes") <= block_bytes
    null_range_cols = dict.fromkeys(_RANGE_COLUMNS, F.lit(None).cast("long"))

    ranges = _as_single_chunks(listing.files.where(is_small)).withColumns(
        null_range_cols
    )
    if listing.largest_bytes > block_bytes:
        blocks = _inspect_blocks(listing.where(~is_small), block_bytes, tasks)
        splits = _compute_record_ranges(_resolve_quote_state(blocks)).select(
            ranges.columns
        )
        if not with_damaged_lines:
            splits = splits.where(F.col("is_first") | F.col("fault").isNull())
        ranges = ranges.unionByName(materialize(splits))
    if listing.total_bytes > block_bytes:
        ranges = _balance_by_bytes(
            ranges, tasks, listing.file_count + tasks * _BLOCKS_PER_TASK
        )
    elif tasks > 1:
        ranges = ranges.repartition(tasks)
    columns_ddl = "file_bytes binary" + ", damaged_lines binary" * with_damaged_lines
    read_fn = partial(_read_chunk, with_damaged_lines)
    return _read_file_columns(ranges, listing.root, read_fn, columns_ddl).drop(
        *_RANGE_COLUMNS
    )


def read_blocks(listing: Listing, tasks: int) -> DataFrame:
    """Read files as raw ``content`` blocks with their ``start`` offsets, in ``tasks`` partitions.

    An empty file yields one empty block. Content is null if the file is missing or was resized.
    """
    block_bytes = settings.BLOCK_BYTES.of(listing.files.sparkSession)
    size = F.col("size_bytes")

    def read_block(file: pa.NativeFile, row: dict) -> dict:
        size_matches = file.size() == row["size_bytes"]
        return {
            "content": (
                _read_range(file, row["start"], row["end"]) if size_matches else None
            )
        }

    starts = F.sequence(
        F.lit(0).cast("long"), F.greatest(size - 1, F.lit(0)), F.lit(block_bytes)
    )
    ranges = listing.files.withColumn("start", F.explode(starts))
    ranges = ranges.withColumn("end", F.least(F.col("start") + block_bytes, size))
    balanced = _balance_by_bytes(
        ranges, tasks, listing.file_count + listing.total_bytes // block_bytes
    )
    return _read_file_columns(
        balanced, listing.root, read_block, "content binary"
    ).drop("end")


def as_chunks(files: DataFrame) -> DataFrame:
    """Add the chunk columns to whole files from another reader. Chunked input is returned as is."""
    if "is_first" in files.columns:
        return files
    return _as_single_chunks(files).withColumn(
        "size_bytes", F.length("file_bytes").cast("long")
    )


def _as_single_chunks(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "*", "true AS is_first", "CAST(NULL AS STRING) AS fault", "0L AS records_before"
    )


def _task_count(listing: Listing, block_bytes: int) -> int:
    """Choose a task count that fills complete waves, with a few blocks of work per task."""
    cores = listing.files.sparkSession.sparkContext.defaultParallelism
    cost_bytes = listing.total_bytes + listing.file_count * min(
        _OPEN_COST_BYTES, block_bytes
    )
    waves = math.ceil(cost_bytes / (block_bytes * _BLOCKS_PER_TASK * cores))
    return max(
        1, min(waves * cores, listing.file_count + listing.total_bytes // block_bytes)
    )


def _balance_by_bytes(ranges: DataFrame, tasks: int, range_count: int) -> DataFrame:
    """Repartition ranges evenly by read cost. Hash buckets bound the size of window partitions."""
    num_buckets = 1 + range_count // _RANGES_PER_DEALER
    bucket = F.pmod(F.xxhash64("file_path", "start"), F.lit(num_buckets))
    cost = F.coalesce(F.col("end") - F.col("start"), "size_bytes") + _OPEN_COST_BYTES
    window = Window.partitionBy(bucket)
    midpoint = F.sum(cost).over(window.orderBy("file_path", "start")) - cost / 2
    task_id = (
        (bucket + midpoint / F.sum(cost).over(window)) * (tasks / num_buckets)
    ).cast("int")
    return (
        ranges.withColumn("_task", task_id)
        .repartitionById(tasks, "_task")
        .drop("_task")
    )


def _inspect_blocks(listing: Listing, block_bytes: int, tasks: int) -> DataFrame:
    """Summarize each line-aligned block twice: starting ``outside`` and ``inside`` quotes."""
    offsets = F.sequence(
        F.lit(0).cast("long"), F.col("size_bytes") - 1, F.lit(block_bytes)
    )
    blocks = listing.files.withColumn("offset", F.explode(offsets)).repartition(tasks)
    return _read_file_columns(
        blocks, listing.root, partial(_summarize_block, block_bytes), _BLOCK_SUMMARY
    )


def _summarize_block(block_bytes: int, file: pa.NativeFile, block: dict) -> dict:
    if file.size() != block["size_bytes"]:
        return {"has_changed": True}
    outside, inside = (
        {"ends_quoted": quoted, "records": 0, "first_end": None}
        for quoted in (False, True)
    )
    length, is_utf8 = 0, True
    # Scanning needs many times the input size in memory, so scan the block incrementally.
    for content in _read_lines(block_bytes, file, block):
        text = (
            content
            if block["offset"] or length
            else content.removeprefix(BYTE_ORDER_MARK)
        )
        quote_states = {outside["ends_quoted"], inside["ends_quoted"]}
        scans = {
            quoted: _scan_record_boundaries(text, quoted) for quoted in quote_states
        }
        length += len(content)
        is_utf8 = is_utf8 and csv_bytes.is_utf8(text)
        for summary in (outside, inside):
            record_ends, summary["ends_quoted"] = scans[summary["ends_quoted"]]
            if len(record_ends) and not summary["records"]:
                summary["first_end"] = min(
                    length - len(text) + int(record_ends[0]), length
                )
            summary["records"] += len(record_ends)
    for summary in (outside, inside):
        summary["records"] += summary["ends_quoted"]
    return {"length": length, "is_utf8": is_utf8, "outside": outside, "inside": inside}


def _scan_record_boundaries(
    text: bytes, begins_quoted: bool
) -> tuple[np.ndarray, bool]:
    """Return the offset after each record terminator, and whether the text ends inside quotes."""
    if begins_quoted and b'"' not in text:
        return np.empty(0, np.int64), True
    lines = csv_bytes.framed(b'"' * begins_quoted + text)
    return csv_bytes.record_ends(lines) - begins_quoted, csv_bytes.ends_in_quotes(lines)


def _resolve_quote_state(blocks: DataFrame) -> DataFrame:
    """Add each block's actual quote state as ``begins_quoted`` and ``ends_quoted``.

    A block either preserves the incoming state, toggles it, or resets it to a fixed value. The
    state after a block is the value of the last reset, inverted once for every toggle since then.
    """
    offset_window = Window.partitionBy("file_path").orderBy("offset")
    cumulative = offset_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outside = F.col("outside.ends_quoted")
    inside = F.col("inside.ends_quoted")
    swapped = F.col("swapped")
    last_reset = F.last(
        F.when(outside == inside, outside != swapped), ignorenulls=True
    ).over(cumulative)
    return (
        blocks.withColumn(
            "swapped", F.count_if(outside & ~inside).over(cumulative) % 2 == 1
        )
        .withColumn("ends_quoted", F.coalesce(last_reset, F.lit(False)) != swapped)
        .withColumn("begins_quoted", F.lag("ends_quoted", 1, False).over(offset_window))
    )


def _compute_record_ranges(blocks: DataFrame) -> DataFrame:
    """Compute byte ranges of complete data records, at most one per block, and the header range.

    For a file with a fault in ``LEGIBLE_FAULTS``, the ranges are simply its blocks.
    """
    file_window = Window.partitionBy("file_path")
    offset_window = file_window.orderBy("offset")
    preceding = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    quoted = F.col("begins_quoted")
    block_start = F.col("block_start")
    records_started = F.when(quoted, F.col("inside.records") - 1).otherwise(
        F.col("outside.records")
    )
    has_record = F.col("outside.records") > 0
    fault = (
        F.when(F.bool_or("has_changed").over(file_window), "changed")
        .when(F.bool_or(F.isnull("length")).over(file_window), "unfetched")
        .when(~F.bool_and("is_utf8").over(file_window), "bad_encoding")
        .when(F.max_by("ends_quoted", "offset").over(file_window), "open_quote")
        .when(~F.bool_or(has_record).over(file_window), "empty")
    )
    blocks_with_offsets = blocks.withColumns(
        {
            "fault": fault,
            "block_start": F.coalesce(F.sum("length").over(preceding), F.lit(0)),
            "records_before": F.greatest(
                F.sum(records_started).over(preceding) - 1, F.lit(0)
            ),
        }
    ).withColumn(
        "header_block", F.min(F.when(has_record, block_start)).over(file_window)
    )

    header_block = F.col("header_block")
    start = F.col("start")
    has_lines = F.col("fault").isin(*LEGIBLE_FAULTS) & (F.col("length") > 0)
    first_boundary = (
        F.when(
            F.col("fault").isNotNull(), F.when((F.col("offset") == 0) | has_lines, 0)
        )
        .when(~has_record, F.lit(None))
        .when(block_start == header_block, F.col("outside.first_end"))
        .when(quoted, F.col("inside.first_end"))
        .otherwise(0)
    )
    range_cols = {
        # Start at the preceding line break so the block's first bytes are not mistaken for a BOM.
        "header_start": F.greatest(header_block - 1, F.lit(0)),
        "header_end": F.min(start).over(file_window),
        "end": F.coalesce(F.lead(start).over(offset_window), F.col("size_bytes")),
    }
    return (
        blocks_with_offsets.withColumn("start", block_start + first_boundary)
        .where(start.isNotNull())
        .withColumn("is_first", F.row_number().over(offset_window) == 1)
        .withColumns(range_cols)
    )


def _read_chunk(with_damaged_lines: bool, file: pa.NativeFile, row: dict) -> dict:
    if row["end"] is None:
        return {"file_bytes": file.read()}
    if row["fault"] not in (None, *LEGIBLE_FAULTS):
        return {"file_bytes": b""}
    boundaries = [
        row[name] for name in ("start", "end") if 0 < row[name] < row["size_bytes"]
    ]
    is_aligned = all(
        file.read_at(1, boundary - 1) in b"\r\n" for boundary in boundaries
    )
    if file.size() != row["size_bytes"] or not is_aligned:
        raise OSError(f"{row['file_path']} has changed while it was read")
    chunk = {"file_bytes": b""}
    if row["fault"] is None:
        header = _read_range(file, row["header_start"], row["header_end"])
        chunk["file_bytes"] = _read_range_with_header(
            header, file, row["start"], row["end"]
        )
    if with_damaged_lines:
        code_unit = csv_bytes.unit_type(file.read_at(2, 0))
        if row["fault"] or code_unit.itemsize > 1:
            chunk["damaged_lines"] = _read_malformed_lines(file, row, code_unit)
    return chunk


def _read_malformed_lines(file: pa.NativeFile, row: dict, code_unit: np.dtype) -> bytes:
    size, header_end = row["size_bytes"], 0
    while header_end < size and csv_bytes.is_blank(
        _read_range(file, 0, header_end), code_unit
    ):
        header_end = _find_line_start(file, header_end + 1, size, code_unit)
    boundaries = (0 if row["is_first"] else row["start"], row["end"])
    start, end = (
        max(header_end, _find_line_start(file, pos, size, code_unit))
        for pos in boundaries
    )
    return _read_range(file, 0, header_end) + _read_range(file, start, end)


def _read_lines(block_bytes: int, file: pa.NativeFile, row: dict) -> Iterator[bytes]:
    """Yield the complete lines that start within a block, in batches."""
    block_end = min(row["offset"] + block_bytes, row["size_bytes"])
    start = _find_line_start(file, row["offset"], block_end)
    while start < block_end:
        end = _find_line_start(
            file, min(start + _SCAN_BYTES, block_end), row["size_bytes"]
        )
        yield _read_range(file, start, end)
        start = end


def _find_line_start(
    file: pa.NativeFile, offset: int, limit: int, code_unit: np.dtype = csv_bytes.BYTE
) -> int:
    """Return the first line start at or after ``offset``, or ``limit`` if none comes before it."""
    if offset == 0:
        return 0
    for position in range(
        offset - 1 - (offset - 1) % code_unit.itemsize, limit, _LOOK_AHEAD_BYTES
    ):
        if end := csv_bytes.first_line_end(
            file.read_at(_LOOK_AHEAD_BYTES, position), code_unit
        ):
            return min(position + end, limit)
    return limit


def _read_range(file: pa.NativeFile, start: int, end: int) -> bytes:
    return file.read_at(end - start, start) if end > start else b""


def _read_range_with_header(
    header: bytes, file: pa.NativeFile, start: int, end: int
) -> bytearray:
    """Return the header followed by a byte range, without buffering a second copy of the range."""
    content = bytearray(header)
    for position in range(start, end, _SCAN_BYTES):
        content += _read_range(file, position, min(position + _SCAN_BYTES, end))
    return content


def _zero_copy_batch(row: dict, schema: pa.Schema) -> pa.RecordBatch:
    """Build a single-row batch that references the row's binary values without copying them."""

    def to_array(value: object, dtype: pa.DataType) -> pa.Array:
        if value is None or dtype != pa.binary():
            return pa.array([value], dtype)
        offsets = pa.array([0, len(value)], pa.int32()).buffers()[1]
        return pa.Array.from_buffers(dtype, 1, [None, offsets, pa.py_buffer(value)])

    return pa.record_batch(
        [to_array(row.get(field.name), field.type) for field in schema], schema=schema
    )


def _read_file_columns(
    rows: DataFrame,
    root: str,
    read_fn: Callable[[pa.NativeFile, dict], dict],
    columns_ddl: str,
) -> DataFrame:
    """Add the columns that ``read_fn`` reads from each row's file; null if it cannot be opened."""
    schema = StructType([*rows.schema, *StructType.fromDDL(columns_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def enrich_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        filesystem, base_path = storage.resolve_location(root)
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            path = storage.join(base_path, row["file_path"])
            with suppress(*_UNREADABLE), filesystem.open_input_file(path) as file:
                # Copy the row, or the batch's rows would retain all their file contents in memory.
                row = row | read_fn(file, row)
            yield row

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in enrich_rows(batches):
            size = sum(
                len(val)
                for val in row.values()
                if isinstance(val, str | bytes | bytearray)
            )
            if size >= _ARROW_BATCH_BYTES:
                yield _zero_copy_batch(row, arrow_schema)
                row.clear()
                continue
            buffer.append(row)
            buffered_bytes += size
            if buffered_bytes >= _ARROW_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(read_partition, schema)
