"""Remove every long byte string that occurs more than once in a corpus, using suffix arrays.

A suffix array of the whole corpus does not fit on one machine, and only suffixes with a long common
prefix need to be compared, so the array is partitioned into buckets:

1. Each suffix is bucketed by its anchor (see :mod:`ipcensus.llm.windows`). An anchor that occurs
   only once rules out a repeat, so for most of a corpus only hashes are shuffled, not text.
2. The remaining suffixes are shuffled as *segments* of text. Identical segments are pre-aggregated
   before the shuffle, so each is sorted once regardless of its number of copies.
3. A skewed bucket with many distinct segments, e.g. at the boundary of a common passage, is split
   using more of the suffixes' bytes, or all of them if necessary.
4. Each bucket is sorted by :mod:`ipcensus.llm.suffix_sort`. Equality is tested on the actual bytes;
   hashes are used only for partitioning.

The sort emits the unique suffixes, since each of those maps back to exactly one source position.
All other candidates are repeats.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipcensus.llm import windows
from ipcensus.llm.arrays import (
    merge_weighted_ranges,
    sliding_uint64_view,
    concat_ranges,
)
from ipcensus.llm.batches import (
    flatten_bytes,
    flatten_struct_lists,
    map_batches,
    map_groups,
)
from ipcensus.llm.rows import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    to_keyed_bytes,
    null_to_empty,
    join_findings,
    replace_text,
)
from ipcensus.llm.suffix_sort import suffix_ranks
from ipcensus.operators.joins import Lookup
from ipcensus.workspace import materialize, materialized

MIN_BYTES = 200
BUCKET_SEGMENTS = 256

# A run is ``count`` consecutive suffixes from byte ``first``; their anchor is at ``first + lead``.
_RUN_SCHEMA = f"{ROW_KEY_SCHEMA}, bucket bigint, first int, count int, lead int"
_SUFFIXES_PER_SCAN = 1 << 16
_SEGMENTS_PER_BATCH = 4096


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_segments: int = BUCKET_SEGMENTS
) -> DataFrame:
    """Remove each byte covered by a ``min_bytes``-long substring that also occurs elsewhere.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the removed byte ranges as ``spans``,
    and the remaining bytes as ``kept``. All occurrences are removed, including those within one
    text; matches never cross text boundaries. A null text is treated as empty. Ids do not affect
    matching and may be null; duplicate rows count as repeats. Texts are never truncated, other
    columns are ignored, and empty input returns no rows. ``bucket_segments`` affects partitioning
    but not the result.
    """
    return _with_deduplicated_text(
        docs.select("doc_id", "text"), min_bytes, bucket_segments, False
    ).select(
        "doc.doc_id",
        F.octet_length(null_to_empty("doc.text")).cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("kept", null_to_empty("doc.text").cast("binary")).alias("kept"),
    )


def strip_repeats_from_text(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return the same rows and columns, with ``text`` deduplicated as in :func:`remove_repeats`.

    Partially removed characters are dropped, so texts stay valid UTF-8. Null texts stay null.
    """
    deduplicated = _with_deduplicated_text(docs, min_bytes, BUCKET_SEGMENTS, True)
    return replace_text(
        deduplicated, F.coalesce(F.col("kept").cast("string"), "doc.text")
    )


def _with_deduplicated_text(
    docs: DataFrame, min_bytes: int, bucket_segments: int, drop_partial_chars: bool
) -> DataFrame:
    def remove_spans(text: bytes, spans: list[dict]) -> bytes:
        bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
        pieces = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        if drop_partial_chars:
            pieces = [piece.decode(errors="ignore").encode() for piece in pieces]
        return b"".join(pieces)

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts, spans.to_pylist())
        return pa.array(
            (
                remove_spans(text.as_py(), row_spans) if row_spans else None
                for text, row_spans in rows
            ),
            "binary",
        )

    joined = join_findings(docs, repeated_spans(docs, min_bytes, bucket_segments))
    matched_text = F.when(F.col("spans").isNotNull(), F.col("doc.text").cast("binary"))
    return joined.withColumn("kept", remove_spans_udf(matched_text, "spans"))


@materialized
def repeated_spans(docs: DataFrame, min_bytes: int, bucket_segments: int) -> DataFrame:
    """Return the row key and repeated ``spans`` of every text that contains a repeat."""
    if min_bytes < 16:
        raise ValueError("repeats must be at least 16 bytes long")
    texts = to_keyed_bytes(docs)
    candidates = _find_runs_with_shared_anchors(texts, min_bytes)
    segments = _distinct_segments(texts, candidates, min_bytes)
    unique_runs = map_groups(
        _split_skewed_buckets(segments, min_bytes, bucket_segments),
        "bucket",
        partial(_find_unique_suffixes, min_bytes),
        f"{ROW_KEY_SCHEMA}, first int, count int",
        _SEGMENTS_PER_BATCH,
    )
    candidate_runs = candidates.select(*ROW_KEY, F.inline("runs"))
    return windows.covered_spans(
        candidate_runs, ROW_KEY, min_bytes, without=unique_runs
    )


@materialized
def _find_runs_with_shared_anchors(texts: DataFrame, length: int) -> DataFrame:
    runs = materialize(
        map_batches(texts, partial(_emit_anchored_runs, length), _RUN_SCHEMA)
    )
    # Materialize both join inputs so that AQE can split partitions skewed by a frequent anchor.
    shared_buckets = materialize(
        runs.groupBy("bucket").count().where("count > 1").select("bucket")
    )
    return (
        runs.join(shared_buckets.hint("merge"), "bucket", "left_semi")
        .groupBy(ROW_KEY)
        .agg(F.collect_set(F.struct("bucket", "first", "count", "lead")).alias("runs"))
    )


def _emit_anchored_runs(length: int, batch: pa.RecordBatch) -> Iterator[list]:
    data, offsets = flatten_bytes(batch["text"])
    anchor_bytes = length // 2
    for chunk_start in range(0, len(data) - length + 1, _SUFFIXES_PER_SCAN):
        chunk = data[chunk_start : chunk_start + _SUFFIXES_PER_SCAN + length - 1]
        hashes = windows.extend_window_hashes(
            sliding_uint64_view(chunk).astype(np.uint64), 8, anchor_bytes
        )
        anchors = windows.minimizer_positions(hashes, length - anchor_bytes + 1)
        rows, first, count = windows.find_anchor_runs(
            anchors, offsets - chunk_start, length
        )
        buckets = hashes[anchors[first]].view(np.int64)
        keys = batch.select(ROW_KEY).take(rows).columns
        yield [
            *keys,
            buckets,
            chunk_start + first - offsets[rows],
            count,
            anchors[first] - first,
        ]


@materialized
def _distinct_segments(
    texts: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Return the distinct candidate segments, each with its occurrence count as ``copies``."""
    joined = texts.join(candidates.hint("merge"), ROW_KEY)
    # Adjacent segments overlap and so compress well; materializing them frees the shuffled texts.
    segments = materialize(
        map_batches(
            joined, partial(_extract_segments, length), f"{_RUN_SCHEMA}, text binary"
        )
    )
    return _deduplicate_segments(segments.withColumn("copies", F.lit(1)))


def _extract_segments(length: int, batch: pa.RecordBatch) -> Iterator[list]:
    texts = batch["text"].to_pylist()
    fields = flatten_struct_lists(batch["runs"])
    for chunk_start in range(0, len(fields[0]), _SEGMENTS_PER_BATCH):
        rows, buckets, first, count, lead = (
            field[chunk_start : chunk_start + _SEGMENTS_PER_BATCH] for field in fields
        )
        byte_ranges = zip(
            rows.tolist(), first.tolist(), (first + count + length - 1).tolist()
        )
        segments = [texts[row][start:end] for row, start, end in byte_ranges]
        yield [
            *batch.select(ROW_KEY).take(rows).columns,
            buckets,
            first,
            count,
            lead,
            segments,
        ]


def _split_skewed_buckets(
    segments: DataFrame, length: int, bucket_segments: int
) -> DataFrame:
    """Split skewed buckets, first into cells of several suffixes and then into single suffixes."""
    unskewed_parts = []
    for stride in (isqrt(length // 2), 1):
        bucket_sizes = segments.groupBy("bucket").count()
        skewed_buckets = Lookup.of(
            bucket_sizes.where(F.col("count") > bucket_segments).select("bucket")
        )
        if skewed_buckets.is_empty:
            break
        unskewed_parts.append(skewed_buckets.join(segments, ["bucket"], "left_anti"))
        cells = _split_segments(
            skewed_buckets.join(segments, ["bucket"], "left_semi"), length, stride
        )
        segments = materialize(_deduplicate_segments(cells))
    return reduce(DataFrame.unionByName, unskewed_parts, segments)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments, summing ``copies``. The source position is used only if that is 1."""
    return segments.groupBy("bucket", "text", "count", "lead").agg(
        F.sum("copies").alias("copies"),
        *[F.min(name).alias(name) for name in (*ROW_KEY, "first")],
    )


def _split_segments(segments: DataFrame, length: int, stride: int) -> DataFrame:
    """Split segments into cells of ``stride`` suffixes, bucketed by the bytes those suffixes share.

    Cells are aligned to the anchor, so equal suffixes still end up in the same bucket.
    """

    def cell_index(distance: Column) -> Column:
        return F.floor(distance / stride).cast("int")

    lead = F.col("lead")
    count = F.col("count")
    cell = F.col("cell")
    new_lead = F.least(lead, cell * stride + stride - 1)
    start_offset = lead - new_lead
    new_count = F.least(count, lead - cell * stride + 1) - start_offset
    shared_bytes = F.substring("text", lead - cell * stride + 1, length - stride + 1)
    cells = F.explode(F.sequence(cell_index(lead - count + 1), cell_index(lead)))
    return segments.withColumn("cell", cells).select(
        *ROW_KEY,
        F.xxhash64("bucket", cell, shared_bytes).alias("bucket"),
        (F.col("first") + start_offset).alias("first"),
        new_count.alias("count"),
        new_lead.alias("lead"),
        F.substring("text", start_offset + 1, new_count + length - 1).alias("text"),
        "copies",
    )


def _find_unique_suffixes(length: int, batch: pa.RecordBatch) -> Iterator[list]:
    """Sort the suffixes of complete buckets, and yield the runs of those that occur only once."""
    data, offsets = flatten_bytes(batch["text"])
    first, count, buckets, copies = (
        batch[name].to_numpy() for name in ("first", "count", "bucket", "copies")
    )
    starts = concat_ranges(offsets[:-1], count)
    ranks = suffix_ranks(data, starts, np.repeat(buckets, count), length)
    unique_starts = starts[np.bincount(ranks, np.repeat(copies, count))[ranks] == 1]
    run_starts, run_ends = merge_weighted_ranges(unique_starts, unique_starts + 1)
    rows = np.searchsorted(offsets, run_starts, "right") - 1
    yield [
        *batch.select(ROW_KEY).take(rows).columns,
        first[rows] + run_starts - offsets[rows],
        run_ends - run_starts,
    ]
