"""Remove long word sequences that also occur in an earlier document, using level-wise doubling.

A 50-word window can occur in two documents only if all its sub-windows do. Each window therefore
starts with a 13-word *witness* sub-window, its anchor (see :mod:`ipcensus.llm.windows`). Only
witnesses found in multiple documents are extended to 26 words, and only those that still match are
extended to the full window. After each level, texts are pruned to the *stretches* (contiguous word
ranges) that still contain a candidate, and the search stops early if none remain.

Windows are compared by a hash of their two halves, stored in the ``name`` column (Karp, Miller and
Rosenberg, STOC 1972). Two windows are considered equal if both their hashes and their anchors'
hashes match, 128 bits in total.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipcensus.llm import windows
from ipcensus.llm.arrays import (
    sliding_uint64_view,
    sizes_to_offsets,
    hash_pairs,
    concat_ranges,
)
from ipcensus.llm.batches import map_batches
from ipcensus.llm.rows import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    to_keyed_bytes,
    null_to_empty,
    join_findings,
)
from ipcensus.workspace import materialize, materialized, release

WINDOW_WORDS = 50
SEED_WORDS = 13

# A stretch is keyed by its row key and its word offset in the document (``base``).
_STRETCH_KEY = [*ROW_KEY, "base"]
_STRETCH = f"{ROW_KEY_SCHEMA}, base int"
# A run is ``count`` consecutive windows from word ``first`` of a stretch, with their anchor's hash.
_RUN = f"{_STRETCH}, first int, count int, seed bigint"
_NAME = ["seed", "name"]


def remove_repeated_windows(
    docs: DataFrame, window_words: int = WINDOW_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Remove each word covered by a window that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_words``, the removed word ranges as ``spans``,
    and the remaining words, joined by single spaces, as ``kept``. Windows are matched against the
    original input. Repeats within one id are kept, so duplicate rows do not affect each other. Rows
    with a null id cannot be ordered and are excluded from matching. A null text has no words. Texts
    are never truncated, other columns are ignored, and empty input returns no rows.
    ``seed_words``, the witness length at the first level, affects performance but not the result.
    """
    spans = _find_repeated_spans(docs, _level_lengths(seed_words, window_words))
    joined = join_findings(docs.select("doc_id", "text"), spans).select(
        F.col("doc.doc_id").cast("long").alias("doc_id"),
        null_to_empty("doc.text").cast("binary").alias("text"),
        F.coalesce("spans", F.array()).alias("spans"),
    )
    schema = f"doc_id bigint, n_words bigint, spans {windows.SPANS_TYPE}, kept binary"
    return map_batches(joined, _remove_spans, schema).withColumn(
        "kept", F.col("kept").cast("string")
    )


def _level_lengths(seed_words: int, window_words: int) -> list[int]:
    if min(seed_words, window_words) < 1:
        raise ValueError("a window has at least one word")
    lengths = [min(seed_words, window_words)]
    while lengths[-1] < window_words:
        lengths.append(min(2 * lengths[-1], window_words))
    return lengths


@materialized
def _find_repeated_spans(docs: DataFrame, lengths: list[int]) -> DataFrame:
    stretches = to_keyed_bytes(docs.where(F.col("doc_id").isNotNull())).withColumn(
        "base", F.lit(0)
    )
    for level in range(len(lengths) - 1):
        pruned_stretches = _surviving_stretches(stretches, lengths, level)
        if level:
            release(stretches)
        stretches = pruned_stretches
        if stretches.isEmpty():
            return stretches.select(
                *ROW_KEY, F.lit(None).cast(windows.SPANS_TYPE).alias("spans")
            )
    runs = _later_windows(stretches, lengths).withColumn(
        "first", F.col("base") + F.col("first")
    )
    return windows.covered_spans(runs, ROW_KEY, lengths[-1])


@materialized
def _surviving_stretches(
    stretches: DataFrame, lengths: list[int], level: int
) -> DataFrame:
    """Prune stretches to the windows whose witness occurs under multiple document ids."""
    witnesses = map_batches(
        stretches, partial(_emit_witness_runs, lengths, level), f"{_RUN}, name bigint"
    )
    runs = _with_earliest_doc_id(materialize(witnesses))
    spans = materialize(windows.covered_spans(runs, _STRETCH_KEY, lengths[-1]))
    joined = stretches.join(spans.hint("merge"), _STRETCH_KEY)
    return map_batches(joined, _extract_candidate_spans, f"{_STRETCH}, text binary")


def _later_windows(stretches: DataFrame, lengths: list[int]) -> DataFrame:
    """Return the runs of full windows that also occur under a smaller id (the final level)."""
    runs = _deduplicate_whole_runs(stretches, lengths)
    single_windows = runs.select(
        "*", F.posexplode("names").alias("place", "name")
    ).withColumns({"first": F.col("first") + F.col("place"), "count": F.lit(1)})
    columns = [*_STRETCH_KEY, "first", "count"]
    duplicate_windows = (
        _with_earliest_doc_id(single_windows).where("row_id > earliest").select(columns)
    )
    return duplicate_windows.union(runs.where(F.col("names").isNull()).select(columns))


@materialized
def _deduplicate_whole_runs(stretches: DataFrame, lengths: list[int]) -> DataFrame:
    """Return runs with their window hashes as ``names``, null if an earlier document has that run.

    A duplicate run contains no first occurrence, so its windows need not be compared individually.
    """
    runs = map_batches(
        stretches, partial(_emit_hashed_runs, lengths), f"{_RUN}, names array<bigint>"
    )
    joined = _with_earliest_doc_id(
        materialize(runs.withColumn("name", F.xxhash64("names"))), "left"
    )
    window_hashes = F.when(F.col("row_id") > F.col("earliest"), None).otherwise(
        F.col("names")
    )
    return joined.withColumn("names", window_hashes).drop("name", "earliest")


def _with_earliest_doc_id(runs: DataFrame, how: str = "inner") -> DataFrame:
    """Join runs to the ``earliest`` document id of each hash that occurs under multiple ids."""
    # Materialize this side so that AQE can split partitions skewed by a frequent hash.
    shared_hashes = materialize(
        runs.groupBy(_NAME)
        .agg(F.min("row_id").alias("earliest"), F.max("row_id").alias("latest"))
        .where("earliest < latest")
        .drop("latest")
    )
    return runs.join(shared_hashes.hint("merge"), _NAME, how)


def _emit_witness_runs(
    lengths: list[int], level: int, batch: pa.RecordBatch
) -> Iterator[list]:
    seed_hashes, anchors, offsets = _compute_anchored_seeds(batch["text"], lengths)
    hashes = seed_hashes
    positions = anchors
    window_starts = np.arange(len(anchors))
    for prev_len, next_len in pairwise(lengths[: level + 1]):
        hashes = windows.extend_window_hashes(hashes, prev_len, next_len)
        # Extend the witness to the right if it still fits in its window, otherwise to the left.
        fits_right = positions + next_len <= window_starts + lengths[-1]
        positions = np.where(
            fits_right,
            positions,
            np.maximum(window_starts, positions + prev_len - next_len),
        )
    rows, first, count = windows.find_anchor_runs(
        positions * len(seed_hashes) + anchors, offsets, lengths[-1]
    )
    anchor_hash = seed_hashes[anchors[first]].view(np.int64)
    witness_hash = hashes[positions[first]].view(np.int64)
    yield [
        *batch.select(_STRETCH_KEY).take(rows).columns,
        first - offsets[rows],
        count,
        anchor_hash,
        witness_hash,
    ]


def _emit_hashed_runs(lengths: list[int], batch: pa.RecordBatch) -> Iterator[list]:
    seed_hashes, anchors, offsets = _compute_anchored_seeds(batch["text"], lengths)
    window_hashes = windows.extend_window_hashes(
        seed_hashes, lengths[0], lengths[-1]
    ).view(np.int64)
    rows, first, count = windows.find_anchor_runs(anchors, offsets, lengths[-1])
    hashes_per_run = pa.ListArray.from_arrays(
        sizes_to_offsets(count), window_hashes[concat_ranges(first, count)]
    )
    anchor_hash = seed_hashes[anchors[first]].view(np.int64)
    yield [
        *batch.select(_STRETCH_KEY).take(rows).columns,
        first - offsets[rows],
        count,
        anchor_hash,
        hashes_per_run,
    ]


def _compute_anchored_seeds(
    texts: pa.Array, lengths: list[int]
) -> tuple[np.ndarray, ...]:
    """Return the first-level hashes, each window's anchor position, and each text's word offset."""
    word_hashes, offsets = _hash_words(texts.to_pylist())
    seed_hashes = windows.extend_window_hashes(word_hashes, 1, lengths[0])
    return (
        seed_hashes,
        windows.minimizer_positions(seed_hashes, lengths[-1] - lengths[0] + 1),
        offsets,
    )


def _hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word, and each text's word offset.

    Words of up to 16 bytes are hashed from their length and their first and last eight bytes.
    Longer words are rare, and are hashed individually with XXH3.
    """
    content = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(content, np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    sizes = (ends - starts).view(np.uint64)
    uint64_view = sliding_uint64_view(data)
    prefixes = uint64_view[starts] >> (64 - 8 * np.minimum(sizes, 8))
    suffixes = uint64_view[np.maximum(starts, ends - 8)] * (sizes > 8)
    long_word_spans = zip(starts[sizes > 16].tolist(), ends[sizes > 16].tolist())
    prefixes[sizes > 16] = [
        xxhash.xxh3_64_intdigest(content[start:end]) for start, end in long_word_spans
    ]
    offsets = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )
    return hash_pairs(hash_pairs(sizes, prefixes), suffixes), offsets


def _extract_candidate_spans(batch: pa.RecordBatch) -> Iterator[list]:
    stretches = []
    for row in batch.to_pylist():
        words = row["text"].split()
        key = [row[name] for name in ROW_KEY]
        for start, end in map(dict.values, row["spans"]):
            stretches.append((*key, row["base"] + start, b" ".join(words[start:end])))
    yield list(map(list, zip(*stretches)))


def _remove_spans(batch: pa.RecordBatch) -> Iterator[list]:
    word_counts, deduplicated_texts = [], []
    for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
        words = text.split()
        word_counts.append(len(words))
        bounds = [0, *(bound for span in spans for bound in span.values()), len(words)]
        pieces = (
            words[start:end]
            for start, end in zip(bounds[::2], bounds[1::2])
            if start < end
        )
        deduplicated_texts.append(b" ".join(map(b" ".join, pieces)))
    yield [batch["doc_id"], word_counts, batch["spans"], deduplicated_texts]
