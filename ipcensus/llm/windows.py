"""Sliding windows over sequences of bytes or words: hashes, anchors and spans to remove.

Shuffling every window of a corpus would move many times its size. Each window therefore selects an
*anchor*: the shorter window inside it with the lowest hash (winnowing: Schleimer, Wilkerson and
Aiken, SIGMOD 2003). Equal windows select equal anchors at equal offsets, so no duplicate is missed.
Adjacent windows usually share an anchor, so a whole *run* of windows is shuffled as one row.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipcensus.llm.arrays import merge_weighted_ranges, hash_pairs
from ipcensus.llm.batches import flatten_struct_lists, map_batches, build_struct_lists

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_LOW_32_BITS_MASK = (1 << 32) - 1


class Runs(NamedTuple):
    """Runs of ``count`` consecutive windows within a row. ``first`` is an index across all rows."""

    rows: np.ndarray
    first: np.ndarray
    count: np.ndarray


def extend_window_hashes(
    hashes: np.ndarray, length: int, target_length: int
) -> np.ndarray:
    """Extend window hashes from ``length`` to ``target_length`` by repeatedly hashing pairs."""
    while length < target_length:
        shift = min(length, target_length - length)
        hashes = hash_pairs(hashes[:-shift], hashes[shift:])
        length += shift
    return hashes


def minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each window of ``width`` consecutive hashes.

    Only the high 32 bits are compared, and ties resolve to the leftmost position.
    """
    low_mask = np.uint64(_LOW_32_BITS_MASK)
    minima = (hashes & ~low_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        current_width += shift
    return (minima & low_mask).view(np.int64)


def find_anchor_runs(anchors: np.ndarray, offsets: np.ndarray, length: int) -> Runs:
    """Return runs of windows that share an anchor, excluding windows that cross a row boundary."""
    boundaries = np.concatenate([offsets, offsets - length + 1]).clip(0, len(anchors))
    split_points = np.sort(
        np.concatenate([np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, boundaries])
    )
    count = np.diff(split_points)
    first = split_points[:-1][count > 0]
    count = count[count > 0]
    rows = np.searchsorted(offsets, first, "right") - 1
    is_within_row = first + length <= offsets[rows + 1]
    return Runs(rows[is_within_row], first[is_within_row], count[is_within_row])


def covered_spans(
    runs: DataFrame, keys: list[str], length: int, without: DataFrame | None = None
) -> DataFrame:
    """Return, per key, the maximal ``spans`` covered by its windows of the given length.

    ``runs`` has ``first`` and ``count`` columns; duplicate runs count once. ``without`` holds runs
    of windows to exclude, which must be a subset of the windows in ``runs``.
    """

    def merge_runs(batch: pa.RecordBatch) -> Iterator[list]:
        rows, first, count, weight = flatten_struct_lists(batch["runs"])
        first = (rows << 32) + first
        starts, ends = merge_weighted_ranges(first, first + count, weight)
        starts, ends = merge_weighted_ranges(starts, ends + length - 1)
        spans = build_struct_lists(
            starts >> 32,
            len(batch),
            start=starts & _LOW_32_BITS_MASK,
            end=ends & _LOW_32_BITS_MASK,
        )
        yield [*batch.select(keys).columns, spans]

    weighted = runs.select(*keys, "first", "count", F.lit(1).alias("weight"))
    if without is not None:
        weighted = weighted.union(without.select(*keys, "first", "count", F.lit(-1)))
    runs_by_key = weighted.groupBy(keys).agg(
        F.collect_set(F.struct("first", "count", "weight")).alias("runs")
    )
    schema = f"{runs_by_key.select(keys).schema.toDDL()}, spans {SPANS_TYPE}"
    return map_batches(runs_by_key, merge_runs, schema).where(F.size("spans") > 0)
