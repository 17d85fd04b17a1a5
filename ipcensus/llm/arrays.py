"""Vectorized NumPy helpers for ranges, hashes and code points, for use in executor tasks."""

import re
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np

# Odd 64-bit multipliers: the golden ratio and the first constant of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, then the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each pair of start and count."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def chunk_boundaries(sizes: np.ndarray, target_size: int) -> np.ndarray:
    """Return the indices that split items into chunks, including both endpoints.

    Excluding its last item, each chunk totals less than ``target_size``.
    """
    chunk_ids = sizes_to_offsets(sizes)[:-1] // target_size
    return np.append(np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(sizes))


def merge_weighted_ranges(
    starts: np.ndarray, ends: np.ndarray, weights: np.ndarray | int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal ranges where the summed weight is positive."""
    weights = np.broadcast_to(weights, starts.shape)
    endpoints, inverse = np.unique(np.concatenate([starts, ends]), return_inverse=True)
    coverage = np.cumsum(np.bincount(inverse, np.concatenate([weights, -weights])))
    boundaries = endpoints[np.diff(coverage > 0, prepend=False)]
    return boundaries[::2], boundaries[1::2]


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of uint64 values."""
    hashes = left * GOLDEN_RATIO_64
    hashes ^= hashes >> np.uint64(32)
    hashes += right
    hashes *= _MIX_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    return hashes


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View each 8-byte sliding window as a big-endian uint64, preserving lexicographic order."""
    return np.ndarray((max(0, len(data) - 7),), ">u8", data, strides=(1,))


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets that delimit them."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return code_points, sizes_to_offsets([len(text) for text in texts])


def iter_text_chunks(
    text: str, size: int, boundary: re.Pattern
) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, chunk)``, splitting at the first boundary after every ``size`` characters.

    An empty text yields one empty chunk.
    """
    start = 0
    while match := boundary.search(text, start + size):
        yield start, text[start : match.start()]
        start = match.start()
    yield start, text[start:]


def build_case_folding_table(
    predicate: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Map each code point to its lowercase form, or to 0 if it fails the NumPy string predicate."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    table = np.where(predicate(characters), characters.view(np.uint32), 0)
    for code_point in np.flatnonzero((table > 0) & np.strings.istitle(characters)):
        table[code_point] = ord(chr(code_point).lower()[0])
    return table
