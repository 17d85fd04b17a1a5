"""Approximate passage matching using a q-gram filter followed by banded alignment.

A window of m characters that matches with at most k edits preserves at least m + 1 - q(k + 1) of
its q-grams (Jokinen and Ukkonen, MFCS 1991), and these lie on k + 1 adjacent diagonals. Shared
q-grams are therefore counted in overlapping diagonal bands (Rasmussen, Stoye and Myers, 2006).
Within each band, the window at every passage offset is checked against this threshold, and only
windows that meet it are aligned. The filter has no false negatives.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ipcensus.llm.arrays import (
    GOLDEN_RATIO_64,
    chunk_boundaries,
    to_code_points,
    sizes_to_offsets,
    concat_ranges,
)

_CHARACTERS_PER_SCAN = 1 << 20
_HITS_PER_COUNT = 1 << 20
_BANDS_PER_ALIGNMENT = 1 << 12
_SPANS_PER_TABLE = 1 << 10
# Padding sentinel outside the Unicode range, so it never matches a character.
_NO_TEXT = sys.maxunicode + 1


class Occurrences(NamedTuple):
    """Matches as parallel arrays of text index, passage index and edit distance."""

    texts: np.ndarray
    passages: np.ndarray
    edits: np.ndarray


class _Bands(NamedTuple):
    """Diagonal bands of (text, passage) pairs, each with its lowest diagonal and lowest hit key."""

    texts: np.ndarray
    passages: np.ndarray
    diagonals: np.ndarray
    keys: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "_Bands":
        return _Bands(*(column[indices] for column in self))


class PassageIndex:
    """A q-gram index of passages and their edit budgets. Passages need at least ``q`` characters.

    A passage matches if any of its windows does, at any offset and of any length in
    ``window_sizes``. If no sizes are given, or the passage is shorter than the window, the whole
    passage is used. The edit budget is ``edit_percent`` of the window length, capped so that at
    least one q-gram is always preserved.
    """

    def __init__(
        self,
        passages: Sequence[str],
        q: int,
        edit_percent: int,
        window_sizes: Sequence[int] = (),
    ) -> None:
        self.q = q
        self.lengths = np.array([len(passage) for passage in passages])
        self.longest = int(self.lengths.max())
        window_sizes = sorted(set(window_sizes)) or [self.longest]
        self.windows_per_run = max(1, window_sizes[0] // 2)
        # These arrays have one row per passage and one column per window size.
        self.windows = np.minimum(self.lengths[:, None], window_sizes)
        self.budgets = np.minimum(
            self.windows * edit_percent // 100, self.windows // q - 1
        )
        self.bounds = self.windows + 1 - q * (self.budgets + 1)
        self.least_bounds, self.slack = self.bounds.min(axis=1), int(self.budgets.max())

        chars, offsets = to_code_points(passages)
        self.characters, self.offsets = chars, offsets

        # Hash collisions only add false positives, which the alignment step filters out.
        self.slot_bits = min(23, len(chars).bit_length() + 5)
        n_grams = self.lengths - q + 1
        slots = self._slots(chars)[concat_ranges(offsets[:-1], n_grams)]
        order = np.argsort(slots)
        self.gram_passages = np.repeat(
            np.arange(len(passages), dtype=np.int32), n_grams
        )[order]
        self.gram_places = concat_ranges(np.zeros_like(n_grams), n_grams).astype(
            np.int32
        )[order]
        sizes = np.bincount(slots, minlength=1 << self.slot_bits)
        self.is_used = sizes > 0
        self.slot_offsets = sizes_to_offsets(sizes).astype(np.int32)

    def search(self, chars: np.ndarray, offsets: np.ndarray) -> Iterator[Occurrences]:
        """Yield matches in texts given as concatenated code points. May yield duplicates."""
        for low in range(0, len(chars), _CHARACTERS_PER_SCAN):
            chunk = chars[low : low + _CHARACTERS_PER_SCAN + self.longest + self.slack]
            yield from self._verified(chunk, (offsets - low).clip(0, len(chunk)))

    def _verified(
        self, chars: np.ndarray, offsets: np.ndarray
    ) -> Iterator[Occurrences]:
        for hits, bands in self._promising_bands(chars, offsets):
            for low in range(0, len(bands.texts), _BANDS_PER_ALIGNMENT):
                batch = bands.take(slice(low, low + _BANDS_PER_ALIGNMENT))
                yield self._best_windows(chars, offsets, hits, batch)

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        hashes, gram_len = chars.astype(np.uint64), 1
        while gram_len < self.q:
            shift = min(gram_len, self.q - gram_len)
            hashes = (
                hashes[:-shift]
                * (GOLDEN_RATIO_64 >> np.uint64(gram_len) | np.uint64(1))
                + hashes[shift:]
            )
            gram_len += shift
        return (hashes * GOLDEN_RATIO_64 >> np.uint64(64 - self.slot_bits)).view(
            np.int64
        )

    def _promising_bands(
        self, chars: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the sorted hit keys and the candidate bands with enough hits to match a window.

        Diagonals are grouped into bins of width ``slack + 1``, and a band is two adjacent bins.
        Keys sort by passage, bin and position within the passage.
        """
        slots = self._slots(chars)
        positions = np.flatnonzero(self.is_used[slots])
        slot_starts = self.slot_offsets[slots[positions]]
        counts = self.slot_offsets[slots[positions] + 1] - slot_starts
        # Add a margin between texts so that no band contains diagonals from two texts.
        width = self.slack + 1
        margin = self.longest + 2 * (self.slack + 1)
        shifts = margin * np.arange(1, len(offsets) + 1)
        shifted = positions + np.repeat(
            shifts[:-1], np.diff(np.searchsorted(positions, offsets))
        )
        n_bins = (len(chars) + shifts[-1]) // width

        for low, high in pairwise(chunk_boundaries(counts, _HITS_PER_COUNT)):
            # Chunks overlap by the maximum match length.
            chunk = slice(low, high + self.longest + self.slack)
            grams = concat_ranges(slot_starts[chunk], counts[chunk])
            diagonals = (
                np.repeat(shifted[chunk], counts[chunk]) - self.gram_places[grams]
            )
            bins = self.gram_passages[grams] * n_bins + diagonals // width
            hits = np.sort(bins * self.longest + self.gram_places[grams])
            bins = hits // self.longest
            boundaries = np.flatnonzero(np.diff(bins, prepend=-1, append=-1))
            bins = bins[boundaries[:-1]]
            hit_counts = np.diff(boundaries)
            hit_counts[:-1] += hit_counts[1:] * (np.diff(bins) == 1)
            candidates = bins[hit_counts >= self.least_bounds[bins // n_bins]]
            passages, bins = np.divmod(candidates, n_bins)
            texts = (
                np.searchsorted(offsets + shifts, bins * width + margin, "right") - 1
            )
            yield hits, _Bands(
                texts, passages, bins * width - shifts[texts], candidates * self.longest
            )

    def _best_windows(
        self, chars: np.ndarray, offsets: np.ndarray, hits: np.ndarray, bands: _Bands
    ) -> Occurrences:
        """Return the minimum edit distance of any window within budget, per (text, passage) pair.

        Consecutive windows form a run. The edit distance of their common overlap is a lower bound
        for all of them, so a run is pruned once that bound exceeds the budget or cannot improve on
        the best match so far.
        """
        runs, window_cols, run_starts, sizes = self._promising_runs(hits, bands)
        windows, budgets, thresholds = (
            values[runs.passages, window_cols]
            for values in (self.windows, self.budgets, self.bounds)
        )
        lower_bounds = self._edits(
            chars, offsets, runs, run_starts + sizes - 1, windows - sizes + 1
        )
        pairs = runs.texts * len(self.lengths) + runs.passages
        pairs, pair_idx = np.unique(pairs, return_inverse=True)
        min_edits = np.full(len(pairs), self.slack + 1, np.int32)
        for low, high in pairwise([0, 1, self.windows_per_run]):
            active = np.flatnonzero(
                (lower_bounds <= budgets) & (lower_bounds < min_edits[pair_idx])
            )
            counts = np.minimum(sizes[active], high) - low
            run_idx = np.repeat(active, counts)
            starts = concat_ranges(run_starts[active] + low, counts)
            mask = (
                self._shared_grams(hits, runs.keys[run_idx], starts, windows[run_idx])
                >= thresholds[run_idx]
            )
            run_idx, starts = run_idx[mask], starts[mask]
            edits = self._edits(
                chars, offsets, runs.take(run_idx), starts, windows[run_idx]
            )
            within_budget = edits <= budgets[run_idx]
            np.minimum.at(
                min_edits, pair_idx[run_idx[within_budget]], edits[within_budget]
            )
        matched = min_edits <= self.slack
        return Occurrences(
            *np.divmod(pairs[matched], len(self.lengths)), min_edits[matched]
        )

    def _promising_runs(self, hits: np.ndarray, bands: _Bands) -> tuple:
        """Return the band, window column, start and window count of runs that pass the filter."""
        n_windows = (
            self.lengths[bands.passages, None] - self.windows[bands.passages] + 1
        ).ravel()
        n_runs = -(-n_windows // self.windows_per_run)
        band_idx, window_cols = np.divmod(
            np.repeat(np.arange(len(n_runs)), n_runs), self.windows.shape[1]
        )
        starts = concat_ranges(np.zeros_like(n_runs), n_runs) * self.windows_per_run
        sizes = np.minimum(np.repeat(n_windows, n_runs) - starts, self.windows_per_run)
        cells = bands.passages[band_idx], window_cols
        n_shared = self._shared_grams(
            hits, bands.keys[band_idx], starts, self.windows[cells] + sizes - 1
        )
        mask = n_shared >= self.bounds[cells]
        return bands.take(band_idx[mask]), window_cols[mask], starts[mask], sizes[mask]

    def _shared_grams(
        self,
        hits: np.ndarray,
        keys: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Count the hits in each band's two bins that fall within the given passage span."""
        lows = keys + starts + np.array([[0], [self.longest]])
        highs = lows + lengths - self.q + 1
        return (np.searchsorted(hits, highs) - np.searchsorted(hits, lows)).sum(axis=0)

    def _edits(
        self,
        chars: np.ndarray,
        offsets: np.ndarray,
        bands: _Bands,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Compute the minimum edit distance between each passage span and the text near its band."""
        # Between matching q-grams, an alignment can leave the band by up to its edit budget.
        width = 4 * self.slack + 2
        edits = np.empty(len(starts), np.int32)
        order = np.argsort(lengths)
        for low in range(0, len(order), _SPANS_PER_TABLE):
            batch = order[low : low + _SPANS_PER_TABLE]
            texts, passages, diagonals, _ = bands.take(batch)
            passage_pos = (
                starts[batch] + np.arange(lengths[batch].max() + width)[:, None]
            )
            text_pos = diagonals - self.slack + passage_pos
            in_bounds = (offsets[texts] <= text_pos) & (text_pos < offsets[texts + 1])
            regions = np.where(in_bounds, chars.take(text_pos, mode="clip"), _NO_TEXT)
            spans = self.characters.take(
                self.offsets[passages] + passage_pos[:-width], mode="clip"
            )
            edits[batch] = _banded_edit_distances(spans, lengths[batch], regions, width)
        return edits


def _banded_edit_distances(
    spans: np.ndarray, lengths: np.ndarray, regions: np.ndarray, width: int
) -> np.ndarray:
    """Compute each ``spans`` column's minimum banded edit distance to a substring of its region."""
    edits = np.empty(len(lengths), np.int32)
    costs = np.zeros((width, len(lengths)), np.min_scalar_type(len(regions)))
    for row, span_chars in enumerate(spans):
        next_costs = costs + (regions[row : row + width] != span_chars)
        np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
        # Power-of-two gaps cover all insertions, since any gap length is a sum of powers of two.
        for gap in (1 << bit for bit in range((width - 1).bit_length())):
            np.minimum(next_costs[gap:], next_costs[:-gap] + gap, out=next_costs[gap:])
        costs = next_costs
        is_last_row = lengths == row + 1
        edits[is_last_row] = costs[:, is_last_row].min(axis=0)
    return edits
