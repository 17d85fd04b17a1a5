"""Split texts into words and extract hashed affix, character n-gram and lexicon features."""

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from ipcensus.llm.arrays import (
    to_code_points,
    build_case_folding_table,
    sizes_to_offsets,
    hash_pairs,
    concat_ranges,
)

SLOT_BITS = 18
LONGEST_AFFIX = 4

# Odd 32-bit multiplier derived from the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B1)


class Words(NamedTuple):
    """Words as runs of letters. ``characters`` is lowercased, with non-letters set to 0."""

    characters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Text boundaries, as character offsets and word offsets respectively.
    character_offsets: np.ndarray
    offsets: np.ndarray


class WordFeatures:
    """Maps words to rows of a weight table.

    ``lexicon`` maps each word to the languages in which it is common. All words with the same
    languages share one feature.
    """

    def __init__(self, lexicon: Mapping[str, Sequence[str]]) -> None:
        self.lexicon = lexicon
        self.kinds = sorted(set(map(tuple, lexicon.values())))
        self.size = (1 << SLOT_BITS) + len(self.kinds) + 1

    def __getstate__(self) -> dict:
        """Omit the cached lookup tables, which are cheaper to rebuild than to serialize."""
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }

    def words(self, texts: Sequence[str]) -> Words:
        """Split texts into words."""
        code_points, offsets = to_code_points([f" {text} " for text in texts])
        characters = self._letters.take(code_points)
        is_letter = characters != 0
        boundaries = np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        return Words(
            characters, starts, ends, offsets, np.searchsorted(starts, offsets)
        )

    def scores(self, words: Words, weights: np.ndarray) -> np.ndarray:
        """Return, for each word, the sum of the weight rows of its features."""
        word_scores = sum(weights.take(rows, axis=0) for rows in self._word_rows(words))
        letter_scores = sum(
            weights.take(rows, axis=0) for rows in self._letter_rows(words)
        )
        return word_scores + np.add.reduceat(
            letter_scores, sizes_to_offsets(words.ends - words.starts)[:-1]
        )

    def gradient(self, words: Words, errors: np.ndarray) -> np.ndarray:
        """Return, for each feature, the sum of the error rows of the words it occurs in."""
        letter_errors = np.repeat(errors, words.ends - words.starts, axis=0)
        contributions = [(rows, errors) for rows in self._word_rows(words)]
        contributions += [(rows, letter_errors) for rows in self._letter_rows(words)]
        rows, row_errors = map(np.concatenate, zip(*contributions))
        return np.stack(
            [np.bincount(rows, column, self.size) for column in row_errors.T], axis=1
        )

    @cached_property
    def _letters(self) -> np.ndarray:
        return build_case_folding_table(np.strings.isalpha)

    @cached_property
    def _lexicon_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted lexicon word hashes and their rows, ending with an out-of-vocabulary sentinel."""
        words = self.words(list(self.lexicon))
        row_by_langs = {
            langs: (1 << SLOT_BITS) + index for index, langs in enumerate(self.kinds)
        }
        rows = np.array(
            [row_by_langs[tuple(langs)] for langs in self.lexicon.values()], np.int64
        )
        hashes, first_indices = np.unique(_hash_words(words), return_index=True)
        rows = np.repeat(rows, np.diff(words.offsets))[first_indices]
        return np.append(hashes, ~np.uint64(0)), np.append(rows, self.size - 1)

    def _word_rows(self, words: Words) -> Iterator[np.ndarray]:
        """Yield the rows of the prefix, suffix and lexicon features.

        An affix longer than its word includes the word boundary.
        """
        characters, starts, ends = words[:3]
        prefixes = np.uint32(1 << 24)
        suffixes = np.uint32(2 << 24)
        for step in range(LONGEST_AFFIX):
            prefixes = _extend_hashes(
                prefixes, characters[np.minimum(starts + step, ends)]
            )
            suffixes = _extend_hashes(
                suffixes, characters[np.maximum(ends - step, starts) - 1]
            )
            yield from map(_slots, (prefixes, suffixes))
        lexicon_hashes, rows = self._lexicon_table
        hashes = _hash_words(words)
        indices = np.searchsorted(lexicon_hashes, hashes)
        yield rows[np.where(lexicon_hashes[indices] == hashes, indices, -1)]

    def _letter_rows(self, words: Words) -> Iterator[np.ndarray]:
        """Yield the rows of the 1-, 2- and 3-gram around each letter, including word boundaries."""
        letter_positions = np.flatnonzero(words.characters)
        ngram_hashes = np.uint32(0)
        for shift in (0, 1, -1):
            ngram_hashes = _extend_hashes(
                ngram_hashes, words.characters[letter_positions + shift]
            )
            yield _slots(ngram_hashes)


def _extend_hashes(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    return (characters + (hashes ^ hashes >> np.uint32(15))) * _MULTIPLIER


def _slots(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint32(32 - SLOT_BITS)


def _hash_words(words: Words) -> np.ndarray:
    lengths = words.ends - words.starts
    positions = concat_ranges(np.zeros_like(lengths), lengths).view(np.uint64)
    letters = words.characters[words.characters != 0]
    return np.add.reduceat(
        hash_pairs(positions, letters), sizes_to_offsets(lengths)[:-1]
    )
