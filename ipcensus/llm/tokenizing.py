"""Encode text to token ids with a ``tokenizers`` file, encoding each distinct word only once."""

import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ipcensus.llm.arrays import sizes_to_offsets
from ipcensus.llm.plain_words import PlainWords, pre_tokenize

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MAX_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 128
# A rare single-token word that delimits the words batched into one tokenizer call.
_SEPARATOR = "`"
# Common trailing punctuation.
_PUNCTUATION = ".,:;!?#$%&*"

# The concatenated token ids of several texts, and the token count of each text.
_EncodedChunk = tuple[np.ndarray, np.ndarray]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Resolve a relative name against ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    if os.path.isabs(name):
        return name
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def load_tokenizer(name: str, directory: str | None = None) -> Tokenizer:
    """Load a tokenizer on the driver; tasks receive it by broadcast."""
    tokenizer = Tokenizer.from_file(tokenizer_path(name, directory))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def disable_tokenizer_parallelism() -> None:
    """Limit a task to one core; the tokenizers library uses all cores by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


def _splits_words_independently(
    tokenizer: Tokenizer, words: Sequence[str], delimiters: Sequence[str]
) -> bool:
    """Check that words pre-tokenize the same whether alone or joined by any of the delimiters."""
    added_tokens = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or re.search(
        rf"[\s{_PUNCTUATION}]", added_tokens
    ):
        return False
    expected = [piece for word in words for piece in pre_tokenize(tokenizer, word)]
    return all(
        pre_tokenize(tokenizer, sep + sep.join(words) + sep) == expected
        for sep in delimiters
    )


class TextEncoder:
    """Encodes whole texts without adding special tokens.

    If the tokenizer splits on whitespace and discards it, words can be encoded independently. Their
    ids are then cached, up to a size limit, and a broadcast encoder reuses the cache across tasks.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        probe_words = ["Word", "word", "'s", "12", "3", "?!", ".", "\u0301é", "字"]
        self.by_word = _splits_words_independently(
            tokenizer, probe_words, [*" \t\n\v\f\r", " \n "]
        )
        self.cuts_off_marks = all(
            _splits_words_independently(tokenizer, ["word", punct], [""])
            for punct in _PUNCTUATION
        )
        self.plain = PlainWords.of(tokenizer)
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self.by_word:
            encoded = _encode_by_word(texts.cast(pa.string()), self._word_ids)
        else:
            encoded = _build_id_lists(self._one_by_one(texts.to_pylist()))
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Encode words, splitting off trailing punctuation where safe to reuse cached words."""
        if not (self.plain and self.cuts_off_marks):
            return self._look_up(words)
        pattern = f"([{self.plain.letters}])([{_PUNCTUATION}]+)$"
        return _encode_by_word(
            pc.replace_substring_regex(words, pattern, r"\1 \2"), self._look_up
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # This argument order builds the hash table over the shorter array.
        matches = pc.index_in(self.known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        missing = np.flatnonzero(cache_indices < 0)
        new_words = words.take(missing)
        cache_indices[missing] = len(self.known_words) + np.arange(len(new_words))
        all_ids = pa.concat_arrays([self.known_ids, self._new_ids(new_words)])
        if (
            self.known_words.nbytes + new_words.nbytes + all_ids.nbytes
            <= _MAX_CACHE_BYTES
        ):
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, new_words]),
                all_ids,
            )
        return all_ids.take(cache_indices)

    def _new_ids(self, words: pa.Array) -> pa.ListArray:
        if not self.plain:
            return _build_id_lists(self._many_at_once(words))
        is_plain = pc.match_substring_regex(words, f"^[{self.plain.letters}]+$")
        non_plain_chunks = self._many_at_once(words.filter(pc.invert(is_plain)))
        encoded = _build_id_lists(
            [*non_plain_chunks, self.plain.encode(words.filter(is_plain).to_pylist())]
        )
        return encoded.take(np.argsort(pc.sort_indices(is_plain), stable=True))

    def _one_by_one(self, texts: list[str]) -> Iterator[_EncodedChunk]:
        disable_tokenizer_parallelism()
        for text in texts:
            [encoding] = self.tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            yield np.array(encoding.ids, np.uint32), np.array([len(encoding)])

    def _many_at_once(self, words: pa.Array) -> Iterator[_EncodedChunk]:
        """Encode words in batches to amortize the per-call overhead.

        Falls back to one call per word if a word in the batch contains the separator.
        """
        [(separator_ids, _)] = self._one_by_one([_SEPARATOR])
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(start, _WORDS_PER_CALL).to_pylist()
            [(ids, _)] = self._one_by_one([f" {_SEPARATOR} ".join([*batch, ""])])
            ends = (
                np.flatnonzero(ids == separator_ids) if len(separator_ids) == 1 else []
            )
            if len(ends) == len(batch):
                yield np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
            else:
                yield from self._one_by_one(batch)


def _encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct word once and assemble the token ids of each text from the results."""
    words = pc.ascii_split_whitespace(texts)
    distinct = words.values.dictionary_encode()
    encoded = encode_words(distinct.dictionary).take(distinct.indices)
    return pa.ListArray.from_arrays(encoded.offsets.take(words.offsets), encoded.values)


def _build_id_lists(chunks: Iterable[_EncodedChunk]) -> pa.ListArray:
    empty_chunk = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    ids, lengths = map(np.concatenate, zip(empty_chunk, *chunks))
    return pa.ListArray.from_arrays(sizes_to_offsets(lengths), ids)
