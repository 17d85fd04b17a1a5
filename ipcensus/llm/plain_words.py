"""Fast path for tokenizing purely alphabetic words.

These words only need lowercasing and BPE merges, which ``tiktoken`` applies several times as fast.
It merges the adjacent pair whose concatenation has the lowest ID, whereas ``tokenizers`` merges the
pair that comes first in its merge list. The results match if IDs increase along that list and
unreachable tokens (those whose own text does not encode to them) are excluded. For any remaining
token, an adjacent pair that concatenates to it is that token's final merge.
"""

import copy
import json
from itertools import pairwise

import numpy as np
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# The Latin and Cyrillic blocks, where normalization does not depend on adjacent letters.
_CANDIDATE_CODE_POINTS = [*range(0x250), *range(0x400, 0x500)]


def pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize ``text`` without applying merges."""
    text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


class PlainWords:
    """Encodes words of ``letters`` for a lowercasing byte-level BPE with an end-of-word suffix."""

    def __init__(self, letters: str, ranks: dict[bytes, int]) -> None:
        self.letters = letters
        self.encoding = tiktoken.Encoding(
            "words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}
        )
        self.ends_word = np.zeros(self.encoding.n_vocab, bool)
        self.ends_word[
            [rank for token, rank in ranks.items() if token.endswith(b" ")]
        ] = True

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "PlainWords | None":
        """Build an encoder from ``tokenizer``, or return None if the tokenizer is unsupported."""
        model = json.loads(tokenizer.to_str())["model"]
        if not tokenizer.pre_tokenizer or not _has_ordered_byte_merges(model):
            return None
        to_byte_level = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        letters = "".join(
            letter
            for letter in filter(str.isalpha, map(chr, _CANDIDATE_CODE_POINTS))
            for word in [f"{letter}a{letter}"]
            if pre_tokenize(tokenizer, word) == [to_byte_level(word.lower())[0][0]]
        )
        return (
            cls(letters, _build_byte_ranks(tokenizer, model["vocab"]))
            if letters
            else None
        )

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the number of tokens per word."""
        ids = self.encoding.encode_to_numpy(" ".join([*words, ""]).lower())
        return ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)


def _has_ordered_byte_merges(model: dict) -> bool:
    """Check that all bytes are tokens, with and without the suffix, followed by merges in order."""
    suffix = model.get("end_of_word_suffix")
    vocab = model["vocab"]
    if not suffix or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        return False
    byte_ids = [
        vocab.get(symbol + end)
        for symbol in ByteLevel.alphabet()
        for end in ("", suffix)
    ]
    merge_ids = [vocab[left + right] for left, right in model["merges"]]
    return None not in byte_ids and all(
        a < b for a, b in pairwise([max(byte_ids), *merge_ids])
    )


def _build_byte_ranks(tokenizer: Tokenizer, vocab: dict[str, int]) -> dict[bytes, int]:
    """Map the bytes of each token reachable within a word to its ID. A space marks end of word."""
    # ByteLevel maps printable bytes to themselves and the rest, in order, to code points 256+.
    alphabet = set(map(ord, ByteLevel.alphabet()))
    byte_decoder = dict(enumerate(sorted(set(range(256)) - alphabet), 256))
    suffix = tokenizer.model.end_of_word_suffix
    no_suffix_model = copy.deepcopy(tokenizer.model)
    no_suffix_model.end_of_word_suffix = ""
    ranks = {}
    for token, token_id in vocab.items():
        stem = token.removesuffix(suffix)
        model, end = (
            (no_suffix_model, b"") if stem == token else (tokenizer.model, b" ")
        )
        if [subword.id for subword in model.tokenize(stem)] == [token_id]:
            token_bytes = stem.translate(byte_decoder).encode("latin-1")
            if b" " not in token_bytes or len(token_bytes) == 1:
                ranks[token_bytes + end] = token_id
    return ranks
