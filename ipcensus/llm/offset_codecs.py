"""Encode text to token IDs with character offsets, using ``tokenizers`` or ``tiktoken``.

A ``tokenizers`` file can describe any model. A ``tiktoken`` rank file describes a byte-level model
and encodes about three times as fast.
"""

import base64
import copy
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from ipcensus.llm.tokenizing import tokenizer_path, disable_tokenizer_parallelism

# Maps a token index to its (start, end) character offsets.
Offsets = Callable[[int], Sequence[int]]

# Standard byte-level BPE pre-tokenization pattern. Very long whitespace runs are split into
# several pieces to avoid overflowing the regex engine's stack.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class ByteRanks(NamedTuple):
    """A byte-level vocabulary: the token-to-ID mapping and the pre-tokenization pattern."""

    ids: dict[bytes, int]
    pattern: str


def load_ranks(
    name: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
) -> ByteRanks:
    """Load a rank file, resolving its path with ``tokenizer_path``. It has no special tokens."""
    with open(tokenizer_path(name, directory), "rb") as rank_file:
        ids = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    return ByteRanks(ids, pattern)


class TokenizerCodec:
    """Wraps a copy of a tokenizer with extra special tokens. The library tracks the offsets."""

    def __init__(self, tokenizer: Tokenizer, special_tokens: Sequence[str]) -> None:
        self.tokenizer = copy.deepcopy(tokenizer)
        self.tokenizer.add_special_tokens(list(special_tokens))
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.special_tokens = {token.content for token in added_tokens if token.special}

    def encode(self, text: str) -> tuple[np.ndarray, Offsets]:
        """Return the token IDs and their character offsets."""
        disable_tokenizer_parallelism()
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, np.int32), encoding.token_to_chars

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs to text, skipping special tokens."""
        return self.tokenizer.decode(ids.tolist())


class RankCodec:
    """A ``tiktoken`` codec with special tokens appended. Offsets are derived from token bytes."""

    def __init__(self, ranks: ByteRanks, special_tokens: Sequence[str]) -> None:
        self.first_special = max(ranks.ids.values()) + 1
        special_ids = {
            token: i for i, token in enumerate(special_tokens, self.first_special)
        }
        self.special_tokens = set(special_ids)
        self.encoding = tiktoken.Encoding(
            "ranks",
            pat_str=ranks.pattern,
            mergeable_ranks=ranks.ids,
            special_tokens=special_ids,
        )
        # Per token: how many characters start in it, and whether it starts mid-character.
        self.begun, self.carried = np.zeros((2, self.encoding.n_vocab), np.int32)
        for token_id in (*ranks.ids.values(), *special_ids.values()):
            token_bytes = self.encoding.decode_single_token_bytes(token_id)
            self.begun[token_id] = len(token_bytes.translate(None, _CONTINUATION_BYTES))
            self.carried[token_id] = token_bytes[0] in _CONTINUATION_BYTES

    def encode(self, text: str) -> tuple[np.ndarray, Offsets]:
        """Return the token IDs and their offsets, which overlap when tokens share a character."""
        ids = self.encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        ends = np.cumsum(self.begun[ids])
        starts = ends - self.begun[ids] - self.carried[ids]
        return ids, lambda index: (starts[index], ends[index])

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs to text, skipping special tokens."""
        return self.encoding.decode(ids[ids < self.first_special].tolist())


Vocabulary = Tokenizer | ByteRanks
Codec = TokenizerCodec | RankCodec


def build_codec(vocabulary: Vocabulary, special_tokens: Sequence[str]) -> Codec:
    """Build a codec that encodes each of ``special_tokens`` as a single token."""
    codec_cls = RankCodec if isinstance(vocabulary, ByteRanks) else TokenizerCodec
    return codec_cls(vocabulary, special_tokens)
