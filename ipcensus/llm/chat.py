"""Render conversations for fine-tuning, with a loss mask that is aligned by token offsets.

Each conversation is rendered in full and tokenized once, exactly as the model will see it. The
character spans of the assistant turns and the token offsets are both sorted, so binary search finds
the tokens that each span covers.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipcensus.functions.numbers import ceil_div, floor_div, to_decimal
from ipcensus.llm.arrays import sizes_to_offsets, iter_text_chunks
from ipcensus.llm.batches import broadcast, map_batches, small_batches
from ipcensus.llm.offset_codecs import Codec, Offsets, Vocabulary, build_codec
from ipcensus.llm.rows import null_to_empty
from ipcensus.operators.joins import join_lookup

PART_BYTES = 1 << 20

_PART = ["conv_id", "part", "is_whole"]
_FORMATTED = (
    "conv_id bigint, part bigint, is_whole boolean, formatted string, input_ids array<int>, "
    "loss_mask array<boolean>"
)
# Estimated per-turn overhead for markers and metadata.
_TURN_BYTES = 64
# A tokenizer may need over 100 bytes of memory per character. If a single turn pushes a part over
# this limit, the part is tokenized in chunks, split before a space between two words.
_CHARACTERS_PER_ENCODING = 2 << 20
_BETWEEN_WORDS = re.compile(r"(?<=\w) (?=\w)")

_Span = tuple[int, int]


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders a turn as ``start``, role, ``separator``, text and ``end``.

    Control strings in roles and texts are escaped by inserting a backslash after their first
    character, even if there are backslashes there already. Escaping is reversible and leaves all
    other text unchanged.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    # Control strings of other common templates, also escaped to prevent injection.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"
    # Whether the loss includes the end marker of a trained turn, so that the model learns to stop.
    trains_end: bool = False

    def __post_init__(self) -> None:
        forbidden = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(control) < 2 or forbidden & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string holds a backslash or the start of another"
            )

    @property
    def markers(self) -> list[str]:
        """The turn delimiters, each encoded as a single token."""
        return [self.start, self.separator, self.end]

    @property
    def controls(self) -> list[str]:
        """All control strings that must be escaped."""
        return [*self.markers, *self.reserved]

    def escape(self, text: Column) -> Column:
        """Escape every control string in ``text``."""
        return F.regexp_replace(text, self._opening(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, rf"({self._opening()})\\", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse a rendered conversation into an array of ``role`` and ``text`` structs."""

        def parse_turn(turn: Column) -> Column:
            role, text = (
                F.split_part(turn, F.lit(self.separator), F.lit(n)) for n in (1, 2)
            )
            role = F.substr(role, F.lit(len(self.start) + 1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def equip(self, tokenizer: Vocabulary) -> Codec:
        """Build a codec for the tokenizer with the markers registered as special tokens."""
        codec = build_codec(tokenizer, self.markers)
        if unescaped := codec.special_tokens - set(self.controls):
            raise ValueError(f"the template must reserve {sorted(unescaped)}")
        return codec

    def _opening(self) -> str:
        """Return a regex matching the first character of a control string, escaped or not."""
        splits = [
            (re.escape(control[0]), re.escape(control[1:])) for control in self.controls
        ]
        suffix_pattern = "|".join(rf"(?<={first})\\*+{rest}" for first, rest in splits)
        return f"[{''.join(first for first, _ in splits)}](?={suffix_pattern})"


def format_conversations(
    turns: DataFrame,
    tokenizer: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render and tokenize each conversation.

    Returns ``conv_id``, ``part``, ``is_whole``, ``formatted``, ``input_ids`` and ``loss_mask``.
    A conversation larger than ``part_bytes`` is split at turn boundaries into parts that separate
    tasks encode. No token spans a marker, so concatenating them in ``part`` order reproduces the
    full conversation exactly. All other conversations have a single row with ``is_whole`` true.

    Turns are ordered by ``turn``, nulls first, then by role and text; duplicate rows count as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Texts are never truncated, other columns are ignored, and empty input returns
    no rows.
    """
    codec_bc = broadcast(turns.sparkSession, template.equip(tokenizer))

    def encode_batch(batch: pa.RecordBatch) -> Iterator[list]:
        results = [
            _encode_turns(c, template, codec_bc.value)
            for c in batch["turns"].to_pylist()
        ]
        rendered, *token_cols = zip(*results)
        offsets = sizes_to_offsets([len(ids) for ids in token_cols[0]])
        list_arrays = [
            pa.ListArray.from_arrays(offsets, np.concatenate(col)) for col in token_cols
        ]
        yield [*batch.select(_PART).columns, rendered, *list_arrays]

    def escape_turn(turn: Column) -> Column:
        return F.array(template.escape(turn["role"]), template.escape(turn["text"]))

    cleaned = turns.select(
        *[F.col(name).cast("long") for name in ("conv_id", "turn")],
        *[null_to_empty(name).alias(name) for name in ("role", "text")],
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    conversations = (
        _with_part(cleaned, part_bytes)
        .groupBy(_PART)
        .agg(F.transform(sorted_turns, escape_turn).alias("turns"))
    )
    return map_batches(
        conversations, encode_batch, _FORMATTED, partial(small_batches, size=1024)
    )


def loss_mask(n_tokens: int, offsets: Offsets, spans: Iterable[_Span]) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap any span.

    ``offsets`` maps a token index to its character range. The ranges must be in ascending order.
    """
    tokens = range(n_tokens)
    mask = np.zeros(n_tokens, bool)
    last = 0
    for start, end in sorted(span for span in spans if span[0] < span[1]):
        first = bisect_right(tokens, start, last, key=lambda token: offsets(token)[1])
        last = bisect_left(tokens, end, first, key=lambda token: offsets(token)[0])
        mask[first:last] = True
    return mask


def with_trained_texts(
    formatted: DataFrame, tokenizer: Vocabulary, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``trained_texts``: each contiguous run of tokens in the loss, decoded and unescaped."""
    codec_bc = broadcast(formatted.sparkSession, template.equip(tokenizer))

    @F.arrow_udf("array<string>")
    def decode_trained(input_ids: pa.Array, masks: pa.Array) -> pa.Array:
        def decode_runs(ids: np.ndarray, mask: np.ndarray) -> list[str]:
            boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
            return [
                codec_bc.value.decode(run) for run in np.split(ids, boundaries)[1::2]
            ]

        columns = (
            column.to_numpy(zero_copy_only=False) for column in (input_ids, masks)
        )
        return pa.array(map(decode_runs, *columns), pa.list_(pa.string()))

    unescaped_texts = F.transform("trained_texts", template.unescape)
    decoded = formatted.withColumn(
        "trained_texts", decode_trained("input_ids", "loss_mask")
    )
    return decoded.withColumn("trained_texts", unescaped_texts)


def _with_part(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Add ``part`` and ``is_whole``, splitting oversized conversations into equal turn ranges."""
    total_bytes = F.sum(F.octet_length("role") + F.octet_length("text") + _TURN_BYTES)
    # Wrap the join key in a struct to make the join null-safe.
    turns = turns.withColumn("key", F.struct("conv_id"))
    oversized = (
        turns.groupBy("key")
        .agg(
            ceil_div(total_bytes, part_bytes).alias("parts"),
            to_decimal(F.min("turn")).alias("lowest"),
            to_decimal(F.max("turn")).alias("highest"),
        )
        .where("parts > 1")
    )
    min_turn = F.col("lowest")
    part = floor_div(
        (F.col("turn") - min_turn) * F.col("parts"), F.col("highest") - min_turn + 1
    )
    joined = join_lookup(turns, oversized, ["key"], "left")
    return joined.withColumns(
        {"part": F.coalesce(part, F.lit(0)), "is_whole": F.isnull("parts")}
    )


def _encode_turns(
    turns: list[list[str]], template: ChatTemplate, codec: Codec
) -> tuple:
    rendered_turns, spans, length = [], [], 0
    for role, text in turns:
        header = template.start + role + template.separator
        if role == template.trained_role:
            trained_chars = len(text) + template.trains_end * len(template.end)
            spans.append((length + len(header), length + len(header) + trained_chars))
        rendered_turns.append(header + text + template.end)
        length += len(rendered_turns[-1])
    rendered = "".join(rendered_turns)
    ids, masks = [], []
    for chunk_start, chunk in iter_text_chunks(
        rendered, _CHARACTERS_PER_ENCODING, _BETWEEN_WORDS
    ):
        chunk_ids, offsets = codec.encode(chunk)
        chunk_spans = [(start - chunk_start, end - chunk_start) for start, end in spans]
        ids.append(chunk_ids)
        masks.append(loss_mask(len(chunk_ids), offsets, chunk_spans))
    return rendered, np.concatenate(ids), np.concatenate(masks)
