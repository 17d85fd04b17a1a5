"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Each task packs its own partition online, so no shuffle is needed. A document is assigned to the bin
that minimizes the sum of squared counts of partially filled bins per fill level (Csirik, Johnson,
Kenyon, Orlin, Shor and Weber, JACM 2006). This keeps many gap sizes available, so later documents
can fill bins exactly. At the end of each batch, the contents of the emptiest bins are split to fill
the gaps in the others.
"""

from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ipcensus.llm.batches import Batches, broadcast, map_batches, small_batches
from ipcensus.llm.rows import null_to_empty
from ipcensus.llm.tokenizing import TextEncoder

SEQUENCE_TOKENS = 4096
# Gaps shorter than this are padded rather than filled with a tiny document fragment.
MIN_FILL = 8

_BATCH_BYTES = 8 << 20
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)


class Piece(NamedTuple):
    """A slice of ``length`` tokens from a document, beginning at token offset ``start``."""

    row: int
    start: int
    length: int


class SumOfSquaresPacker:
    """Fixed-capacity bin packer. ``levels[h]`` counts partially filled bins with ``h`` tokens."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int32)
        self.windows: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the best fill level for ``length``, or 0 for a new bin. Ties go to the fullest."""
        has_room = self.levels[: self.capacity - length + 1] > 0
        has_room[0] = True
        source_levels = has_room.nonzero()[0][::-1]
        target_levels = source_levels + length
        # Empty and full bins do not contribute to the sum of squares.
        source_delta = (1 - 2 * self.levels[source_levels]) * (source_levels > 0)
        target_delta = (1 + 2 * self.levels[target_levels]) * (
            target_levels < self.capacity
        )
        return int(source_levels[np.argmin(source_delta + target_delta)])

    def add(self, row: int, n_tokens: int) -> None:
        """Add a document, splitting it only if it exceeds the bin capacity."""
        for start in range(0, n_tokens, self.capacity):
            length = min(self.capacity, n_tokens - start)
            level = self.best_level(length)
            pieces = self.windows[level].pop() if level else []
            pieces.append(Piece(row, start, length))
            self.windows[level + length].append(pieces)
            self.levels[level] -= level > 0
            self.levels[level + length] += level + length < self.capacity

    def finish(self, min_fill: int) -> Iterator[list[Piece]]:
        """Yield the bins, fullest first, filling their gaps with pieces from the emptiest bins."""
        levels = sorted(self.windows, reverse=True)
        queue = deque(pieces for level in levels for pieces in self.windows[level])
        while queue:
            pieces = queue.popleft()
            gap = self.capacity - sum(piece.length for piece in pieces)
            while queue and gap >= max(1, min_fill):
                row, start, length = queue[-1].pop()
                if length > gap:
                    queue[-1].append(Piece(row, start + gap, length - gap))
                elif not queue[-1]:
                    queue.pop()
                pieces.append(Piece(row, start, min(length, gap)))
                gap -= pieces[-1].length
            yield pieces


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    min_fill: int = MIN_FILL,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is tokenized and terminated with ``eos_id``, and every token belongs to exactly
    one piece. The columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` and ``ids`` (the piece's tokens as little-endian 32-bit integers). Sequence IDs are
    unique but not consecutive. If ``min_fill`` equals ``capacity``, documents that fit in one
    sequence are never split.

    A null or empty text produces only ``eos_id``. Document IDs may be null, and duplicate rows are
    each packed. Texts are never truncated, other columns are ignored, and empty input returns no
    rows.
    """
    encoder_bc = broadcast(docs.sparkSession, TextEncoder(tokenizer))
    # Every task gets its own copy of this counter.
    n_sequences = 0

    def pack_batch(batch: pa.RecordBatch) -> Iterator[list]:
        nonlocal n_sequences
        ids, offsets = encoder_bc.value.encode(batch["text"])
        eos = eos_id.to_bytes(4, "little")
        doc_bytes = [
            ids[low:high].astype("<u4").tobytes() + eos
            for low, high in pairwise(offsets)
        ]
        doc_tokens = np.diff(offsets) + 1
        packer = SumOfSquaresPacker(capacity)
        for row, n_tokens in enumerate(doc_tokens.tolist()):
            packer.add(row, n_tokens)
        placements = []
        for pieces in packer.finish(min_fill):
            offset = 0
            for piece in pieces:
                placements.append((*piece, n_sequences, offset))
                offset += piece.length
            n_sequences += 1
        piece_bytes = [
            doc_bytes[row][4 * start : 4 * (start + size)]
            for row, start, size, *_ in placements
        ]
        rows, starts, lengths, local_seq_ids, seq_offsets = np.array(placements).T
        seq_ids = (batch["stream"][0].as_py() << 32) + local_seq_ids
        yield [
            batch["doc_id"].take(rows),
            starts,
            lengths,
            doc_tokens[rows],
            seq_ids,
            seq_offsets,
            piece_bytes,
        ]

    # Sort within partitions so that a retried task produces the same packing.
    sorted_df = (
        docs.select(F.col("doc_id").cast("long"), null_to_empty().alias("text"))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("stream", F.spark_partition_id())
    )
    return map_batches(sorted_df, pack_batch, _PIECE_SCHEMA, _coalesce_batches)


def _coalesce_batches(batches: Batches) -> Batches:
    buffer = []
    for batch in small_batches(batches):
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def padded_length(n_tokens: Column, capacity: int = SEQUENCE_TOKENS) -> Column:
    """Return the length after padding: ``n_tokens`` if it is a power of two, else ``capacity``."""
    return F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens`` and the padded ``ids``."""
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequence_bytes = F.aggregate(
        ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    n_padding = padded_length(F.col("n_tokens"), capacity) - F.col("n_tokens")
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), n_padding.cast("int"))
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sequence_bytes.alias("ids"))
        .withColumn("ids", F.concat("ids", padding))
    )
