"""Find documents that contain a benchmark passage, verbatim or within a small edit distance.

Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one separator.
A sliding window over each benchmark item detects partial leaks at any offset. Items are indexed
in blocks of bounded size, and documents are searched without a shuffle using
:mod:`ipcensus.llm.qgrams`.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ipcensus.llm.arrays import to_code_points, build_case_folding_table
from ipcensus.llm.batches import broadcast, map_batches, small_batches
from ipcensus.llm.qgrams import PassageIndex
from ipcensus.llm.rows import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    null_to_empty,
    row_key,
    join_findings,
)
from ipcensus.workspace import materialize, materialized, create_literal_frame

_LEAK_SCHEMA = f"{ROW_KEY_SCHEMA}, item_id bigint, edits int"
_BYTES_PER_SEARCH = 1 << 19
# Long items are split into passages that overlap, so that every window fits entirely within one.
_WINDOWS_PER_PASSAGE = 400
_CHARACTERS_PER_BLOCK = 2_000_000


@dataclass(frozen=True)
class LeakRule:
    """Leak criteria: the passage lengths to match and the percentage of edits allowed."""

    # Windows of both lengths start at every offset, and a shorter item is a single window. The
    # short window detects brief quotes, and the long one tolerates more clustered edits.
    passage_chars: int = 100
    quote_chars: int = field(default=70, kw_only=True)
    edit_percent: int = 10
    # Shorter items, such as "yes", are skipped because they would cause false positives.
    min_item_chars: int = 20
    q: int = 8
    # Maximum passages indexed and broadcast at a time; each block requires a full corpus scan.
    block_passages: int = 20_000

    @property
    def windows(self) -> tuple[int, int]:
        """The window lengths to search for."""
        return self.quote_chars, self.passage_chars


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and the minimum ``edits`` per input row.

    A null or empty text is clean, and a null or empty item matches nothing. Document and item IDs
    may be null or duplicated. Each duplicate row gets its own result, and an item with a null ID
    flags a document but is omitted from ``item_ids``. Texts are never truncated, and other columns
    are ignored. An empty benchmark flags nothing, and an empty corpus returns no rows.
    """
    leaks = _find_leaks_by_row(docs, benchmark, rule)
    return (
        docs.select(*row_key(), "doc_id")
        .join(leaks, ROW_KEY, "left")
        .select(
            "doc_id",
            F.col("edits").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            "edits",
        )
    )


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` flags, preserving all columns."""
    return join_findings(
        docs, _find_leaks_by_row(docs, benchmark, rule), "left_anti"
    ).select("doc.*")


class _Normalizer:
    """Converts texts to lowercase code points, collapsing each non-alphanumeric run to a 0."""

    table: np.ndarray | None = None

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.table is None:
            self.table = build_case_folding_table(np.strings.isalnum)
        code_points, offsets = to_code_points(texts.to_pylist())
        code_points = self.table.take(code_points)
        drop_idx = np.flatnonzero((code_points[1:] | code_points[:-1]) == 0) + 1
        # Keep a text's leading separator even if the previous text ends with one.
        drop_idx = drop_idx[~np.isin(drop_idx, offsets)]
        return np.delete(code_points, drop_idx), offsets - np.searchsorted(
            drop_idx, offsets
        )


@materialized
def _find_leaks_by_row(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> DataFrame:
    texts = docs.select(*row_key(), null_to_empty().alias("text"))
    items = benchmark.select(
        F.col("item_id").cast("long"), null_to_empty().alias("text")
    )
    extract = partial(_extract_passages, _Normalizer(), rule)
    passages = map_batches(items, extract, "item_id bigint, passage string").distinct()
    passage_rows = materialize(passages).toLocalIterator()
    leak_dfs = [create_literal_frame(docs.sparkSession, [], _LEAK_SCHEMA)]
    for block in _blocks(passage_rows, rule.block_passages):
        leak_dfs.append(_find_leaks_in_block(texts, block, rule))
    leaks_by_row = reduce(DataFrame.union, leak_dfs).groupBy(ROW_KEY)
    item_ids = F.sort_array(F.collect_set("item_id"))
    return leaks_by_row.agg(item_ids.alias("item_ids"), F.min("edits").alias("edits"))


def _extract_passages(
    normalize: _Normalizer, rule: LeakRule, batch: pa.RecordBatch
) -> Iterator[list]:
    code_points, offsets = normalize(batch["text"])
    row_indices = []
    passages = []
    overlap = max(rule.windows) - 1
    for row_idx, (item_start, item_end) in enumerate(pairwise(offsets)):
        item = (
            code_points[item_start:item_end].tobytes().decode("utf-32-le").strip("\0")
        )
        if len(item) >= max(rule.min_item_chars, rule.q):
            for start in range(0, max(1, len(item) - overlap), _WINDOWS_PER_PASSAGE):
                row_indices.append(row_idx)
                passages.append(item[start : start + _WINDOWS_PER_PASSAGE + overlap])
    yield [batch["item_id"].take(np.array(row_indices, np.int64)), passages]


def _blocks(passages: Iterator[Row], max_passages: int) -> Iterator[list[Row]]:
    block, n_chars = [], 0
    for row in passages:
        block.append(row)
        n_chars += len(row.passage)
        if len(block) >= max_passages or n_chars >= _CHARACTERS_PER_BLOCK:
            yield block
            block, n_chars = [], 0
    if block:
        yield block


def _find_leaks_in_block(
    texts: DataFrame, block: list[Row], rule: LeakRule
) -> DataFrame:
    item_ids, passages = zip(*block)
    passage_index = PassageIndex(passages, rule.q, rule.edit_percent, rule.windows)
    index_bc = broadcast(
        texts.sparkSession, (pa.array(item_ids, pa.int64()), passage_index)
    )
    normalize = _Normalizer()

    def search_batch(batch: pa.RecordBatch) -> Iterator[list]:
        ids, index = index_bc.value
        for row_idx, passage_idx, edits in index.search(*normalize(batch["text"])):
            yield [
                *batch.select(ROW_KEY).take(row_idx).columns,
                ids.take(passage_idx),
                edits,
            ]

    rebatch = partial(small_batches, size=_BYTES_PER_SEARCH)
    leaks = materialize(map_batches(texts, search_batch, _LEAK_SCHEMA, rebatch))
    index_bc.unpersist()
    return leaks
