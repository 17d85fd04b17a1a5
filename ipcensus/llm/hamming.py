"""Link 64-bit fingerprints within a small Hamming distance, using pivot distance tables.

Each fingerprint gets a vector of distances to a set of reference fingerprints, the pivots. By the
triangle inequality, pairs that differ by more than the radius in any coordinate can be pruned;
only the rest are verified (Micó, Oncina and Vidal, Pattern Recognition Letters 1994).

That filter alone would still compare all pairs in the corpus, so the tables are built per *cell*.
The bits are split into ``radius + 1`` blocks. By the pigeonhole principle, fingerprints within the
radius agree on at least one block and so share that block's cell. An oversized cell is split again
on the bits that vary within it. This loses no edges and bounds the cell size, whether the cause is
a large corpus or many near-duplicates.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipcensus.llm.arrays import concat_ranges
from ipcensus.llm.batches import map_groups
from ipcensus.operators.components import compute_star_edges
from ipcensus.operators.joins import Lookup
from ipcensus.workspace import materialize

NUM_PIVOTS = 16
CELL_ROWS = 1024

_BITS = 64
_ROWS_PER_BATCH = 2048


def find_neighbor_edges(
    fingerprints: DataFrame,
    radius: int,
    pivots: int = NUM_PIVOTS,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``radius``.

    ``fingerprints`` must hold distinct ``fingerprint`` values. Each task returns a spanning forest
    of its verified pairs, so the edge count is linear in the number of near-duplicates rather than
    quadratic.
    """
    if cell_rows < 2**radius:
        raise ValueError(
            f"cells cannot always be cut down to under {2**radius} fingerprints"
        )
    pivot_values = np.random.default_rng(0).integers(0, 1 << _BITS, pivots, np.uint64)
    members = _partition_into_cells(fingerprints, radius, cell_rows)
    return map_groups(
        members.select(F.xxhash64("mask", "bits").alias("cell"), "fingerprint"),
        "cell",
        partial(_find_edges_within_cells, pivot_values, radius),
        "a bigint, b bigint",
        _ROWS_PER_BATCH,
    )


def _partition_into_cells(
    fingerprints: DataFrame, radius: int, cell_rows: int
) -> DataFrame:
    """Assign fingerprints to cells, keyed by a ``mask`` and the ``bits`` that it selects."""
    cell_keys = ["mask", "bits"]
    fingerprint = F.col("fingerprint")
    varying_bits = F.bit_or(fingerprint).bitwiseXOR(F.bit_and(fingerprint))
    masks_expr = _blocks(F.lit(-1).cast("long"), radius + 1)
    initial_masks = fingerprints.sparkSession.range(1).select(masks_expr).first()[0]
    members = fingerprints.select(
        fingerprint, F.explode(F.lit(initial_masks)).alias("mask")
    )
    completed_dfs = []
    while True:
        members = members.withColumn("bits", fingerprint.bitwiseAND(F.col("mask")))
        oversized = Lookup.of(
            members.groupBy(cell_keys)
            .agg(F.count("*").alias("size"), varying_bits.alias("varying"))
            .where(F.col("size") > cell_rows)
            .select(*cell_keys, _blocks(F.col("varying"), radius + 1).alias("blocks"))
        )
        if oversized.is_empty:
            return reduce(DataFrame.unionByName, completed_dfs, members)
        completed_dfs.append(oversized.join(members, cell_keys, "left_anti"))
        members = materialize(
            oversized.join(members, cell_keys)
            .select(fingerprint, "mask", F.explode("blocks").alias("block"))
            .select(fingerprint, F.col("mask").bitwiseOR(F.col("block")).alias("mask"))
            .distinct()
        )


def _blocks(bits: Column, n_blocks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``n_blocks`` masks."""
    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")
    positions = F.sequence(F.lit(0), F.lit(_BITS - 1))
    bit_masks = F.transform(
        positions, lambda pos: F.call_function("shiftleft", one, pos)
    )
    set_bits = F.filter(bit_masks, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(block_idx: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % n_blocks == block_idx)
        return F.aggregate(block_bits, zero, lambda acc, bit: acc.bitwiseOR(bit))

    return F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), build_mask)


def _find_edges_within_cells(
    pivots: np.ndarray, radius: int, batch: pa.RecordBatch
) -> Iterator[list]:
    fingerprints = batch["fingerprint"].to_numpy()
    unsigned = fingerprints.view(np.uint64)
    pivot_table = np.bitwise_count(pivots[:, None] ^ unsigned).astype(np.int8)
    left, right = find_candidate_pairs(pivot_table, batch["cell"].to_numpy(), radius)
    is_near = np.bitwise_count(unsigned[left] ^ unsigned[right]) <= radius
    nodes, roots = compute_star_edges(
        fingerprints[left[is_near]], fingerprints[right[is_near]]
    )
    yield [nodes[nodes != roots], roots[nodes != roots]]


def find_candidate_pairs(
    pivot_table: np.ndarray, cells: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return same-cell column index pairs whose pivot distances all differ by at most ``radius``.

    Sorting by the distance to the first pivot prunes on that coordinate before generating pairs.
    """
    keys = np.searchsorted(cells, cells) * (_BITS + radius + 1) + pivot_table[0]
    order = np.argsort(keys)
    keys = keys[order]
    pivot_table = pivot_table[:, order]
    next_idx = np.arange(1, len(order) + 1)
    pair_counts = np.searchsorted(keys, keys + radius, "right") - next_idx
    left = np.repeat(next_idx - 1, pair_counts)
    right = concat_ranges(next_idx, pair_counts)
    for distances in pivot_table[1:]:
        within_radius = np.abs(distances[left] - distances[right]) <= radius
        left = left[within_radius]
        right = right[within_radius]
    return order[left], order[right]
