"""Tests that SimHash fingerprints and near-duplicate groups match a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ipcensus.llm import hamming, queries
from ipcensus.llm.simhash import near_duplicate_groups, remove_near_duplicates
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import (
    make_documents,
    edge_case_texts,
    generate_prose,
    read_stored_columns,
)


def simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42)
        for i in shingle_starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return components


def find_near_duplicate_pairs(fingerprints, radius=4):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= radius
    ]


def brute_force_dedup(rows):
    fingerprints = [simhash(row[1]) for row in rows]
    components = connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    for row, fingerprint in zip(rows, fingerprints):
        ids = {
            other[0]
            for other, other_fp in zip(rows, fingerprints)
            if other_fp in components[fingerprint]
        }
        yield row[0], fingerprint, min(ids - {None}, default=None)


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(spark):
    words = generate_prose(1, 900).split()
    rows = [(i, " ".join(words[3 * i : 600 + 3 * i])) for i in range(40)]
    rows += [
        (50, "One  TWO\tthree"),
        (51, "one two three"),
        (52, "É"),
        (53, "é"),
        *edge_case_texts(),
    ]
    result = near_duplicate_groups(make_documents(spark, rows)).collect()
    actual = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows))


@pytest.mark.parametrize("radius, cell_rows", [(4, 1024), (4, 64), (1, 8)])
def test_skewed_cells_preserve_connected_components(
    spark, many_parts, radius, cell_rows
):
    rng = random.Random(0)
    fingerprints = {rng.getrandbits(64) for _ in range(300)}
    for center, size in ((rng.getrandbits(64), 600), (0, 100), (2**64 - 1, 100)):
        for _ in range(size):
            flipped_bits = rng.sample(range(1, 64, 2), rng.randint(0, 7))
            fingerprints.add(center ^ sum(1 << bit for bit in flipped_bits))
    signed = np.array(list(fingerprints), np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    edges = hamming.find_neighbor_edges(
        fingerprints_df, radius, cell_rows=cell_rows
    ).collect()
    actual = connected_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    )
    assert actual == connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, radius)
    )


def test_pivot_filter_prunes_pairs_by_chebyshev_distance():
    rng = np.random.default_rng(1)
    fingerprints, pivots = (
        rng.integers(0, 2**64, size, np.uint64) for size in (300, 6)
    )
    distances = np.bitwise_count(pivots[:, None] ^ fingerprints).astype(np.int8)
    cells = np.arange(300) // 150
    actual = set(
        map(frozenset, zip(*hamming.find_candidate_pairs(distances, cells, 4)))
    )
    same_cell_pairs = [
        (i, j) for i, j in combinations(range(300), 2) if cells[i] == cells[j]
    ]
    expected = {
        frozenset((i, j))
        for i, j in same_cell_pairs
        if abs(distances[:, i] - distances[:, j]).max() <= 4
    }
    assert actual == expected
    assert 0 < len(actual) < len(same_cell_pairs) / 10


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_prose(2, 2000)
    rows = [
        (3, text, "bb"),
        (3, text, "aa"),
        (3, text, "aa"),
        (4, f"{text} more"),
        (None, text),
    ]
    rows += [
        (None, "no id"),
        (None, "no id"),
        (6, None),
        (7, ""),
        (8, generate_prose(3, 50)),
    ]
    docs_df = make_documents(spark, rows)
    deduped_df = remove_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduped_df.select("doc_id", "lang")) == [
        (None, "aa"),
        (3, "aa"),
        (6, "aa"),
        (8, "aa"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).count() == 0


def test_query_formats_fingerprints_as_hex(spark, data_dir):
    expected = brute_force_dedup(
        read_stored_columns(data_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted(queries.near_duplicate_groups(spark, data_dir)) == [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    ]
