"""Tests that byte-level substring deduplication matches a brute-force count of every window."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ipcensus.llm import queries
from ipcensus.llm.suffix_dedup import remove_repeats, strip_repeats_from_text
from ipcensus.llm.suffix_sort import suffix_ranks
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import (
    make_documents,
    edge_case_texts,
    generate_prose,
    read_stored_columns,
)


def brute_force_dedup(rows, window_size):
    """Yield the document ID, byte count, removed spans and remaining bytes for each row."""
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                removal_mask[i : i + window_size] = b"x" * window_size
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield row[0], len(text), [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], deduped_bytes


def assert_matches_brute_force(spark, rows, window_size, **options):
    result = remove_repeats(
        make_documents(spark, rows), window_size, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, window_size))


@settings(max_examples=150, deadline=None, database=None)
@given(
    pieces=st.lists(
        st.sampled_from([b"a", b"\xff", b"\0", b"ab" * 20, b"a" * 45]), max_size=30
    ),
    depth=st.integers(8, 70),
    n_buckets=st.integers(1, 3),
)
def test_suffix_ranks_match_lexicographic_order(pieces, depth, n_buckets):
    data = b"".join(pieces) + bytes(depth)
    starts = np.arange(len(data) - depth + 1)
    buckets = starts * n_buckets // len(starts)
    ranks = suffix_ranks(np.frombuffer(data, np.uint8), starts, buckets, depth)
    keys = [
        (bucket, data[start : start + depth]) for bucket, start in zip(buckets, starts)
    ]
    expected_ranks = {key: rank for rank, key in enumerate(sorted(set(keys)))}
    assert np.unique(ranks, return_inverse=True)[1].tolist() == [
        expected_ranks[key] for key in keys
    ]


def test_respects_minimum_match_length_and_document_boundaries(spark):
    passage = generate_prose(1, 100)
    rows = [
        (1, f"A{passage[:200]}B"),
        (2, f"C{passage[:200]}D"),
        (3, f"E{passage[300:499]}F"),
        (4, f"G{passage[300:499]}H"),
        (5, passage[:100]),
        (6, passage[100:200]),
        (7, "=" * 200),
        (8, "-" * 201),
        (9, "é" * 150),
        *edge_case_texts(),
    ]
    assert_matches_brute_force(spark, rows, 200)


@pytest.mark.parametrize("length, bucket_segments", [(200, 256), (200, 2), (17, 1)])
def test_splitting_skewed_buckets_preserves_matches(
    spark, many_parts, length, bucket_segments
):
    rng = random.Random(0)
    shared_text = generate_prose(2, 70)
    rows = [
        (
            i,
            generate_prose(i, rng.randint(0, 30))
            + shared_text
            + generate_prose(-i - 99, 30),
        )
        for i in range(60)
    ]
    rows += [
        (100 + i, shared_text[: 10 * i] + "!" + shared_text[10 * i :])
        for i in range(30)
    ]
    rows += [
        (200 + i, "".join(rng.choices(["ab" * 40, "a" * 90, "b"], k=9)))
        for i in range(20)
    ]
    rows += [(300 + i, generate_prose(3, 60)) for i in range(50)]
    assert_matches_brute_force(spark, rows, length, bucket_segments=bucket_segments)


def test_strip_repeats_preserves_schema_and_valid_utf8(spark):
    passage = generate_prose(4, 60)
    # The two accented letters share their first UTF-8 byte, which is removed with the passage.
    rows = [(1, f"1{passage}é1"), (2, f"2{passage}è2"), (3, None), (None, "stays")]
    docs_df = make_documents(spark, rows)
    result_df = strip_repeats_from_text(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted(result_df.select("doc_id", "text", "n_chars", "kept")) == [
        (None, "stays", 5, "extra"),
        (1, "11", 2, "extra"),
        (2, "22", 2, "extra"),
        (3, None, None, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).count() == 0


def test_query_digests_match_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_bytes in brute_force_dedup(
            read_stored_columns(small_dir, "documents", "doc_id", "text"), 200
        )
    ]
    assert collect_sorted(queries.repeated_bytes(spark, small_dir)) == expected
