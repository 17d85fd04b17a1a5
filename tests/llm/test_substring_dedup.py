"""Tests that word-level substring deduplication matches a brute-force lookup of every window."""

import random

import pytest

from ipcensus.llm import queries, substring_dedup
from ipcensus.llm.substring_dedup import remove_repeated_windows
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import (
    make_documents,
    edge_case_texts,
    generate_prose,
    query_documents,
)


def brute_force_dedup(rows, window_size):
    tokenized_rows = [(row[0], tuple((row[1] or "").encode().split())) for row in rows]
    first_doc_by_window = {}
    for doc_id, words in sorted(row for row in tokenized_rows if row[0] is not None):
        for i in range(len(words) - window_size + 1):
            first_doc_by_window.setdefault(words[i : i + window_size], doc_id)
    for doc_id, words in tokenized_rows:
        removed_positions = set()
        for i in range(len(words) - window_size + 1):
            if (
                doc_id is not None
                and first_doc_by_window[words[i : i + window_size]] < doc_id
            ):
                removed_positions.update(range(i, i + window_size))
        deduped_bytes = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), deduped_bytes.decode()


def assert_matches_brute_force(spark, rows, window_size=50, **options):
    result_df = remove_repeated_windows(
        make_documents(spark, rows), window_size, **options
    )
    assert collect_sorted(result_df.drop("spans")) == sort_rows(
        brute_force_dedup(rows, window_size)
    )


def test_removes_only_full_windows_from_later_documents(spark):
    words = generate_prose(1, 120).split()
    rows = [
        (5, " ".join(words)),
        (6, "before " + "\t\n".join(words[10:60]) + " after"),
        (7, "before " + " ".join(words[10:59]) + " after"),
        (4, " ".join(words[65:])),
        (8, f"{generate_prose(2, 60)} {generate_prose(2, 60)}"),
        (9, " ".join(words).upper()),
        (None, " ".join(words)),
        (10, generate_prose(905, 80)),
        (2000, generate_prose(911, 40_000)[5000:90_000]),
        *edge_case_texts(),
    ]
    assert_matches_brute_force(spark, rows)


@pytest.mark.parametrize("length, seed_words", [(50, 13), (11, 2), (5, 9)])
def test_handles_small_vocabulary_and_many_duplicates(
    spark, many_parts, length, seed_words
):
    rng = random.Random(length)
    fragments = ["a", "b", "a b " * 9, "a " * 20, generate_prose(3, 30)]
    rows = [
        (rng.randrange(60), " ".join(rng.choices(fragments, k=12))) for _ in range(80)
    ]
    rows += [(100 + i, generate_prose(4, 60)) for i in range(40)]
    assert_matches_brute_force(spark, rows, length, seed_words=seed_words)


def test_distinguishes_words_differing_by_one_byte(spark):
    words = [
        "a" * prefix_len + "\0" + "a" * suffix_len
        for prefix_len in range(20)
        for suffix_len in (0, 1, 9)
    ]
    rows = list(enumerate([*words, *["a" * size for size in range(1, 30)], words[-1]]))
    assert_matches_brute_force(spark, rows, 1)


def test_window_doubling_stops_when_no_candidates_remain(spark, monkeypatch):
    searched_lengths = []
    original_search = substring_dedup._surviving_stretches

    def search_spy(candidate_spans, lengths, level):
        searched_lengths.append(lengths[level])
        return original_search(candidate_spans, lengths, level)

    monkeypatch.setattr(substring_dedup, "_surviving_stretches", search_spy)
    monkeypatch.delattr(substring_dedup, "_later_windows")
    assert_matches_brute_force(spark, [(i, generate_prose(i, 200)) for i in range(5)])
    assert searched_lengths == [13]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_windows(make_documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.repeated_words(spark, data_dir)
    assert collect_sorted(result_df) == query_documents(
        queries.REPEATED_WORDS_SQL, data_dir
    )
