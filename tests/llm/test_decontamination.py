"""Tests that the q-gram filter has no false negatives compared with full alignment."""

import random
from itertools import product

import numpy as np
import pytest

from ipcensus.llm import qgrams, queries
from ipcensus.llm.arrays import to_code_points
from ipcensus.llm.decontamination import (
    LeakRule,
    flag_contaminated,
    without_contaminated,
)
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import (
    make_documents,
    edge_case_texts,
    generate_prose,
    read_stored_columns,
    table,
)


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance from the passage to any substring of the text, using full DP."""
    costs = [0] * (len(text) + 1)
    for passage_char in passage:
        row = [costs[0] + 1]
        for pos, text_char in enumerate(text):
            row.append(
                min(
                    costs[pos] + (text_char != passage_char),
                    costs[pos + 1] + 1,
                    row[-1] + 1,
                )
            )
        costs = row
    return min(costs)


def apply_random_edits(text, n_edits, rng):
    """Corrupt a synthetic text with random deletions, substitutions and insertions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "z", "z" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("q, portion", [(8, 1 << 20), (3, 50)])
def test_index_search_matches_full_alignment(monkeypatch, q, portion):
    monkeypatch.setattr(qgrams, "_HITS_PER_COUNT", portion)
    monkeypatch.setattr(qgrams, "_CHARACTERS_PER_SCAN", 10 * portion)
    rng = random.Random(q)

    def random_string(size):
        return "".join(rng.choices("abc", k=size))

    passages = [random_string(size) for size in (9, 20, 47, 60, 60)] + ["ab" * 20]
    texts = ["", "a", passages[3][:30], passages[3][30:]]
    for _ in range(120):
        leak = apply_random_edits(rng.choice(passages), rng.randrange(9), rng)
        texts.append(
            random_string(rng.choice([0, 3, 40]))
            + leak
            + random_string(rng.choice([0, 3, 40]))
        )
    index = qgrams.PassageIndex(passages, q, 10)
    actual = {}
    for matches in index.search(*to_code_points(texts)):
        for text_idx, passage_idx, edits in zip(*matches):
            actual[text_idx, passage_idx] = min(
                edits, actual.get((text_idx, passage_idx), edits)
            )
    assert len(actual) > 40
    assert actual == {
        (i, j): edits
        for i, text in enumerate(texts)
        for j, passage in enumerate(passages)
        if (edits := min_substring_edit_distance(passage, text)) <= index.budgets[j]
    }


@pytest.mark.parametrize("q, portion", [(8, 1 << 20), (3, 50)])
def test_index_search_finds_best_window_at_any_offset(monkeypatch, q, portion):
    monkeypatch.setattr(qgrams, "_HITS_PER_COUNT", portion)
    monkeypatch.setattr(qgrams, "_CHARACTERS_PER_SCAN", 10 * portion)
    rng, window_sizes = random.Random(q), (24, 32)
    passages = ["".join(rng.choices("abc", k=size)) for size in (20, 28, 70)] + [
        "ab" * 20
    ]
    texts = []
    for passage in rng.choices(passages, [1, 1, 6, 1], k=60):
        start = rng.randrange(max(1, len(passage) - 30))
        excerpt = apply_random_edits(
            passage[start : start + rng.randrange(22, 40)], rng.randrange(6), rng
        )
        texts.append("c" * rng.choice([0, 7]) + excerpt + "b" * rng.choice([0, 7]))
    actual, expected = {}, {}
    for matches in qgrams.PassageIndex(passages, q, 10, window_sizes).search(
        *to_code_points(texts)
    ):
        for text_idx, passage_idx, edits in zip(*matches):
            actual[text_idx, passage_idx] = min(
                edits, actual.get((text_idx, passage_idx), edits)
            )
    for (i, text), (j, passage), window_size in product(
        enumerate(texts), enumerate(passages), window_sizes
    ):
        size = min(window_size, len(passage))
        windows = {
            passage[start : start + size] for start in range(len(passage) - size + 1)
        }
        edits = min(min_substring_edit_distance(window, text) for window in windows)
        if edits <= min(size // 10, size // q - 1):
            expected[i, j] = min(edits, expected.get((i, j), edits))
    assert len(actual) > 25
    assert actual == expected


def test_flags_excerpts_from_every_offset_of_benchmark_item(spark):
    item = generate_prose(1, 170).lower().replace(",", "").replace(".", "")
    excerpts = [
        (size, item[start : start + size])
        for size in (70, 100, 120)
        for start in range(len(item) - size + 1)
    ]
    flags_df = flag_contaminated(
        make_documents(spark, excerpts), table(spark, "benchmark", [(1, item)])
    )
    assert collect_sorted(flags_df) == sort_rows(
        (size, True, [1], 0) for size, _ in excerpts
    )


def test_long_excerpt_tolerates_clustered_edits_up_to_budget(spark):
    item = generate_prose(1, 60).lower().replace(",", "").replace(".", "")
    # Synthetic excerpts, deliberately corrupted with consecutive substitutions in the middle.
    excerpts = [
        (edits, item[25:70] + "z" * edits + item[70 + edits : 125])
        for edits in (10, 11)
    ]
    flags_df = flag_contaminated(
        make_documents(spark, excerpts), table(spark, "benchmark", [(1, item)])
    )
    assert collect_sorted(flags_df) == [(10, True, [1], 10), (11, False, [], None)]


@pytest.mark.parametrize("block_passages", [20_000, 5])
def test_flags_reformatted_edited_and_embedded_leaks(spark, block_passages):
    long_item = generate_prose(1, 60, "cc")
    short_item = generate_prose(2, 8, "bb")
    null_id_item = generate_prose(3, 20, "bb")
    items = [
        (1, long_item),
        (1, long_item),
        (2, short_item),
        (None, null_id_item),
        (4, None),
        (5, ""),
        (6, "ka"),
    ]
    contaminated = {
        10: (f"{generate_prose(10, 30)} {long_item} {short_item}", [1, 2]),
        11: (long_item.upper().replace(" ", "!!\n"), [1]),
        12: (apply_random_edits(long_item, 20, random.Random(0)), [1]),
        13: (long_item[100:280], [1]),
        14: (f"{generate_prose(14, 150_000)} {short_item}", [2]),
        None: (null_id_item, []),
    }
    clean_rows = [(20, long_item[:60]), *edge_case_texts()]
    docs_df = make_documents(
        spark,
        [*[(doc_id, text) for doc_id, (text, _) in contaminated.items()], *clean_rows],
    )
    benchmark_df = table(spark, "benchmark", items)
    rule = LeakRule(block_passages=block_passages)
    assert collect_sorted(
        flag_contaminated(docs_df, benchmark_df, rule).drop("edits")
    ) == sort_rows(
        [(doc_id, True, item_ids) for doc_id, (_, item_ids) in contaminated.items()]
        + [(row[0], False, []) for row in clean_rows]
    )


def test_drops_contaminated_rows_and_preserves_schema(spark):
    docs_df = make_documents(
        spark,
        [
            (1, generate_prose(1, 40)),
            (1, generate_prose(1, 40)),
            (1, "other"),
            (2, None),
        ],
    )
    clean_df = without_contaminated(
        docs_df, table(spark, "benchmark", [(1, generate_prose(1, 30))])
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted(clean_df.select("doc_id", "text")) == [
        (1, "other"),
        (2, None),
    ]


def test_handles_empty_inputs(spark):
    docs_df = make_documents(spark, [(1, "text")])
    benchmark_df = table(spark, "benchmark", [(1, generate_prose(1, 30))])
    assert collect_sorted(flag_contaminated(docs_df, benchmark_df.limit(0))) == [
        (1, False, [], None)
    ]
    assert flag_contaminated(docs_df.limit(0), benchmark_df).count() == 0


def test_query_flags_all_verbatim_leaks_and_few_other_documents(spark, data_dir):
    items = [
        text.lower() for (text,) in read_stored_columns(data_dir, "benchmark", "text")
    ]
    texts_by_id = dict(read_stored_columns(data_dir, "documents", "doc_id", "text"))
    rows = queries.benchmark_leaks(spark, data_dir).collect()
    is_verbatim = np.array(
        [any(item in texts_by_id[row.doc_id].lower() for item in items) for row in rows]
    )
    is_flagged = np.array([row.contaminated for row in rows])
    assert is_verbatim.any() and is_flagged[is_verbatim].all()
    assert is_flagged[~is_verbatim].mean() < 0.005
