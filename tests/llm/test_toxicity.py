"""Tests for pattern-based clause toxicity scoring. All abusive sentences are synthetic."""

import zlib

import numpy as np
import pytest

from ipcensus.llm import queries
from ipcensus.llm.insults import known_insults, learn_insults
from ipcensus.llm.toxicity import ClauseScorer, score_toxicity
from ipcensus.llm.transducers import Arc, Transducer, best_path, compose, tabulate
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import (
    make_documents,
    edge_case_texts,
    generate_prose,
    read_stored_columns,
    table,
)


@pytest.mark.parametrize(
    "clause, pattern, is_toxic",
    [
        ("You are an IDIOT", "insult", True),
        ("what a stupid bug", "insult", False),
        ("you are not an idiot", "negated insult", False),
        ("you aren't stupid", "negated insult", False),
        ("no, you idiot", "insult", True),
        ("you are not a fool but a moron", "insult", True),
        ("she said you are an idiot", "reported insult", False),
        ("I said you are an idiot", "insult", True),
        ("I'll kill you", "threat", True),
        ("we will kill the process", "threat", False),
        ("I will never hurt you", "negated threat", False),
        ("he said he will not kill you", "negated reported threat", False),
    ],
)
def test_term_weight_depends_on_context(clause, pattern, is_toxic):
    [(_, matched_pattern, weight)] = ClauseScorer(known_insults()).matches(clause)
    assert (matched_pattern, weight >= 0.5) == (pattern, is_toxic)


def test_matching_respects_clause_and_word_boundaries():
    scorer = ClauseScorer(known_insults())
    assert scorer.matches("She said no. You idiot") == [("you idiot", "insult", 0.6)]
    assert scorer.matches("your skill with a dumbbell") == []


def test_composition_multiplies_weights_and_keeps_the_best_path():
    copy_or_replace = Transducer(
        0, lambda state, symbol: [Arc(symbol, 0, 0.9), Arc("x", 0, 0.5)]
    )
    requires_x = Transducer(
        False, lambda seen, symbol: [Arc(symbol, seen or symbol == "x")], float
    )
    composed = tabulate(compose(copy_or_replace, requires_x), "abx")
    assert best_path(composed, "a") == (0.5, "x")
    assert best_path(composed, "ax") == (pytest.approx(0.81), "ax")
    assert best_path(composed, "") == (0.0, "")


def test_learns_toxic_stems_and_ignores_neutral_words(spark):
    rows = [(i, generate_prose(i, 60)) for i in range(200)]
    rows += [
        (i, f"{generate_prose(i, 60)} zorb{suffix}")
        for i, suffix in enumerate("abcdefghijkl", 200)
    ]
    labels = [(doc_id, None, int(doc_id >= 200)) for doc_id, _ in rows]
    labels += [
        (200, 1, 0),
        (201, 1, 1),
        (None, 1, 1),
        (5, None, None),
        (900, 0, 1),
        (5000, 1, 1),
    ]
    docs_df = make_documents(spark, [*rows, *edge_case_texts()])
    insults = learn_insults(
        docs_df, table(spark, "labels", labels), examples_per_label=100
    )
    assert insults.keys() - known_insults().keys() == {"zorb*"}
    unseen_df = make_documents(
        spark, [(1, "Zorbium!"), (2, "not zorbium"), (3, "absorb")]
    )
    assert collect_sorted(
        score_toxicity(unseen_df, insults).where("score >= 0.5").select("doc_id")
    ) == [(1,)]


def test_learns_rare_insult_alongside_frequent_ones(spark):
    frequent_insults = "blarga blargb blargc blargd blarge"
    rows = [
        (i, f"{generate_prose(i, 30)}. {frequent_insults * (i < 12)}")
        for i in range(200)
    ]
    rows += [
        (i, f"{generate_prose(i, 30)}. {frequent_insults}. {'zorb' * (i < 230)}")
        for i in range(200, 240)
    ]
    labels_df = table(
        spark, "labels", [(doc_id, 1, int(doc_id >= 200)) for doc_id, _ in rows]
    )
    insults = learn_insults(make_documents(spark, rows), labels_df)
    assert (
        score_toxicity(make_documents(spark, [(1, "Zorb!")]), insults).first().score
        >= 0.5
    )


def test_ambiguous_term_requires_multiple_matches(spark):
    rows = [(i, f"{generate_prose(i, 30)}. {'blarg' * (i < 15)}") for i in range(100)]
    rows += [
        (i, f"{generate_prose(i, 30)}. blarg. blargs. blarged") for i in range(100, 125)
    ]
    labels_df = table(
        spark, "labels", [(doc_id, 1, int(doc_id >= 100)) for doc_id, _ in rows]
    )
    docs_df = make_documents(spark, rows)
    flagged_df = score_toxicity(docs_df, learn_insults(docs_df, labels_df)).where(
        "score >= 0.5"
    )
    assert collect_sorted(flagged_df.select("doc_id")) == [
        (i,) for i in range(100, 125)
    ]


def test_scores_edge_case_and_long_documents_without_truncation(spark):
    rows = [*edge_case_texts(), (1, f"{generate_prose(1, 50_000)}. You idiot")]
    scores_df = score_toxicity(make_documents(spark, rows), known_insults()).drop(
        "matches"
    )
    assert collect_sorted(scores_df) == sort_rows(
        (row[0], 0.6 * (row[0] == 1)) for row in rows
    )


def test_empty_input_returns_known_insults_and_no_scores(spark):
    docs_df = make_documents(spark, [])
    assert learn_insults(docs_df, table(spark, "labels", [])) == known_insults()
    assert score_toxicity(docs_df, known_insults()).count() == 0


def test_held_out_accuracy(spark, data_dir):
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    labels = dict(read_stored_columns(data_dir, "labels", "doc_id", "toxic"))
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted for row in held_out_rows if labels[row.doc_id]]) >= 0.8
    )
    assert (
        np.mean([row.predicted for row in held_out_rows if not labels[row.doc_id]])
        <= 0.02
    )
