"""Tests for exact forward-backward inference and language identification on unseen and code-switched text."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ipcensus.llm import language, queries
from ipcensus.llm.crf import forward_backward
from ipcensus.llm.language import (
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from ipcensus.llm.sampling import sample_per_class
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    edge_case_texts,
    generate_prose,
    read_stored_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_prose(i, 80, lang), lang) for i in range(30) for lang in SYLLABLES
    ]
    rows += [(None, "12 34", "digits"), (40, "unlabelled", None), *edge_case_texts()]
    return train_language_model(make_documents(spark, rows), TrainingConfig(steps=25))


def test_marginals_match_brute_force_path_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 3, 4, 9, 12])
    scores = rng.normal(0, 2, (12, 3))
    transitions = rng.normal(0, 1, (3, 3))
    expected_labels = np.zeros((12, 3))
    expected_transitions = np.zeros((3, 3))
    for start, end in pairwise(np.unique(offsets)):
        positions = np.arange(start, end)
        paths = np.array(list(product(range(3), repeat=end - start)))
        path_scores = scores[positions, paths].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            expected_labels[positions, path] += probability
            np.add.at(expected_transitions, (path[:-1], path[1:]), probability)
    posterior = forward_backward(scores, transitions, offsets)
    assert posterior.labels == pytest.approx(expected_labels)
    assert posterior.transitions == pytest.approx(expected_transitions)


@pytest.mark.parametrize("piece_characters", [1 << 16, 20])
def test_detects_code_switches_at_word_boundaries(
    spark, monkeypatch, model, piece_characters
):
    monkeypatch.setattr(language, "_CHARACTERS_PER_SCORING", piece_characters)
    languages = ["aa", "cc", "bb", "aa"]
    segments = [
        generate_prose(500 + i, 15, lang).strip(",.")
        for i, lang in enumerate(languages)
    ]
    text = " ".join(segments)
    [row] = identify_languages(make_documents(spark, [(1, text)]), model).collect()
    assert [span.lang for span in row.spans] == languages
    assert [text[span.start : span.end] for span in row.spans] == segments
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(0.5, abs=0.03))


def test_transitions_favor_same_language(model):
    assert model.languages == ["aa", "bb", "cc"]
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_sample_is_capped_per_language_and_deduplicated(spark):
    rows = [(i, generate_prose(i, 5), "aa") for i in range(300)] + [
        (1, generate_prose(1, 5, "bb"), "bb")
    ] * 900
    labelled_df = make_documents(spark, rows).select("lang", "text")
    sample_df = sample_per_class(labelled_df, "lang", F.xxhash64("text"), 20)
    assert collect_sorted(sample_df.groupBy("lang").count()) == [("aa", 20), ("bb", 1)]


def test_learns_many_languages(spark):
    # Each synthetic language has a single word, built from a character unique to that language.
    rows = [(i, f"{chr(0x4E00 + i) * 3} " * 20, f"l{i}") for i in range(70)]
    docs_df = make_documents(spark, rows)
    predictions_df = identify_languages(
        docs_df, train_language_model(docs_df, TrainingConfig(steps=3))
    )
    assert collect_sorted(predictions_df.select("doc_id", "lang_pred")) == sort_rows(
        row[::2] for row in rows
    )


def test_handles_edge_case_rows(spark, model):
    rows = [*edge_case_texts(), (1, "123 ?! 🙂 ²")]
    predictions = identify_languages(make_documents(spark, rows), model).collect()
    assert all(0 <= row.score <= 1 for row in predictions)
    assert sort_rows(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == sort_rows((row[0], not any(map(str.isalpha, row[1] or ""))) for row in rows)
    assert [row.lang_pred for row in predictions if row.doc_id == 911] == ["aa"]


def test_batch_without_words_is_undetermined(spark, model):
    assert collect_sorted(
        identify_languages(make_documents(spark, [(1, "42")]), model)
    ) == [(1, "und", 0, [])]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = make_documents(spark, [])
    empty_model = train_language_model(empty_df)
    assert identify_languages(empty_df, empty_model).count() == 0
    assert collect_sorted(
        identify_languages(make_documents(spark, [(1, "ka")]), empty_model)
    ) == [(1, "und", 0, [])]


def test_held_out_accuracy(spark, data_dir):
    languages_by_id = dict(read_stored_columns(data_dir, "documents", "doc_id", "lang"))
    rows = queries.language_predictions(spark, data_dir).where("held_out").collect()
    assert (
        np.mean([row.lang_pred == languages_by_id[row.doc_id] for row in rows]) >= 0.97
    )
