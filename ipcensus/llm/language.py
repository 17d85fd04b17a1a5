"""Word-level language identification with a linear-chain conditional random field (CRF).

Each training document has a single language label, so code-switched training data is synthesized by
concatenating fragments of different documents. This trains the feature weights and the language
transition weights jointly. A document's language is the one with the highest expected word count.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ipcensus.llm.arrays import chunk_boundaries, sizes_to_offsets, iter_text_chunks
from ipcensus.llm.batches import (
    broadcast,
    map_batches,
    small_batches,
    build_struct_lists,
)
from ipcensus.llm.crf import forward_backward
from ipcensus.llm.rows import null_to_empty
from ipcensus.llm.sampling import sample_per_class
from ipcensus.llm.word_features import WordFeatures
from ipcensus.workspace import materialize, short_lived_results

UNDETERMINED = "und"

_PREDICTIONS = (
    "doc_id bigint, lang_pred string, score double, "
    "spans array<struct<lang: string, start: bigint, end: bigint>>"
)
_CHARACTERS_PER_SCORING = 1 << 16
_NO_LETTER = re.compile(r"\W")
# Larger batches amortize the forward-backward steps over more texts. Memory usage grows with the
# number of languages, so this limit is divided by the language count.
_BATCH_BYTES = 16 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters."""

    documents_per_language: int = 500
    # Number of lexicon words per language, ranked by document frequency in the sample.
    lexicon_words: int = 500
    # Length of the training excerpt taken from a random position in each document.
    excerpt_chars: int = 600
    longest_fragment: int = 16
    fragments_per_chain: int = 3
    chains_per_step: int = 256
    steps: int = 60
    learning_rate: float = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """A CRF with per-language feature weights and language-to-language transition weights."""

    languages: list[str]
    features: WordFeatures
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: Sequence[str]) -> list:
        """Return the ``lang_pred``, ``score`` and ``spans`` columns for a batch of texts."""
        scores, starts, ends, rows = map(
            np.concatenate, zip(*self._scored_words(texts))
        )
        counts = np.bincount(rows, minlength=len(texts))
        marginals = forward_backward(
            scores, self.transitions, sizes_to_offsets(counts)
        ).labels
        expected = np.stack(
            [np.bincount(rows, probs, len(texts)) for probs in marginals.T], axis=1
        )
        names = pa.array([*self.languages, UNDETERMINED])
        preds = np.where(counts > 0, expected.argmax(axis=1), len(self.languages))
        confidence = expected.max(axis=1) / np.maximum(expected.sum(axis=1), 0.5)

        labels = marginals.argmax(axis=1)
        boundaries = np.flatnonzero(
            np.diff(rows * len(names) + labels, prepend=-1, append=-1)
        )
        first, last = boundaries[:-1], boundaries[1:] - 1
        spans = {
            "lang": names.take(labels[first]),
            "start": starts[first],
            "end": ends[last],
        }
        return [
            names.take(preds),
            confidence,
            build_struct_lists(rows[first], len(texts), **spans),
        ]

    def _scored_words(self, texts: Sequence[str]) -> Iterator[tuple]:
        """Score words in chunks, since features use far more memory than scores."""
        rows, chunk_starts, chunks = zip(
            *(
                (row, *chunk)
                for row, text in enumerate(texts)
                for chunk in iter_text_chunks(text, _CHARACTERS_PER_SCORING, _NO_LETTER)
            )
        )
        for low, high in pairwise(
            chunk_boundaries(list(map(len, chunks)), _CHARACTERS_PER_SCORING)
        ):
            words = self.features.words(chunks[low:high])
            counts = np.diff(words.offsets)
            shift = np.repeat(
                chunk_starts[low:high] - words.character_offsets[:-1] - 1, counts
            )
            positions = (
                words.starts + shift,
                words.ends + shift,
                np.repeat(rows[low:high], counts),
            )
            yield self.features.scores(words, self.weights), *positions


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on a sample of the ``text`` and ``lang`` columns, limited by ``config``.

    Rows with a null language or no letters are ignored, and duplicate texts count once. If no rows
    remain, the model has no languages. The number of languages is not capped; each adds about 1 MB
    of weights.
    """
    labeled_df = docs.select("lang", "text").where(F.col("lang").isNotNull())
    with short_lived_results():
        text_hash = F.xxhash64("text")
        sample_df = sample_per_class(
            labeled_df, "lang", text_hash, config.documents_per_language
        )
        sample_df = materialize(sample_df.where(F.col("text").rlike(r"\p{L}")))
        n_starts = F.greatest(F.length("text") - config.excerpt_chars, F.lit(0)) + 1
        excerpt = F.substring(
            "text", F.pmod(text_hash, n_starts).cast("int") + 1, config.excerpt_chars
        )
        excerpts = sorted(sample_df.select("lang", excerpt).collect())
        features = WordFeatures(_build_lexicon(sample_df, config.lexicon_words))
    return _fit(excerpts, features, config)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, ``score`` and ``spans``.

    ``score`` is the expected fraction of words in the predicted language, and ``spans`` holds the
    character range of each run of same-language words. Ties go to the language that sorts first.
    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model has
    no languages. IDs may be null, and duplicate rows are preserved. Each text is a single CRF
    chain, regardless of length. Other columns are ignored, and empty input returns no rows.
    """
    model_bc = broadcast(docs.sparkSession, model)

    def predict_batch(batch: pa.RecordBatch) -> Iterator[list]:
        if model_bc.value.languages:
            yield [batch["doc_id"], *model_bc.value.label(batch["text"].to_pylist())]
        else:
            yield [
                batch["doc_id"],
                *([value] * len(batch) for value in (UNDETERMINED, 0.0, [])),
            ]

    texts_df = docs.select(F.col("doc_id").cast("long"), null_to_empty().alias("text"))
    rebatch = partial(small_batches, size=_BATCH_BYTES // max(4, len(model.languages)))
    return map_batches(texts_df, predict_batch, _PREDICTIONS, rebatch)


def _build_lexicon(
    sample_df: DataFrame, words_per_language: int
) -> dict[str, list[str]]:
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words_df = (
        sample_df.select("lang", F.explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("place", rank)
        .where(F.col("place") <= words_per_language)
    )
    return dict(
        top_words_df.groupBy("word").agg(F.sort_array(F.collect_list("lang"))).collect()
    )


def _fit(
    excerpts: list[tuple], features: WordFeatures, config: TrainingConfig
) -> LanguageModel:
    """Maximize the likelihood with AdaGrad, sampling new synthetic chains at each step."""
    languages = sorted({language for language, _ in excerpts})
    weights = np.zeros((features.size, len(languages)), np.float32)
    transitions = np.zeros((len(languages), len(languages)), np.float32)
    examples = [
        (languages.index(language), text.split()) for language, text in excerpts
    ]
    params = weights, transitions
    accumulators = [np.ones_like(param) for param in params]
    # Each word has dozens of features but one transition, so transitions need a higher rate.
    rates = config.learning_rate, 10 * config.learning_rate
    rng = np.random.default_rng(0)
    for _ in range(config.steps if examples else 0):
        fragment_labels, fragments = zip(*_sample_fragments(examples, config, rng))
        words = features.words(fragments)
        labels = np.repeat(fragment_labels, np.diff(words.offsets))
        chain_offsets = words.offsets[:: config.fragments_per_chain]
        posterior = forward_backward(
            features.scores(words, weights), transitions, chain_offsets
        )

        one_hot = np.eye(len(languages))[labels]
        successors = np.setdiff1d(np.arange(len(labels)), chain_offsets)
        gradients = (
            features.gradient(words, one_hot - posterior.labels),
            one_hot[successors - 1].T @ one_hot[successors] - posterior.transitions,
        )
        for param, gradient, accumulator, rate in zip(
            params, gradients, accumulators, rates
        ):
            accumulator += gradient**2
            param += rate * gradient / np.sqrt(accumulator)
    return LanguageModel(languages, features, weights, transitions)


def _sample_fragments(
    examples: list[tuple[int, list[str]]],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[int, str]]:
    for _ in range(config.chains_per_step * config.fragments_per_chain):
        label, words = examples[rng.integers(len(examples))]
        length = rng.integers(config.longest_fragment) + 1
        start = rng.integers(max(0, len(words) - length) + 1)
        yield label, " ".join(words[start : start + length])
