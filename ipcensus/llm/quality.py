"""Filter out documents whose text statistics are outliers for their language and source.

Two base rules reject documents that are too short or too repetitive to score. The rest become
feature vectors, and :mod:`ipcensus.llm.mcd` fits an outlier-robust estimate of each group's
location and covariance. Only DataFrame functions are used; no Python runs in tasks.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipcensus.llm import mcd
from ipcensus.llm.rows import ROW_KEY, null_to_empty, row_key, join_findings
from ipcensus.operators.joins import Lookup, join_lookup
from ipcensus.workspace import materialize, materialized

# Feature expressions, each mapped to a floor on its standard deviation. Most clean texts have no
# symbols or repeats at all, and a few of them must not make a text an outlier.
FEATURES = {
    "ln(word_chars / n_words)": 0.06,
    "log1p(n_symbols / n_words)": 0.03,
    "log1p(n_dup_lines / n_lines)": 0.10,
    "log1p(n_repeat_words / n_words)": 0.12,
    "log1p(n_capitals / word_chars)": 0.04,
    "log1p(1 - n_letters / word_chars)": 0.05,
}

# In Java regexes, whitespace is only space, tab, LF, VT, FF and CR.
_WORD = r"\S+"
_SYMBOLS = "#*$%&|<>"
_REPEAT_WORDS = 3
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and parameters for outlier detection."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # MCD support fraction: the proportion of each group assumed to be clean.
    support: float = 0.75
    # Expected false positive rate for normally distributed feature vectors.
    false_alarms: float = 1e-6
    # Minimum number of distinct vectors per group. A smaller source falls back to the fit for its
    # language, and a smaller language to the fit for the whole corpus.
    min_group: int = 20


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, text counts, ``base_failed``, ``kept`` and ``distance`` for each row.

    The Mahalanobis distance is null for rows that fail a base rule, including null and empty texts.
    A null ``lang`` or ``source`` is treated as a regular value, and ids may be null or duplicated.
    Vectors are deduplicated before fitting, so duplicates cannot bias a group's fit, and they all
    get the same verdict. Texts are never truncated, other columns are ignored, and empty input
    returns no rows.
    """
    return _compute_verdicts(docs, rules).select(
        "doc_id", *_COUNTS, "base_failed", "kept", "distance"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all their columns."""
    rejected = _compute_verdicts(docs, rules).where("NOT kept")
    # The same text may pass in one group and be an outlier in another.
    rejected_groups = materialize(
        rejected.groupBy(ROW_KEY).agg(F.collect_set("cell").alias("cells"))
    )
    is_rejected = F.array_contains("cells", _group_id("doc.lang", "doc.source"))
    return (
        join_findings(docs, rejected_groups)
        .where(F.col("cells").isNull() | ~is_rejected)
        .select("doc.*")
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of word, line and character counts for a non-null text."""

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_chars(_SYMBOLS),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeat_words(words),
            "n_lines": F.size(lines),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_letters": count_chars(r"\p{L}\p{M}"),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in stats.items()]
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return _let(
        all_words,
        lambda words: _let(non_blank_lines, lambda lines: build_stats(words, lines)),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it in higher-order functions."""
    return F.transform(F.array(value), body)[0]


def _count_repeat_words(words: Column) -> Column:
    """Count words in repeated n-grams: sort by hash to find candidates, then by text to verify."""

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*ngram_at(start)), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << 31) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    last_start = F.size(words) - _REPEAT_WORDS
    hashed = F.transform(F.sequence(F.lit(0), last_start), pack_hash_and_start)
    candidates = _filter_duplicate_entries(
        hashed, lambda packed: F.shiftright(packed, 32)
    )
    repeated = _filter_duplicate_entries(
        F.transform(candidates, unpack_ngram), lambda entry: entry["words"]
    )
    covered_positions = F.transform(
        repeated["start"], lambda start: F.sequence(start, start + _REPEAT_WORDS - 1)
    )
    return F.when(
        last_start > 0, F.size(F.array_distinct(F.flatten(covered_positions)))
    ).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. ``key`` must be the primary sort key."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_entries, index + offset)) for offset in (-1, 1)
            )
            return (key(entry) == prev_key) | (key(entry) == next_key)

        return F.filter(sorted_entries, is_duplicate)

    return _let(F.sort_array(entries), keep_duplicates)


def _group_id(*columns: str) -> Column:
    """Hash the column values into a null-safe group id."""
    return F.xxhash64(
        F.to_json(F.array(*[F.col(name).cast("string") for name in columns]))
    )


@materialized
def _compute_verdicts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = F.col("n_words")
    base_failed = (n_words < max(1, rules.min_words)) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    features = materialize(
        docs.select(
            *row_key(),
            "doc_id",
            _group_id("lang", "source").alias("cell"),
            _group_id("lang").alias("language"),
            null_to_empty().alias("text"),
        )
        .select("*", F.inline(F.array(text_statistics(F.col("text")))))
        .drop("text")
        .withColumn("base_failed", base_failed)
        .withColumn("x", F.when(~base_failed, F.array(*map(F.expr, FEATURES))))
    )
    fits = _fits_by_cell(features.where("NOT base_failed"), rules)
    max_distance = mcd.chi_square_quantile(1 - rules.false_alarms, len(FEATURES)) ** 0.5
    return (
        join_lookup(features, fits, ["cell"], "left")
        .withColumn("distance", F.sqrt(F.abs(mcd.squared_distance(len(FEATURES)))))
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= max_distance))
        .drop("x", "center", "precision")
    )


def _fits_by_cell(features: DataFrame, rules: QualityRules) -> DataFrame:
    """Map each (language, source) cell to the fit of its most specific group with enough data."""
    corpus_group_id = F.lit(0).cast("long")
    vectors = materialize(features.select("cell", "language", "x").distinct())
    language_counts = vectors.groupBy("language").agg(F.count("*").alias("in_language"))
    cell_counts = vectors.groupBy("cell", "language").agg(F.count("*").alias("in_cell"))
    group_id = (
        F.when(F.col("in_cell") >= rules.min_group, F.col("cell"))
        .when(F.col("in_language") >= rules.min_group, F.col("language"))
        .otherwise(corpus_group_id)
    )
    cell_groups = materialize(
        join_lookup(cell_counts, language_counts, ["language"]).select(
            "cell", group_id.alias("group")
        )
    )
    candidate_points = vectors.select(
        F.explode(F.array("cell", "language", corpus_group_id)).alias("group"), "x"
    )
    points = Lookup.of(cell_groups.select("group").distinct()).join(
        candidate_points, ["group"], "left_semi"
    )
    fits = mcd.fit(materialize(points), list(FEATURES.values()), rules.support)
    return join_lookup(cell_groups, fits, ["group"]).drop("group")
