"""Learn a weighted lexicon of insulting words and stems from labelled documents.

A document is modelled as toxic if any of its words is used as an insult (noisy-OR). Counts over a
sample select the candidate entries in each toxic text, and expectation maximization assigns
responsibility among them. A rare word that only co-occurs with an insult has its weight decay
towards zero, and a word that also appears in non-toxic texts ends up too weak to flag a text alone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipcensus.llm import abuse_grammar as grammar
from ipcensus.llm.sampling import sample_per_class
from ipcensus.operators.joins import join_lookup
from ipcensus.workspace import materialize, short_lived_results

EXAMPLES_PER_LABEL = 10_000

# Smoothing pseudo-count per entry. It counts as non-toxic unless the entry is a known insult.
_PRIOR_COUNT = 3
_EM_ITERATIONS = 4
# The probability that a text is toxic for a reason that no entry explains.
_BACKGROUND_PROBABILITY = 0.01
_MIN_PROBABILITY = 0.2


def known_insults() -> dict[str, float]:
    """Return the built-in insults and their weights, for use when no labels are available."""
    return dict.fromkeys(grammar.INSULTS.split(), grammar.INSULT_WEIGHT)


def learn_insults(
    docs: DataFrame, labels: DataFrame, examples_per_label: int = EXAMPLES_PER_LABEL
) -> dict[str, float]:
    """Learn insulting words and stems, and return them with their weights for the grammar.

    At most ``examples_per_label`` documents are sampled per class, which also bounds the result
    size. Labels with a null ``doc_id`` or ``toxic`` are ignored, conflicting labels resolve to
    toxic, and texts are deduplicated. Without labels, the result equals :func:`known_insults`.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    with short_lived_results():
        doc_labels = materialize(doc_labels)
        # Weight each class by its inverse sampling rate to correct for downsampling.
        class_counts = dict(doc_labels.groupBy("toxic").count().collect())
        toxic_scale, harmless_scale = (
            max(1, class_counts.get(label, 0) / examples_per_label)
            for label in (True, False)
        )
        sampled = sample_per_class(
            doc_labels, "toxic", F.xxhash64("doc_id"), examples_per_label
        )
        examples = materialize(
            join_lookup(docs.select("doc_id", "text"), sampled, ["doc_id"])
            .select("toxic", "text")
            .distinct()
            .select(
                "toxic",
                F.xxhash64("text").alias("example"),
                _distinct_words().alias("words"),
            )
        )
        entries = materialize(_count_entries(examples, harmless_scale / toxic_scale))
        known_weights = dict(
            entries.where("prior > 0").select("entry", "share").collect()
        )
        features = materialize(
            _select_best_entries(examples.where("toxic"), entries.where("share > 0.5"))
        )
        learned_weights = dict(sorted(_fit_entry_weights(features).collect()))
    return known_insults() | known_weights | learned_weights


def _distinct_words() -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0))


def _explode_word_and_stems(word: Column) -> Column:
    """Generate one ``entry`` row for the word and one for each of its stems."""
    stems = [
        F.when(
            F.length(word) >= length,
            F.concat(word.substr(1, length), F.lit(grammar.STEM_MARK)),
        )
        for length in grammar.STEM_LENGTHS
    ]
    return F.explode(F.array(word, *stems)).alias("entry")


def _count_entries(examples: DataFrame, harmless_scale: float) -> DataFrame:
    """Compute each entry's ``toxic`` and ``harmless`` counts and its smoothed toxic ``share``."""
    is_known = F.col("entry").isin(list(known_insults()))
    return (
        examples.select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("harmless"),
        )
        .select(_explode_word_and_stems(F.col("word")), "toxic", "harmless")
        .dropna()
        .groupBy("entry")
        .agg(
            F.sum("toxic").alias("toxic"),
            (F.sum("harmless") * harmless_scale).alias("harmless"),
        )
        .withColumn(
            "prior", F.when(is_known, _PRIOR_COUNT * grammar.INSULT_WEIGHT).otherwise(0)
        )
        .withColumn(
            "share", F.expr(f"(toxic + prior) / (toxic + harmless + {_PRIOR_COUNT})")
        )
    )


def _select_best_entries(toxic_examples: DataFrame, candidates: DataFrame) -> DataFrame:
    """Select the top-scoring entry for each word in each text, preferring whole words on ties."""
    entry = F.col("entry")
    score = F.col("toxic") - 2 * F.col("harmless")
    is_word = ~entry.endswith(grammar.STEM_MARK)
    rank_key = F.struct(score, is_word, F.length(entry), entry, "harmless", "prior")
    words = toxic_examples.select("example", F.explode("words").alias("word"))
    return (
        join_lookup(
            words.select("*", _explode_word_and_stems(F.col("word"))),
            candidates,
            ["entry"],
        )
        .groupBy("example", "word")
        .agg(F.max(rank_key).alias("merit"))
        .select("example", "merit.entry", "merit.harmless", "merit.prior")
    )


def _fit_entry_weights(features: DataFrame) -> DataFrame:
    """Fit a ``weight`` per ``entry`` with EM, keeping known and sufficiently probable insults."""
    prob = F.col("chance")
    no_insult_prob = F.exp(
        _exact_sum(F.log1p(-prob)).over(Window.partitionBy("example"))
    )
    responsibility = prob / (1 - (1 - _BACKGROUND_PROBABILITY) * no_insult_prob)
    estimates = _estimate_probabilities(features, F.lit(1.0))
    for _ in range(_EM_ITERATIONS):
        estimates = _estimate_probabilities(
            join_lookup(features, estimates.select("entry", "chance"), ["entry"]),
            responsibility,
        )
    # The probabilities apply to a word in any clause, so undo the grammar's no-target discount.
    weight = F.least(prob / grammar.NO_TARGET_WEIGHTS["!insult"], F.lit(1.0))
    should_keep = (prob > _MIN_PROBABILITY) | (F.col("prior") > 0)
    return estimates.where(should_keep).select("entry", weight.alias("weight"))


def _estimate_probabilities(features: DataFrame, responsibility: Column) -> DataFrame:
    """Estimate each entry's insult probability, ``chance``, from its responsibilities (M-step)."""
    total_count = F.count("*") + F.col("harmless") + _PRIOR_COUNT
    return materialize(
        features.withColumn("blame", responsibility)
        .groupBy("entry", "harmless", "prior")
        .agg(
            ((_exact_sum(F.col("blame")) + F.col("prior")) / total_count).alias(
                "chance"
            )
        )
    )


def _exact_sum(value: Column) -> Column:
    """Sum as decimals, so that the weights do not depend on row order or partitioning."""
    return F.sum(value.cast("decimal(28, 18)"))
