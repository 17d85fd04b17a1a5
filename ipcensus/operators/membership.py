"""Approximate membership tests for pairs, with no false negatives.

Uses a blocked Bloom filter stored as a table of 64-bit words: each pair sets a few bits in a single
word. Building the filter is an aggregation and probing it is an equi-join on the word index, so it
can scale beyond one machine. It uses under three bytes per pair and has a false positive rate of
about 0.8%.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipcensus.operators.inventory import PAIR_KEYS
from ipcensus.workspace import materialize_with_count

PAIRS_PER_WORD = 5
BITS_PER_PAIR = 6

# Padding keeps chance collisions from inflating the false positive rate of very small filters.
_EXTRA_WORDS = 64
_WORDS_PER_FILE = 8_000_000


def _fingerprint() -> Column:
    return F.xxhash64(*PAIR_KEYS).alias("fingerprint")


def _word_index(num_words: int) -> Column:
    return F.pmod("fingerprint", F.lit(num_words)).alias("word_no")


def _bit_mask() -> Column:
    """Build the pair's bit mask, taking each bit position from six bits of a second hash."""
    second_hash = F.xxhash64("fingerprint")
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_PAIR):
        bit = F.shiftright(second_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def build_bloom_filter(pairs: DataFrame) -> DataFrame:
    """Return one row per non-zero word: ``word_no``, ``bits`` and the filter length in ``words``."""
    fingerprints, count = materialize_with_count(
        pairs.select(_fingerprint()).distinct()
    )
    num_words = math.ceil(count / PAIRS_PER_WORD) + _EXTRA_WORDS
    return (
        fingerprints.groupBy(_word_index(num_words))
        .agg(F.bit_or(_bit_mask()).alias("bits"))
        .withColumn("words", F.lit(num_words).cast("long"))
        .repartition(math.ceil(num_words / _WORDS_PER_FILE), "word_no")
        .sortWithinPartitions("word_no")
    )


def probe_bloom_filter(pairs: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_known``, which is false only for pairs that are definitely not in the filter."""
    length_row = bloom_filter.select("words").first()
    probes = pairs.withColumn("fingerprint", _fingerprint()).select(
        *pairs.columns,
        _word_index(length_row.words if length_row else 1),
        _bit_mask().alias("mask"),
    )
    might_contain = F.col("bits").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))
    return probes.join(bloom_filter, "word_no", "left").select(
        *pairs.columns, might_contain.alias("maybe_known")
    )
