"""Preprocessing pipeline from raw documents to packed training sequences.

Every stage is a function of ``(spark, docs, sf_dir)``. All stages except the last preserve the
input columns, including any extra ones. Each stage accepts nulls in any column, empty and very
long texts, duplicate rows and empty tables; its docstring describes how they are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from ipcensus.llm import decontamination, quality, simhash, suffix_dedup
from ipcensus.llm.queries import pack_corpus
from ipcensus.llm.tables import read_table
from ipcensus.workspace import materialized, release


def drop_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality texts. Duplicate rows are kept or dropped together."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the row with the smallest id (nulls last)."""
    return simhash.remove_near_duplicates(docs, shingle_words=4, max_bits=4)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings. No rows are dropped, and null texts stay null."""
    return suffix_dedup.strip_repeats_from_text(docs, min_bytes=200)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are kept."""
    return decontamination.without_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4096-token sequences. A null or empty text yields only the EOS token."""
    return pack_corpus(docs)


STAGES = [
    ("quality_rules", drop_outliers),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the packed segments with their token ids.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the
    next stage has consumed it.
    """
    docs = source_df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = materialized(stage)(spark, docs, sf_dir)
        if previous_df is not source_df:
            release(previous_df)
    return docs
