"""Queries that run each corpus operator on its full table, given ``(spark, data_dir)``.

Texts and token ids are reported as digests, so that two runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ipcensus.llm import (
    chat,
    chat_audit,
    decontamination,
    insults,
    language,
    packing,
    quality,
    simhash,
    substring_dedup,
    suffix_dedup,
    toxicity,
    wrappers,
)
from ipcensus.llm.offset_codecs import load_ranks
from ipcensus.llm.sampling import is_held_out
from ipcensus.llm.tables import read_table
from ipcensus.llm.tokenizing import load_tokenizer

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
# Byte-level, so that token ids decode losslessly to the original text.
CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality verdict within its language and source."""
    return quality.assess_quality(read_table(spark, data_dir, "documents"))


# DuckDB reference query for the columns of quality_verdicts that do not depend on the fit.
TEXT_STATISTICS_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT row, place, [word, lead(word) OVER text, lead(word, 2) OVER text] AS three
    FROM words WINDOW text AS (PARTITION BY row ORDER BY place)
), repeats AS (
    SELECT row, count(DISTINCT place + shift) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row, three) > 1), range(3) AS s(shift)
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (row)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, using insults learned from the training split's labels."""
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return toxicity.score_toxicity(
        docs, insults.learn_insults(docs, train_labels)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("matches").alias("n_clauses"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations with the default template and return their audit digests."""
    tokenizer = load_ranks(CHAT_TOKENIZER)
    return chat_audit.audit_conversations(
        chat.format_conversations(turns, tokenizer), tokenizer
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once."""
    return suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word windows that occur in earlier documents."""
    return substring_dedup.remove_repeated_windows(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        _total_length("spans").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


REPEATED_WORDS_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS row, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row, doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM docs
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS fifty
    FROM words
), starts AS (
    SELECT *, place + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY fifty) AS is_copy
    FROM windows
), marked AS (
    SELECT *, coalesce(bool_or(is_copy) OVER (
        PARTITION BY row ORDER BY place ROWS 49 PRECEDING), false) AS is_removed
    FROM starts
), totals AS (
    SELECT row, count(*) FILTER (is_removed) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed) AS kept
    FROM marked GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM docs LEFT JOIN totals USING (row)
"""


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    train_docs = docs.where(F.col("doc_id").isNotNull() & ~is_held_out())
    return language.identify_languages(
        docs, language.train_language_model(train_docs)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def pack_corpus(docs: DataFrame) -> DataFrame:
    """Pack documents with the corpus tokenizer, and add a checksum of each piece's ``ids``."""
    pieces = packing.pack_documents(
        docs, load_tokenizer(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_corpus(read_table(spark, data_dir, "documents")).drop("ids")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    texts = wrappers.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and report the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def _total_length(spans_col: str) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans_col, zero, lambda acc, span: acc + span["end"] - span["start"]
    )
