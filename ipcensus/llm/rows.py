"""Row keys and helpers for joining operator results back to a document table.

Operators require only ``doc_id`` and ``text``, and assume neither is non-null or unique. The join
key is the id plus a hash of the text; rows that match on both are treated identically. All other
columns are nested in a struct, so their names cannot collide with an operator's own columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = ["row_id", "row_digest"]
ROW_KEY_SCHEMA = "row_id bigint, row_digest bigint"


def null_to_empty(text: Column | str = "text") -> Column:
    """Replace null text with the empty string."""
    return F.coalesce(text, F.lit(""))


def row_key() -> list[Column]:
    """Return the :data:`ROW_KEY` columns for a document table. They are never null."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(0)).alias("row_id"),
        F.xxhash64(doc_id.isNull(), null_to_empty()).alias("row_digest"),
    ]


def to_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Select each row's key and its ``text`` as UTF-8 bytes."""
    return docs.select(*row_key(), null_to_empty().cast("binary").alias("text"))


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Nest each row in a ``doc`` struct and join it to ``findings`` on the row key.

    ``findings`` must be materialized and have at most one row per key. It grows with the corpus, so
    it is never broadcast. The join is the only shuffle here, which lets adaptive query execution
    (AQE) split skewed keys.
    """
    keyed_docs = docs.select(*row_key(), F.struct("*").alias("doc"))
    return keyed_docs.join(findings.hint("merge"), ROW_KEY, how)


def replace_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten ``doc`` with its text replaced, updating any ``n_chars`` where the text changed."""
    df = df.select("doc", text.alias("text"))
    doc = F.col("doc").withField("text", F.col("text"))
    doc_schema = df.schema["doc"].dataType
    if "n_chars" in doc_schema.names:
        is_changed = F.col("text") != F.col("doc.text")
        new_length = F.length("text").cast(doc_schema["n_chars"].dataType)
        doc = doc.withField(
            "n_chars", F.when(is_changed, new_length).otherwise(F.col("doc.n_chars"))
        )
    return df.select(doc.alias("doc")).select("doc.*")
