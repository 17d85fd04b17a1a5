"""Helpers for building small corpus tables in tests. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ipcensus.llm.tables import SCHEMAS
from tests.comparison import sort_rows

MIN_ID = -(2**63)

SYLLABLES = {
    "aa": "ka ki ku ta te to na ni mo ra ri su yo ha".split(),
    "bb": "schw erg ung lich ber ach pf ölz keit tz ür".split(),
    "cc": "ción ado que ñe lla os es ía mente rr gü".split(),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row_id row_digest doc spans kept runs cells cell x count score fingerprint component_id "
    "keeper edits item_ids host template region part key turns stream start length _lot"
).split()


def generate_prose(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        return word + rng.choices(["", ",", "."], [17, 1, 2])[0]

    return " ".join(generate_word() for _ in range(num_words)).capitalize()


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of the named corpus table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a two-partition corpus DataFrame with extra columns that collide with internal names."""
    df = spark.createDataFrame(make_arrow_table(table_name, rows)).repartition(2)
    return df.withColumns({column: F.lit("extra") for column in CLASHING_COLUMNS})


def make_document_rows(texts: Iterable[tuple]) -> list[tuple]:
    """Build full document rows from ``(id, text[, language[, source]])`` tuples."""
    padded_rows = [(*row, *("aa", "web")[len(row) - 2 :]) for row in texts]
    return [(*row, None if row[1] is None else len(row[1])) for row in padded_rows]


def make_documents(spark: SparkSession, texts: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from the tuples that :func:`make_document_rows` accepts."""
    return table(spark, "documents", make_document_rows(texts))


def edge_case_texts() -> list[tuple]:
    """Return null and empty texts, null and duplicate IDs, a duplicate row and a very long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "x"),
        (904, "née à 東京 🙂 \x00 İß"),
        (None, generate_prose(905, 80)),
        (None, generate_prose(906, 80)),
        (None, None, None, None),
        (907, generate_prose(907, 90)),
        (907, generate_prose(907, 90)),
        (908, generate_prose(908, 70)),
        (908, generate_prose(909, 70), None, None),
        (MIN_ID, generate_prose(910, 60)),
        (911, generate_prose(911, 40_000)),
    ]


def read_stored_columns(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in ``data_dir`` as row tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def query_documents(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the documents table in ``data_dir`` and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return sort_rows(connection.sql(sql).fetchall())
