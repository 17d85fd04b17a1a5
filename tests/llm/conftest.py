"""Fixtures for the smallest shared dataset and an edge-case corpus."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.llm.corpus import make_arrow_table, make_document_rows, edge_case_texts


@pytest.fixture(scope="session")
def small_dir(data_dir: str) -> str:
    return str(Path(data_dir).with_name("sf0.001"))


@pytest.fixture(scope="session")
def odd_corpus_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    repetitive_texts = [
        (1, "a b c a b c d\n \n \nx\nx\nx\r"),
        (2, "a a a a"),
        (3, "a a a"),
        (4, "<#> $"),
    ]
    rows = make_document_rows([*edge_case_texts(), *repetitive_texts])
    pq.write_table(
        make_arrow_table("documents", rows), corpus_dir / "documents.parquet"
    )
    return str(corpus_dir)
