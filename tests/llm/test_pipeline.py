"""End-to-end tests that the packed sequences reflect every pipeline stage."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ipcensus.llm import queries
from ipcensus.llm.tables import read_table
from ipcensus.llm.tokenizing import load_tokenizer
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    MIN_ID,
    make_arrow_table,
    make_document_rows,
    edge_case_texts,
    generate_prose,
)


def write_corpus(corpus_dir, texts, benchmark_items):
    docs_table = make_arrow_table("documents", make_document_rows(texts))
    for name in CLASHING_COLUMNS:
        docs_table = docs_table.append_column(name, pa.repeat("extra", len(docs_table)))
    pq.write_table(docs_table, corpus_dir / "documents.parquet")
    pq.write_table(
        make_arrow_table("benchmark", benchmark_items), corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


def test_packs_only_clean_text(spark, tmp_path):
    benchmark_item = generate_prose(100, 30)
    repeated_passage = generate_prose(101, 60)
    clean_texts = {i: generate_prose(i, 150) for i in range(30)} | {
        None: generate_prose(30, 99),
        31: generate_prose(31, 9000),
    }
    texts = [
        *clean_texts.items(),
        (40, None, None, None),
        (41, ""),
        (42, generate_prose(42, 100).replace(" ", "### ")),
        (1, clean_texts[1]),
        (43, f"{clean_texts[31]} more"),
        (44, f"{generate_prose(44, 100)} {benchmark_item}"),
        (50, f"{generate_prose(50, 200)}0{repeated_passage}0"),
        (51, f"{generate_prose(51, 200)}1{repeated_passage}1"),
    ]
    clean_texts |= {
        50: f"{generate_prose(50, 200)}00",
        51: f"{generate_prose(51, 200)}11",
    }
    pieces_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, texts, [(1, benchmark_item)])
    )
    ids_by_doc = {}
    for piece in pieces_df.orderBy("start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = load_tokenizer(queries.PACKING_TOKENIZER)
    assert ids_by_doc.keys() == clean_texts.keys()
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 2] for doc_id, text in clean_texts.items()
    }


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.drop_outliers, [None, None, MIN_ID, 907, 907, 908, 908, 911]),
        (
            corpus_pipeline.drop_near_duplicates,
            [None, None, MIN_ID, 900, 903, 904, 907, 908, 908, 911],
        ),
        (corpus_pipeline.cut_repeats, [row[0] for row in edge_case_texts()]),
        (
            corpus_pipeline.drop_contaminated,
            [row[0] for row in edge_case_texts() if row[0] != 907],
        ),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, stage, kept):
    corpus_dir = write_corpus(
        tmp_path, edge_case_texts(), [(None, None), (1, generate_prose(907, 40))]
    )
    docs_df = read_table(spark, corpus_dir, "documents")
    result_df = stage(spark, docs_df, corpus_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(kept)


def test_empty_inputs_return_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).count() == 0
