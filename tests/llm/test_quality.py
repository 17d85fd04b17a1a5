"""Tests for text statistics, robust covariance estimation (MCD) and quality filtering."""

import numpy as np
import pyarrow as pa
import pytest

from ipcensus.llm import mcd, queries
from ipcensus.llm.quality import assess_quality, filter_by_quality
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import (
    make_documents,
    edge_case_texts,
    generate_prose,
    query_documents,
    read_stored_columns,
)


def pipe_delimited_text(seed):
    return generate_prose(seed, 100).replace(" ", " | ")


def test_edge_case_statistics_match_reference_sql(spark, odd_corpus_dir):
    rows = queries.quality_verdicts(spark, odd_corpus_dir).collect()
    expected = query_documents(queries.TEXT_STATISTICS_SQL, odd_corpus_dir)
    assert sort_rows(row[:7] for row in rows) == expected
    assert (1, 10, 10, 0, 1, 6, True) in expected
    assert all(row.kept != row.base_failed for row in rows)


def test_filter_decisions_agree_with_quality_labels(spark, data_dir):
    rows = queries.quality_verdicts(spark, data_dir).collect()
    assert sort_rows(row[:7] for row in rows) == query_documents(
        queries.TEXT_STATISTICS_SQL, data_dir
    )
    labels = dict(read_stored_columns(data_dir, "labels", "doc_id", "quality"))
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept for row in eval_rows if labels[row.doc_id]]) >= 0.99
    assert np.mean([row.kept for row in eval_rows if not labels[row.doc_id]]) <= 0.05


def test_detects_outliers_per_source(spark):
    rows = [(i, generate_prose(i, 100), "aa", "books") for i in range(40)]
    rows += [(100 + i, pipe_delimited_text(100 + i), "aa", "tables") for i in range(30)]
    # Duplicates of one outlier outnumber the valid "books" rows; the same text is an inlier in "tables".
    rows += [(200, pipe_delimited_text(200), "aa", "books")] * 60 + [
        (200, pipe_delimited_text(200), "aa", "tables")
    ]
    rows += [
        (201, generate_prose(201, 100), "aa", "tables"),
        (202, generate_prose(202, 100).upper(), "aa", "books"),
    ]
    # Sources with too few rows for a per-source fit.
    rows += [
        (300 + i, generate_prose(i, 100, "bb"), "bb", f"blog {i}") for i in range(25)
    ]
    rows += [(400, pipe_delimited_text(400), "bb", "alone"), *edge_case_texts()[:5]]
    docs_df = make_documents(spark, rows)
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted(filtered_df.select("doc_id", "source")) == [
        *[(i, "books") for i in range(40)],
        *[(100 + i, "tables") for i in range(30)],
        (200, "tables"),
        *[(300 + i, f"blog {i}") for i in range(25)],
    ]


def test_mcd_is_robust_to_outlier_masking(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    inliers = rng.multivariate_normal([5, -5], covariance, 4000)
    # These are not outliers in either coordinate alone, and are numerous enough to bias the classical estimate.
    outliers = rng.normal([7, -7], 0.3, (600, 2))
    points = np.vstack([inliers, outliers])
    points_df = spark.createDataFrame(
        pa.table({"group": [1] * len(points), "x": points.tolist()})
    )
    fit = mcd.fit(points_df, [0.01, 0.01], support=0.75).first()

    def squared_mahalanobis(center, precision):
        return np.einsum("ni,ij,nj->n", outliers - center, precision, outliers - center)

    precision = np.reshape(fit.precision, (2, 2))
    assert fit.center == pytest.approx([5, -5], abs=0.1)
    assert np.linalg.inv(precision) == pytest.approx(covariance, rel=0.35)
    threshold = mcd.chi_square_quantile(0.999, 2)
    assert squared_mahalanobis(fit.center, precision).min() > threshold
    assert (
        squared_mahalanobis(points.mean(axis=0), np.linalg.inv(np.cov(points.T))).max()
        < threshold
    )


@pytest.mark.parametrize(
    "share, degrees, limit", [(0.95, 1, 3.8415), (0.975, 6, 14.4494)]
)
def test_chi_square_quantiles(share, degrees, limit):
    assert mcd.chi_square_quantile(share, degrees) == pytest.approx(limit, abs=1e-4)


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(make_documents(spark, [])).count() == 0
