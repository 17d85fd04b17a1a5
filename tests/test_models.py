"""Tests that evaluate the models on held-out data or against reference computations."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ipcensus.models import attribution, forecast, profiles, returns, unusual_files
from ipcensus.queries import learning
from ipcensus.queries.learning import TRAINING_CUTOFF
from ipcensus.sinks.table import Table
from ipcensus.sources import feed
from tests.comparison import query_feed, sort_rows, collect_sorted
from tests.samples import make_timestamp, make_df, make_record

CUTOFF = f"DATE '{TRAINING_CUTOFF.date()}'"


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_attribution_is_accurate_on_held_out_files(spark, data_dir):
    files = query_feed(
        f"""SELECT file_path, environment, count(DISTINCT source_ip),
                   environment NOTNULL AND min(written_at) < {CUTOFF} FROM feed GROUP BY 1, 2""",
        data_dir,
    )
    rows = collect_sorted(learning.attribute_misnamed_files(spark, data_dir))
    assert [row[:2] for row in rows] == sort_rows(
        file[:2] for file in files if not file[3]
    )
    assert all(0 < confidence <= 1 for *_, confidence in rows)

    labels = {environment for _, environment, _, is_training in files if is_training}
    eval_paths = {
        path
        for path, environment, size, _ in files
        if size >= 20 and environment in labels
    }
    is_correct = [
        label == predicted for path, label, predicted, _ in rows if path in eval_paths
    ]
    assert len(is_correct) >= 50 and np.mean(is_correct) >= 0.9


def test_attribution_ignores_path_and_always_predicts_once_trained(spark, tmp_path):
    networks = {"A b 1": 1, "A b 2": 1, "C d": 2}
    training = [
        make_record(f"{name}.csv", f"10.{network}.0.1")
        for name, network in networks.items()
    ]
    held_out = [
        make_record("A b 3.csv", "10.2.0.7", make_timestamp(9)),
        make_record("blank", None),
    ]
    for records, expected in (
        (training + held_out, ["C d", "A b"]),
        (held_out, [None, None]),
    ):
        records_df = make_df(spark, "log_records", records)
        result_df = attribution.attribute_files(
            records_df, make_timestamp(5), str(tmp_path)
        )
        assert [row[2] for row in collect_sorted(result_df)] == expected


def test_clusters_are_compact_and_use_expected_features(spark, tmp_path, folder):
    result_df = profiles.cluster_addresses(
        feed.read_sightings(spark, folder), str(tmp_path)
    )
    rows = collect_sorted(result_df)
    expected = query_feed(
        """SELECT source_ip, ln(1 + count(DISTINCT log_date)), ln(1 + count(DISTINCT environment)),
                  ln(1 + greatest(max(event_count), 0)) FROM sightings GROUP BY 1 ORDER BY 1""",
        folder,
    )
    points = np.array([row[1:4] for row in rows])
    clusters = np.array([row[4] for row in rows])
    assert [row[0] for row in rows] == [row[0] for row in expected]
    assert np.allclose(points, [row[1:] for row in expected])
    assert (
        set(clusters) == set(range(5))
        and Table(spark, str(tmp_path)).read().count() == 5
    )

    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.97
    quintiles = np.array_split(points[points[:, 2].argsort(kind="stable")], 5)
    baseline_inertia = sum(
        len(quintile) * quintile.var(axis=0).sum() for quintile in quintiles
    )
    assert ((points - centroids[clusters]) ** 2).sum() <= baseline_inertia


def test_clustering_handles_fewer_addresses_than_clusters(spark, tmp_path):
    records_df = make_df(
        spark, "log_records", [make_record("A b.csv", "10.0.0.1", count=None)]
    )
    (row,) = collect_sorted(
        profiles.cluster_addresses(feed.filter_sightings(records_df), str(tmp_path))
    )
    assert row[1:] == pytest.approx((math.log(2), math.log(2), 0, 0))


def roc_auc(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    positives = np.array(labels)
    return (ranks[positives].mean() - (positives.sum() + 1) / 2) / (~positives).sum()


def test_return_model_auc_is_comparable_to_active_days_baseline(spark, folder):
    expected = query_feed(
        f"""SELECT source_ip, environment,
                   bool_or(written_at >= {CUTOFF} AND written_at < {CUTOFF} + 14),
                   count(DISTINCT log_date) FILTER (written_at < {CUTOFF}) AS days
            FROM sightings GROUP BY 1, 2 HAVING days > 0 ORDER BY 1, 2""",
        folder,
    )
    rows = collect_sorted(learning.predict_pair_return(spark, folder))
    assert [(*row[:2], row[3]) for row in rows] == [row[:3] for row in expected]
    probabilities = [row[2] for row in rows]
    labels = [row[3] for row in rows]
    assert all(0 <= probability <= 1 for probability in probabilities)
    if min(labels.count(True), labels.count(False)) >= 200:
        baseline_auc = roc_auc([row[3] for row in expected], labels)
        assert roc_auc(probabilities, labels) >= baseline_auc - 0.01


def test_return_probabilities_do_not_leak_future_data(spark, tmp_path, odd_dir):
    sightings_df = feed.read_sightings(spark, odd_dir)
    with_future, without_future = (
        [
            row[2]
            for row in collect_sorted(
                returns.predict_returns(df, TRAINING_CUTOFF, str(tmp_path))
            )
        ]
        for df in (
            sightings_df,
            sightings_df.where(F.col("written_at") < TRAINING_CUTOFF),
        )
    )
    assert with_future == pytest.approx(without_future)


def test_forecast_matches_least_squares_fit(spark, folder):
    counts_sql = "SELECT environment, log_date, count(DISTINCT source_ip) FROM sightings GROUP BY ALL"
    counts = {row[:2]: row[2] for row in query_feed(counts_sql, folder)}
    first_day = min(day for _, day in counts)
    last_day = max(day for _, day in counts)
    days = [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 8)
    ]
    design_matrix = np.array(
        [[1, offset, day.weekday() >= 5] for offset, day in enumerate(days)], float
    )
    expected = {}
    for environment in {environment for environment, _ in counts}:
        history = [counts.get((environment, day), 0) for day in days[:-7]]
        fitted = design_matrix[-7:] @ np.linalg.lstsq(design_matrix[:-7], history)[0]
        expected |= {
            (environment, day): max(value, 0) for day, value in zip(days[-7:], fitted)
        }
    rows = collect_sorted(learning.forecast_active_addresses(spark, folder))
    assert {row[:2]: row[2] for row in rows} == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("last_day, has_forecast", [(12, False), (13, True)])
def test_forecast_requires_fourteen_days_of_history(spark, last_day, has_forecast):
    records = [
        make_record("A b.csv", "10.0.0.1", make_timestamp(day)) for day in (0, last_day)
    ]
    sightings_df = feed.filter_sightings(make_df(spark, "log_records", records))
    result_df = forecast.forecast_active_addresses(sightings_df)
    assert [row[2] is not None for row in collect_sorted(result_df)] == [
        has_forecast
    ] * 7


def test_injected_anomalies_rank_highest_with_expected_feature(spark, tmp_path):
    rng = random.Random(6)

    def make_file_records(
        path: str, ip_template: str, size: int = 60, scale: int = 1
    ) -> list[tuple]:
        draws = [(rng.randrange(200), rng.randrange(1, 999)) for _ in range(size)]
        return [
            make_record(
                path, ip_template.format(host), count=scale * count, number=record_no
            )
            for record_no, (host, count) in enumerate(draws)
        ]

    records = make_file_records("A b tiny.csv", "nobody", size=1)
    for part_id in range(30):
        records += make_file_records(
            f"A b {part_id}.csv", "10.1.0.{}", size=rng.randrange(20, 90)
        )
        records += make_file_records(f"C d {part_id}.csv", "10.2.0.{}", scale=10**6)
    records += make_file_records("A b foreign_share.csv", "10.2.0.{}")
    records += make_file_records("A b invalid_share.csv", "host-{}")
    records += make_file_records("A b top_address_share.csv", "10.1.0.7")
    records += make_file_records("A b mean_log_count.csv", "10.1.0.{}", scale=10**6)
    records += make_file_records("A b bad_count_share.csv", "10.1.0.{}", scale=-1)

    records_df = make_df(spark, "log_records", records)
    ranked = collect_sorted(
        unusual_files.rank_anomalous_files(records_df, str(tmp_path))
    )
    assert [row[0] for row in ranked] == list(range(1, 67))
    assert all(
        path == f"A b {feature}.csv" for _, path, _, _, feature, *_ in ranked[:5]
    )


def test_all_log_files_are_ranked_and_corrupted_files_reach_top_ten(
    spark, tmp_path, data_dir
):
    ranked = sorted(learning.score_unusual_files(spark, data_dir).collect())
    log_paths = query_feed(
        "SELECT DISTINCT file_path FROM feed WHERE environment NOTNULL", data_dir
    )
    assert sorted((row.file_path,) for row in ranked) == sorted(log_paths)
    assert [row.place for row in ranked] == list(range(1, len(log_paths) + 1))
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )

    # Deliberately corrupt the files with the lowest anomaly scores.
    normal_paths = [row.file_path for row in ranked if row.records >= 50][-3:]
    corrupted_ip = F.when(
        F.col("file_path").isin(normal_paths), F.concat(F.lit("x"), "source_ip")
    )
    records_df = feed.read_table(spark, data_dir, "log_records")
    corrupted_df = records_df.withColumn(
        "source_ip", F.coalesce(corrupted_ip, "source_ip")
    )
    top_df = unusual_files.rank_anomalous_files(corrupted_df, str(tmp_path)).where(
        "place <= 10"
    )
    assert set(normal_paths) <= {row.file_path for row in top_df.collect()}
