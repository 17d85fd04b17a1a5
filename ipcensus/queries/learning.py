"""Queries that train models on the feed and run inference."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ipcensus.models import (
    attribution,
    forecast,
    profiles,
    rates,
    returns,
    unusual_files,
)
from ipcensus.queries.sql_views import FEED_CTES
from ipcensus.sources.feed import read_sightings
from ipcensus.sources.tables import read_table
from ipcensus.workspace import new_workspace

# Models are trained on records written before this timestamp and evaluated on later records.
TRAINING_CUTOFF = datetime(2025, 4, 14, tzinfo=UTC)


def _new_model_table_path(spark: SparkSession) -> str:
    return new_workspace(spark, "learning").path("model")


def attribute_misnamed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the environment of misnamed files and recent files using only their addresses."""
    records = read_table(spark, data_dir, "log_records")
    return attribution.attribute_files(
        records, TRAINING_CUTOFF, _new_model_table_path(spark)
    )


def cluster_address_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses into five clusters by behavior."""
    return profiles.cluster_addresses(
        read_sightings(spark, data_dir), _new_model_table_path(spark)
    )


def predict_pair_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pair's probability of reappearing within two weeks, with the actual outcome."""
    sightings = read_sightings(spark, data_dir)
    return returns.predict_returns(
        sightings, TRAINING_CUTOFF, _new_model_table_path(spark)
    )


def forecast_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily active addresses per environment for the next week."""
    return forecast.forecast_active_addresses(read_sightings(spark, data_dir))


def fill_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the rate for each record that has an event count but no rate."""
    records = read_table(spark, data_dir, "log_records")
    return rates.fill_missing_rates(records, rates.fit_slopes(records))


FILL_MISSING_RATES_SQL = f"""
WITH {FEED_CTES},
counted AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM logs),
slopes AS (
    SELECT environment,
           sum(event_count::DOUBLE * events_per_second) / sum(event_count::DOUBLE ** 2) AS slope
    FROM counted WHERE event_count > 0 AND events_per_second >= 0 GROUP BY ALL)
SELECT file_path, written_at, record_no, environment, event_count,
       slope * event_count AS estimated_rate
FROM counted LEFT JOIN slopes USING (environment)
WHERE events_per_second IS NULL AND event_count >= 0"""


def score_unusual_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all log files by anomaly score relative to their environment's typical files."""
    records = read_table(spark, data_dir, "log_records")
    return unusual_files.rank_anomalous_files(records, _new_model_table_path(spark))
