"""Impute missing event rates.

The rate is roughly the event count divided by the export interval. The interval varies by
environment, so one slope is fitted per environment.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipcensus.operators.joins import join_lookup
from ipcensus.sources.feed import filter_log_rows, deduplicate_records


def fit_slopes(records: DataFrame) -> DataFrame:
    """Fit a least-squares ``slope`` of rate on count per environment, with no intercept."""
    count = F.col("event_count")
    rate = F.col("events_per_second")
    # Cast to double because products of counts overflow 64-bit integers.
    x = count.cast("double")
    return (
        filter_log_rows(deduplicate_records(records.where((count > 0) & (rate >= 0))))
        .groupBy("environment")
        .agg((F.sum(x * rate) / F.sum(x * x)).alias("slope"))
    )


def fill_missing_rates(records: DataFrame, slopes: DataFrame) -> DataFrame:
    """Return the records that have a count but no rate, with an ``estimated_rate`` column."""
    missing_rate = records.where(
        F.col("events_per_second").isNull() & (F.col("event_count") >= 0)
    )
    joined = join_lookup(
        deduplicate_records(filter_log_rows(missing_rate)),
        slopes,
        ["environment"],
        "left",
    )
    return joined.select(
        "file_path",
        "written_at",
        "record_no",
        "environment",
        "event_count",
        (F.col("slope") * F.col("event_count")).alias("estimated_rate"),
    )
