"""Rank log files by how far they deviate from their environment's baseline.

Each file is described by a few features. The baseline is each feature's median and spread across
the environment's files, both of which are robust to outliers. Features of small files are noisy, so
deviations are also scaled by the sampling error; this keeps a three-record file from ranking first
because of a single invalid record.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipcensus.functions import addresses
from ipcensus.operators.joins import join_lookup
from ipcensus.operators.ordering import with_row_number
from ipcensus.operators.slices import (
    repartition_into_slices,
    surrogate_key_id,
    deduplicate_across_slices,
)
from ipcensus.sinks.table import overwrite_table
from ipcensus.sources.feed import RECORD_KEYS, filter_log_rows
from ipcensus.workspace import materialize

# Feature name -> (minimum standard deviation between files, per-record standard deviation).
FEATURE_SPECS = {
    "invalid_share": (0.03, 0.5),
    "foreign_share": (0.03, 0.5),
    "top_address_share": (0.05, 0.5),
    "bad_count_share": (0.03, 0.5),
    "mean_log_count": (0.25, 3.0),
    "log_records": (0.75, 0.0),
}

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

_FILE_KEYS = ["file_path", "environment"]


def compute_file_features(records: DataFrame) -> DataFrame:
    """Compute the ``records`` count and the features of each log file.

    An address is foreign if most of the files containing its /24 belong to another environment.
    A count is bad if it is null or negative.
    """
    slices = materialize(_aggregate_slices(records))
    subnets = slices.select("file_id", "environment", F.inline("subnets"))
    foreign_counts = (
        join_lookup(subnets, _subnet_majority_environments(subnets), ["subnet"])
        .where(F.col("home") != F.col("environment"))
        .groupBy("file_id")
        .agg(F.sum("records").alias("foreign"))
    )
    record_count = F.col("records")
    return (
        slices.groupBy("file_id", *_FILE_KEYS)
        .agg(*_total_aggregates())
        .join(foreign_counts.hint("merge"), "file_id", "left")
        .select(
            *_FILE_KEYS,
            record_count,
            (F.col("invalid") / record_count).alias("invalid_share"),
            (F.coalesce("foreign", F.lit(0)) / record_count).alias("foreign_share"),
            ((F.col("top_address") - 1) / record_count).alias("top_address_share"),
            (1 - F.col("counts") / record_count).alias("bad_count_share"),
            F.try_divide("log_counts", "counts").alias("mean_log_count"),
            F.log(record_count).alias("log_records"),
        )
    )


def _total_aggregates() -> list[Column]:
    sums = [
        F.sum(name).alias(name)
        for name in ("records", "invalid", "counts", "log_counts")
    ]
    return [*sums, F.max("top_address").alias("top_address")]


def _aggregate_slices(records: DataFrame) -> DataFrame:
    """Aggregate to one row per log slice, with totals and per-subnet record counts in ``subnets``."""
    count = F.col("event_count")
    subnet = addresses.network_address(addresses.ip_to_long("source_ip"), 24)
    has_subnet = F.col("subnet").isNotNull()
    subnets = F.collect_list(F.when(has_subnet, F.struct("subnet", "records")))
    slices = (
        repartition_into_slices(
            records.select(*RECORD_KEYS), "file_path", ["source_ip"]
        )
        .distinct()
        .groupBy("file_path", "slice", "cut_id", "source_ip")
        .agg(
            F.count("*").alias("records"),
            F.count_if(count >= 0).alias("counts"),
            F.sum(F.log1p(F.when(count >= 0, count))).alias("log_counts"),
        )
        .withColumn("subnet", F.when(addresses.is_valid("source_ip"), subnet))
        .withColumn("invalid", F.when(has_subnet, 0).otherwise(F.col("records")))
        .withColumn("top_address", F.col("records"))
        .groupBy("file_path", "slice", "cut_id", "subnet")
        .agg(*_total_aggregates())
        .groupBy("file_path", "slice", "cut_id")
        .agg(*_total_aggregates(), subnets.alias("subnets"))
    )
    return filter_log_rows(slices).withColumn("file_id", surrogate_key_id())


def _subnet_majority_environments(subnets: DataFrame) -> DataFrame:
    file_count = F.col("count")
    return (
        deduplicate_across_slices(subnets.drop("records"), "file_id")
        .groupBy("subnet", F.col("environment").alias("home"))
        .count()
        .withColumn("all_files", F.sum(file_count).over(Window.partitionBy("subnet")))
        .where((file_count > 1) & (file_count * 2 > F.col("all_files")))
        .select("subnet", "home")
    )


def fit_baselines(features: DataFrame) -> DataFrame:
    """Compute each feature's median (``center``) and IQR-based ``spread`` per environment."""

    def compute_baseline(feature: str) -> Column:
        quartiles = F.percentile_approx(feature, [0.25, 0.5, 0.75])
        spread = F.greatest(
            (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV,
            F.lit(FEATURE_SPECS[feature][0]),
        )
        return F.struct(quartiles[1].alias("center"), spread.alias("spread"))

    baselines = [
        compute_baseline(feature).alias(f"usual_{feature}") for feature in FEATURE_SPECS
    ]
    return features.groupBy("environment").agg(*baselines)


def with_anomaly_score(features: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add ``score``, the L2 norm of the z-scores, and ``main_trait``, the top contributing feature."""

    def compute_deviation(feature: str) -> Column:
        baseline = F.col(f"usual_{feature}")
        scale = F.hypot(
            baseline["spread"], FEATURE_SPECS[feature][1] / F.sqrt("records")
        )
        abs_z_score = F.coalesce(
            F.abs(F.col(feature) - baseline["center"]) / scale, F.lit(0.0)
        )
        return F.struct(abs_z_score.alias("size"), F.lit(feature).alias("trait"))

    sum_of_squares = sum(
        F.pow(F.col("deviations")[i]["size"], 2) for i in range(len(FEATURE_SPECS))
    )
    return (
        join_lookup(features, baselines, ["environment"])
        .withColumn("deviations", F.array(*map(compute_deviation, FEATURE_SPECS)))
        .select(
            *features.columns,
            F.sqrt(sum_of_squares).alias("score"),
            F.array_max("deviations")["trait"].alias("main_trait"),
        )
    )


def rank_anomalous_files(records: DataFrame, baseline_table: str) -> DataFrame:
    """Fit and store the baselines, then rank log files (``place``) by descending anomaly score."""
    features = materialize(compute_file_features(records))
    scored = with_anomaly_score(
        features, overwrite_table(fit_baselines(features), baseline_table)
    )
    ranked = with_row_number(scored, [F.desc("score"), "file_path"], "place")
    return ranked.select(
        "place", *_FILE_KEYS, "score", "main_trait", "records", *FEATURE_SPECS
    )
