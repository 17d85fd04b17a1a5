"""Predict a file's environment from the IP addresses it contains.

Hosts stay in one environment and occupy dense address ranges, so an address, its /24 and its /16
are all features. The model is a table that maps each feature to the most common environment among
the training files that have it. A feature's vote is weighted by the square of that environment's
share, so a feature unique to one environment outweighs a gateway that appears everywhere.
Prediction is then a lookup whose cost does not grow with the number of environments. Votes are
integers, which keeps predictions deterministic.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipcensus.functions import addresses, names
from ipcensus.operators.joins import join_lookup
from ipcensus.operators.slices import (
    repartition_into_slices,
    surrogate_key_id,
    deduplicate_across_slices,
)
from ipcensus.sinks.table import overwrite_table
from ipcensus.workspace import materialize

# Maximum votes per feature, by prefix length. Every file has the /0 feature, whose small vote for
# the most common environment is a fallback for when none of the file's networks are in the model.
VOTES_BY_PREFIX_LENGTH = {
    32: 4_000_000_000,
    24: 2_000_000_000,
    16: 1_000_000_000,
    0: 1_000_000,
}

_FEATURE_KEY = ["prefix_length", "network_number"]


def file_addresses(records: DataFrame) -> DataFrame:
    """Return each file's ``file_id``, start time (``begun_at``) and ``ip_numbers``, per slice."""
    ip_number = F.when(
        addresses.is_valid("source_ip"), addresses.ip_to_long("source_ip")
    )
    file_ips = records.select("file_path", "written_at", ip_number.alias("ip_number"))
    return materialize(
        repartition_into_slices(
            file_ips, "file_path", ["ip_number"], begun_at=F.min("written_at")
        )
        .groupBy("file_path", "slice", "cut_id")
        .agg(
            F.min(F.coalesce("begun_at", "written_at")).alias("begun_at"),
            F.collect_set("ip_number").alias("ip_numbers"),
        )
        .select(
            "file_path", surrogate_key_id().alias("file_id"), "begun_at", "ip_numbers"
        )
    )


def extract_file_features(files: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct features per file from :func:`file_addresses`, keeping ``columns``."""

    def distinct_networks(prefix_length: int) -> Column:
        ip_numbers = (
            F.col("ip_numbers") if prefix_length else F.array(F.lit(0).cast("long"))
        )
        masked = F.transform(
            ip_numbers, lambda ip: addresses.network_address(ip, prefix_length)
        )
        return F.array_distinct(masked)

    networks_by_prefix = F.map_from_arrays(
        F.lit(list(VOTES_BY_PREFIX_LENGTH)),
        F.array(*map(distinct_networks, VOTES_BY_PREFIX_LENGTH)),
    )
    features = (
        files.select(
            "file_id",
            *columns,
            F.explode(networks_by_prefix).alias("prefix_length", "networks"),
        )
        .withColumn("network_number", F.explode("networks"))
        .drop("networks")
    )
    return deduplicate_across_slices(features, "file_id")


def train(labeled_features: DataFrame) -> DataFrame:
    """Return each feature's most common ``environment`` and its weight in ``votes``."""
    share = F.max("count") / F.sum("count")
    max_votes = F.map_from_arrays(
        F.lit(list(VOTES_BY_PREFIX_LENGTH)),
        F.lit(list(VOTES_BY_PREFIX_LENGTH.values())),
    )
    return (
        labeled_features.groupBy(*_FEATURE_KEY, "environment")
        .count()
        .groupBy(_FEATURE_KEY)
        .agg(
            F.max(F.struct("count", "environment"))["environment"].alias("environment"),
            F.ceil(max_votes[F.col("prefix_length")] * F.pow(share, 2)).alias("votes"),
        )
    )


def predict(features: DataFrame, model: DataFrame) -> DataFrame:
    """Return each file's ``predicted_environment``, with its vote share as ``confidence``."""
    return (
        join_lookup(features, model, _FEATURE_KEY, "left")
        .groupBy("file_id", "environment")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("file_id")
        .agg(
            F.max(F.struct("votes", "environment"))["environment"].alias(
                "predicted_environment"
            ),
            (F.max("votes") / F.sum("votes")).alias("confidence"),
        )
    )


def attribute_files(
    records: DataFrame, train_before: datetime, model_table: str
) -> DataFrame:
    """Train on logs started before ``train_before``, save the model and score all other files."""
    is_log = names.is_log("file_path")
    label = F.when(is_log, names.environment("file_path"))
    files = file_addresses(records).withColumn("environment", label)
    is_training = F.coalesce(is_log & (F.col("begun_at") < train_before), F.lit(False))
    model = overwrite_table(
        train(extract_file_features(files.where(is_training), "environment")),
        model_table,
    )

    files_to_score = files.where(~is_training)
    paths = files_to_score.select(
        "file_id", "file_path", F.col("environment").alias("named_environment")
    )
    predictions = predict(extract_file_features(files_to_score), model)
    return paths.distinct().join(predictions.hint("merge"), "file_id").drop("file_id")
