"""Cluster addresses by behavior, such as transient clients, stable hosts and heavy senders."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipcensus.functions import dates
from ipcensus.operators.inventory import PAIR_KEYS
from ipcensus.operators.slices import slice_with_stats
from ipcensus.sinks.table import overwrite_table
from ipcensus.workspace import materialize_with_count, create_literal_frame

FEATURES = ("log_days", "log_environments", "log_peak")

_CENTER_SCHEMA = ", ".join(
    ["cluster int", *[f"{feature} double" for feature in FEATURES]]
)


def address_features(sightings: DataFrame) -> DataFrame:
    """Return the log-scaled active days, environment count and peak event count per address."""
    dated = sightings.select(
        *PAIR_KEYS, dates.utc_date("written_at").alias("log_date"), "event_count"
    )
    slice_cols = ["environment", "log_date", "event_count"]
    sliced, keys, _ = slice_with_stats(dated, "source_ip", slice_cols)
    return (
        sliced.groupBy(*keys, "environment", "log_date")
        .agg(F.max("event_count").alias("peak"))
        .groupBy("source_ip")
        .agg(
            F.log1p(F.count_distinct("log_date")).alias("log_days"),
            F.log1p(F.count_distinct("environment")).alias("log_environments"),
            F.log1p(F.greatest(F.max("peak"), F.lit(0))).alias("log_peak"),
        )
    )


def fit_centers(
    features: DataFrame, num_clusters: int, seed: int = 1
) -> list[list[float]]:
    """Fit k-means and return the cluster centers in ascending order of peak event count."""
    vectors = features.select(array_to_vector(F.array(*FEATURES)).alias("features"))
    # The block solver fails if there are fewer distinct points than clusters.
    model = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01, solver="row").fit(
        vectors
    )
    return sorted(
        (center.tolist() for center in model.clusterCenters()), key=lambda c: c[::-1]
    )


def with_cluster(features: DataFrame, centers: DataFrame) -> DataFrame:
    """Add a ``cluster`` column identifying the nearest center."""
    candidates = [
        F.struct(
            sum(F.pow(F.col(name) - center[name], 2) for name in FEATURES).alias(
                "distance"
            ),
            F.lit(center.cluster).alias("cluster"),
        )
        for center in centers.collect()
    ]
    nearest = (
        F.array_min(F.array(*candidates))["cluster"]
        if candidates
        else F.lit(None).cast("int")
    )
    return features.withColumn("cluster", nearest)


def cluster_addresses(
    sightings: DataFrame, center_table: str, num_clusters: int = 5
) -> DataFrame:
    """Return each address with its features and cluster, and save the centers for later use."""
    features, address_count = materialize_with_count(address_features(sightings))
    fitted_centers = fit_centers(features, num_clusters) if address_count else []
    rows = [(cluster, *center) for cluster, center in enumerate(fitted_centers)]
    centers = overwrite_table(
        create_literal_frame(sightings.sparkSession, rows, _CENTER_SCHEMA), center_table
    )
    return with_cluster(features, centers)
