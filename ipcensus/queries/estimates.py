"""Approximate queries based on sketches, Bloom filters and sampling."""

from pyspark.sql import DataFrame, SparkSession

from ipcensus.operators import inventory, membership, publications, sketches
from ipcensus.sinks.table import overwrite_table
from ipcensus.sources.feed import read_sightings
from ipcensus.sources.tables import read_table
from ipcensus.workspace import new_workspace


def _store_sketches(sketch_df: DataFrame) -> DataFrame:
    return overwrite_table(
        sketch_df, new_workspace(sketch_df.sparkSession, "estimate").path("summaries")
    )


def approx_address_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct addresses per environment and week from stored daily HLL sketches."""
    hll_sketches = sketches.build_daily_hll_sketches(read_sightings(spark, data_dir))
    return sketches.estimate_address_counts(_store_sketches(hll_sketches))


def approx_environment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise address overlap from one stored Theta sketch per environment."""
    theta_sketches = sketches.build_theta_sketches(read_sightings(spark, data_dir))
    return sketches.estimate_overlaps(_store_sketches(theta_sketches))


def approx_traffic_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail event counts and rates per environment, for alert thresholds."""
    return sketches.estimate_traffic_quantiles(read_sightings(spark, data_dir))


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which addresses account for at least 1% of their environment's log records."""
    return sketches.estimate_frequent_addresses(read_sightings(spark, data_dir))


def screen_known_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feed's pairs against a stored Bloom filter of all published pairs."""
    published = publications.filter_complete_pairs(
        read_table(spark, data_dir, "published_rows")
    )
    bloom_filter = _store_sketches(membership.build_bloom_filter(published))
    incoming = inventory.build_inventory(read_sightings(spark, data_dir))
    return membership.probe_bloom_filter(incoming, bloom_filter)


def sample_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of addresses, each with all its environments."""
    return inventory.sample_addresses(read_sightings(spark, data_dir), fraction=0.1)
