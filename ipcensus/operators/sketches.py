"""Approximate aggregations using mergeable, bounded-size sketches.

All sketches are Spark built-ins. Each task aggregates its own rows, so only sketches are shuffled
and skew toward one address or environment adds no cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipcensus.functions import dates
from ipcensus.operators.ordering import with_row_number

# 2^14 4-bit registers: 8 KB, with a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# 2^16 hashes: 512 KB, with a standard error of at most 0.4% of the union.
THETA_LOG_ENTRIES = 16

# A rank error of about 0.07% at 99% confidence.
KLL_SIZE = 4096

# Counts are overestimated by at most 3.5 / 4096 of the rows, under 0.1%.
MAX_TRACKED_ADDRESSES = 4096


def build_daily_hll_sketches(sightings: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch (``summary``) of the addresses per environment and day."""
    return sightings.groupBy(
        "environment", dates.utc_date("written_at").alias("log_date")
    ).agg(F.hll_sketch_agg("source_ip", HLL_LOG_REGISTERS).alias("summary"))


def estimate_address_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct addresses per environment and week; null in either column marks a total."""
    return (
        daily_sketches.withColumn("week_start", F.trunc("log_date", "week"))
        .cube("environment", "week_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("summary")).alias("addresses"))
    )


def build_theta_sketches(sightings: DataFrame) -> DataFrame:
    """Build a theta sketch of each environment's addresses. Unlike HLL, it supports intersection."""
    return sightings.groupBy("environment").agg(
        F.theta_sketch_agg("source_ip", THETA_LOG_ENTRIES).alias("summary")
    )


def estimate_overlaps(sketches: DataFrame, band_width: int = 8) -> DataFrame:
    """Estimate the number of ``shared`` addresses for every pair of environments.

    The result is the full upper triangle of the overlap matrix. Environments are grouped into bands
    and each pair of bands is a join key, so a sketch is shuffled once per band, not once per pair.
    """
    numbered = with_row_number(sketches, ["environment"], "place")
    band = F.floor((F.col("place") - 1) / band_width)
    last_band = numbered.agg(F.max(band)).scalar()

    def build_join_side(
        suffix: str, band_column: str, other_band_column: str, other_bands
    ) -> DataFrame:
        return numbered.withColumn("partners", other_bands).select(
            F.col("environment").alias(f"environment_{suffix}"),
            F.col("summary").alias(f"summary_{suffix}"),
            band.alias(band_column),
            F.explode("partners").alias(other_band_column),
        )

    left = build_join_side("a", "band_a", "band_b", F.sequence(band, last_band))
    right = build_join_side(
        "b", "band_b", "band_a", F.sequence(F.lit(0).cast("long"), band)
    )
    overlap = F.theta_sketch_estimate(F.theta_intersection("summary_a", "summary_b"))
    return (
        left.join(right.hint("merge"), ["band_a", "band_b"])
        .where(F.col("environment_a") < F.col("environment_b"))
        .select("environment_a", "environment_b", overlap.alias("shared"))
    )


def estimate_traffic_quantiles(
    sightings: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of each environment's event counts and rates.

    A KLL sketch of 64-bit integers returns actual input values, with no precision loss above 2^53.
    """
    measures = ["event_count", "events_per_second"]
    sketches = sightings.groupBy("environment").agg(
        *[
            F.kll_sketch_agg_bigint(measure, KLL_SIZE).alias(measure)
            for measure in measures
        ]
    )
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    estimates = F.map_from_arrays(
        F.lit(list(percentiles)), F.kll_sketch_get_quantile_bigint("summary", ranks)
    )
    return (
        sketches.unpivot("environment", measures, "measure", "summary")
        .withColumn("observations", F.kll_sketch_get_n_bigint("summary"))
        .where(F.col("observations") > 0)
        .select("*", F.explode(estimates).alias("percent", "estimate"))
        .select("environment", "measure", "percent", "observations", "estimate")
    )


def estimate_frequent_addresses(
    sightings: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find the heavy hitters: all addresses with at least ``min_share`` of their environment's rows.

    No address below half of ``min_share`` is returned. The cutoff lies midway between the two
    bounds, further from either than the sketch's maximum error.
    """
    cutoff = 0.75 * min_share
    num_candidates = int(2 / min_share)
    max_tracked = max(MAX_TRACKED_ADDRESSES, 20 * num_candidates)
    top_k = F.call_function(
        "approx_top_k", F.col("source_ip"), F.lit(num_candidates), F.lit(max_tracked)
    )
    return (
        sightings.groupBy("environment")
        .agg(top_k.alias("top"), F.count("*").alias("environment_records"))
        .select(
            "environment",
            F.inline("top").alias("source_ip", "records"),
            "environment_records",
        )
        .where(F.col("records") >= F.col("environment_records") * cutoff)
    )
