"""Inventories published by sites: latest snapshots, change history and data quality checks.

A publication is identified by ``site_id`` and ``published_at``. Either key may be heavily skewed,
so no window partition holds all rows of a site or publication. Windows run only over a site's
publication timestamps or over a single pair's occurrences in its publications.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipcensus.functions import addresses
from ipcensus.operators.inventory import PAIR_KEYS
from ipcensus.operators.joins import join_lookup
from ipcensus.operators.ordering import with_lag

PUBLICATION_KEYS = ["site_id", "published_at"]


def get_latest_publications(published: DataFrame) -> DataFrame:
    """Return the rows of each site's latest publication."""
    latest = published.groupBy("site_id").agg(
        F.max("published_at").alias("published_at")
    )
    return join_lookup(published, latest, PUBLICATION_KEYS, "left_semi")


def filter_complete_pairs(published: DataFrame) -> DataFrame:
    """Keep rows with a non-null address and environment. Addresses are not validated."""
    return published.where(
        F.col("source_ip").isNotNull() & F.col("environment").isNotNull()
    )


def _find_listing_runs(published: DataFrame) -> DataFrame:
    """Find each maximal run of a site's consecutive publications that contain a pair.

    ``valid_from`` and ``last_listed`` are the run's first and last publications. ``before`` and
    ``valid_to`` are the site's publications immediately before and after it, or null if none exist.
    """
    site_window = Window.partitionBy("site_id").orderBy("published_at")
    timeline = (
        published.select(PUBLICATION_KEYS)
        .distinct()
        .withColumns(
            {
                "issue": F.row_number().over(site_window),
                "before": F.lag("published_at").over(site_window),
                "after": F.lead("published_at").over(site_window),
            }
        )
    )
    listings = (
        filter_complete_pairs(published)
        .select(*PUBLICATION_KEYS, *PAIR_KEYS)
        .distinct()
    )
    occurrence_number = F.row_number().over(
        Window.partitionBy("site_id", *PAIR_KEYS).orderBy("issue")
    )
    return (
        join_lookup(listings, timeline, PUBLICATION_KEYS)
        .withColumn("issues_missed", F.col("issue") - occurrence_number)
        .groupBy("site_id", *PAIR_KEYS, "issues_missed")
        .agg(
            F.min_by("before", "issue").alias("before"),
            F.min("published_at").alias("valid_from"),
            F.max("published_at").alias("last_listed"),
            F.max_by("after", "issue").alias("valid_to"),
            F.count("*").alias("publications"),
        )
    )


def build_validity_intervals(published: DataFrame) -> DataFrame:
    """Build ``[valid_from, valid_to)`` intervals per site and pair; a null end means still listed."""
    runs = _find_listing_runs(published)
    return runs.select("site_id", *PAIR_KEYS, "valid_from", "valid_to", "publications")


def get_snapshot_as_of(intervals: DataFrame, as_of: datetime) -> DataFrame:
    """Return each site's point-in-time inventory from :func:`build_validity_intervals` output."""
    has_started = F.col("valid_from") <= as_of
    has_not_ended = F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    return intervals.where(has_started & has_not_ended).select("site_id", *PAIR_KEYS)


def diff_publications(published: DataFrame) -> DataFrame:
    """Return the pairs each publication ``added`` or ``removed`` since the site's previous one."""

    def build_change(
        change_type: str, previous_at_col: str, published_at_col: str
    ) -> Column:
        return F.struct(
            F.col(published_at_col).alias("published_at"),
            F.col(previous_at_col).alias("previous_at"),
            F.lit(change_type).alias("change"),
        )

    changes = F.array(
        build_change("added", "before", "valid_from"),
        build_change("removed", "last_listed", "valid_to"),
    )
    return (
        _find_listing_runs(published)
        .select("site_id", *PAIR_KEYS, F.inline(changes))
        .where(F.col("published_at").isNotNull() & F.col("previous_at").isNotNull())
        .select(*PUBLICATION_KEYS, *PAIR_KEYS, "previous_at", "change")
    )


def audit_publications(published: DataFrame) -> DataFrame:
    """Count each publication's invalid rows, duplicate pairs and numeric sort order violations."""
    is_valid_row = addresses.is_valid("source_ip") & F.col("environment").isNotNull()
    ip_numbers = published.where(is_valid_row).select(
        *PUBLICATION_KEYS,
        "record_no",
        addresses.ip_to_long("source_ip").alias("ip_number"),
    )
    order_violations = (
        with_lag(ip_numbers, PUBLICATION_KEYS, "record_no", "ip_number", "previous")
        .where(F.col("ip_number") < F.col("previous"))
        .select(*PUBLICATION_KEYS, F.lit(1).alias("order_breaks"))
    )
    record_count = F.col("records")
    pair_counts = (
        published.groupBy(*PUBLICATION_KEYS, *PAIR_KEYS)
        .agg(F.count("*").alias("records"))
        .withColumn("is_good", is_valid_row)
        .select(
            *PUBLICATION_KEYS,
            record_count,
            F.when(F.col("is_good"), 0).otherwise(record_count).alias("bad_rows"),
            F.when(F.col("is_good"), record_count - 1).alias("repeated_rows"),
        )
    )
    violation_cols = ["bad_rows", "repeated_rows", "order_breaks"]
    return (
        pair_counts.unionByName(order_violations, allowMissingColumns=True)
        .groupBy(PUBLICATION_KEYS)
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ["records", *violation_cols]
            ]
        )
        .withColumn("passed", F.greatest(*violation_cols) == 0)
    )
