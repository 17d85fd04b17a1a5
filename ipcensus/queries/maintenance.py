"""Queries that update stored inventories and track site publications."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipcensus.operators import publications
from ipcensus.operators.inventory import PAIR_KEYS, PAIR_SCHEMA
from ipcensus.plans import maintain
from ipcensus.queries.sql_views import (
    FEED_CTES,
    IP_NUMBER_SQL,
    IS_VALID_SQL,
    PUBLISHED_CTES,
    PUBLISHED_ROW_NUMBER_SQL,
)
from ipcensus.sinks.table import Table, overwrite_table
from ipcensus.sources.feed import read_sightings
from ipcensus.sources.tables import read_table
from ipcensus.workspace import new_workspace

# The daily table is built from records that landed before this time, then refreshed with the rest.
REFRESH_AT = datetime(2025, 4, 14, tzinfo=UTC)


def merge_site_inventories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest inventories of all sites into one sorted, published inventory."""
    workspace = new_workspace(spark, "merge-sites")
    published = read_table(spark, data_dir, "published_rows")
    return maintain.merge_sites(
        published, workspace.subfolder("output"), workspace.path("refused")
    )


MERGE_SITE_INVENTORIES_SQL = f"""
WITH {PUBLISHED_CTES}
SELECT {PUBLISHED_ROW_NUMBER_SQL} AS record_no, *
FROM (SELECT source_ip, environment, count(DISTINCT site_id) AS sites
      FROM latest WHERE {IS_VALID_SQL} AND environment IS NOT NULL GROUP BY ALL)"""


def merge_new_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sites' latest pairs to a table, then insert new pairs from the feed."""
    latest = publications.get_latest_publications(
        read_table(spark, data_dir, "published_rows")
    )
    table = Table(
        spark, new_workspace(spark, "merge-pairs").path("inventory"), PAIR_SCHEMA
    )
    table.replace(
        publications.filter_complete_pairs(latest).select(PAIR_KEYS).distinct()
    )
    return maintain.insert_new_pairs(table, read_sightings(spark, data_dir))


MERGE_NEW_PAIRS_SQL = f"""
WITH {PUBLISHED_CTES}, {FEED_CTES},
kept AS (
    SELECT DISTINCT source_ip, environment FROM latest
    WHERE source_ip IS NOT NULL AND environment IS NOT NULL),
seen AS (SELECT DISTINCT source_ip, environment FROM sightings)
SELECT source_ip, environment,
       CASE WHEN kept.source_ip IS NULL THEN 'inserted'
            WHEN seen.source_ip IS NULL THEN 'untouched' ELSE 'matched' END AS action
FROM kept FULL JOIN seen USING (source_ip, environment)"""


def upsert_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of first-seen and last-seen times and totals per pair using weekly upserts."""
    table = Table(
        spark, new_workspace(spark, "upsert").path("totals"), maintain.TOTALS_SCHEMA
    )
    return maintain.upsert_weeks(table, read_sightings(spark, data_dir))


UPSERT_PAIR_TOTALS_SQL = f"""
WITH {FEED_CTES}
SELECT source_ip, environment, min(written_at) AS first_seen, max(written_at) AS last_seen,
       count(*) AS records, sum(event_count)::BIGINT AS total_count,
       count(DISTINCT date_trunc('week', first_landed)) AS batches
FROM (SELECT * EXCLUDE (landed_at), min(landed_at) AS first_landed FROM sightings GROUP BY ALL)
GROUP BY ALL"""


def apply_file_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark pairs that appear only in superseded file versions as withdrawn."""
    workspace = new_workspace(spark, "rewrites")
    records = read_table(spark, data_dir, "log_records")
    return maintain.apply_rewrites(
        records, workspace.path("active"), workspace.path("withdrawn")
    )


APPLY_FILE_REWRITES_SQL = f"""
WITH {FEED_CTES}, versions AS (SELECT file_path, max(written_at) AS newest FROM feed GROUP BY ALL)
SELECT source_ip, environment, count(DISTINCT file_path) AS files_ever,
       count(DISTINCT file_path) FILTER (written_at = newest) AS current_files,
       if(current_files > 0, 'active', 'withdrawn') AS status
FROM sightings JOIN versions USING (file_path) GROUP BY source_ip, environment"""


def refresh_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pairs partitioned by day, then rebuild only partitions with late-arriving data."""
    location = new_workspace(spark, "refresh").path("days")
    table = Table(spark, location, maintain.DAILY_SCHEMA, partition_by="log_date")
    sightings = read_sightings(spark, data_dir)
    maintain.refresh_daily_partitions(
        table, sightings.where(F.col("landed_at") < REFRESH_AT)
    )
    before_refresh = table.read().select("log_date", F.lit(True).alias("is_before"))
    rebuilt_dates = maintain.refresh_daily_partitions(
        table, sightings.where(F.col("landed_at") >= REFRESH_AT)
    )
    return (
        before_refresh.union(table.read().select("log_date", F.lit(False)))
        .groupBy("log_date")
        .agg(
            F.count_if("is_before").alias("pairs_before"),
            F.count_if(~F.col("is_before")).alias("pairs_after"),
        )
        .withColumn("rebuilt", F.col("log_date").isin(rebuilt_dates))
    )


REFRESH_LATE_DAYS_SQL = f"""
WITH {FEED_CTES}
SELECT log_date,
       count(DISTINCT (source_ip, environment)) FILTER (landed_at < DATE '{REFRESH_AT.date()}')
           AS pairs_before,
       count(DISTINCT (source_ip, environment)) AS pairs_after,
       max(landed_at) >= DATE '{REFRESH_AT.date()}' AS rebuilt
FROM sightings GROUP BY ALL"""


def expire_stale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each pair's last-seen time and archive pairs inactive for more than 30 days."""
    workspace = new_workspace(spark, "expire")
    table = Table(spark, workspace.path("inventory"), maintain.LAST_SEEN_SCHEMA)
    archive = Table(spark, workspace.path("archive"), maintain.LAST_SEEN_SCHEMA)
    published = read_table(spark, data_dir, "published_rows")
    table.replace(
        maintain.compute_last_seen(read_sightings(spark, data_dir), published)
    )
    maintain.expire_pairs(table, archive)
    active_pairs = table.read().withColumn("expired", F.lit(False))
    return active_pairs.unionByName(archive.read().withColumn("expired", F.lit(True)))


EXPIRE_STALE_PAIRS_SQL = f"""
WITH {PUBLISHED_CTES}, {FEED_CTES}
SELECT source_ip, environment, max(seen_at) AS last_seen,
       last_seen < max(last_seen) OVER () - INTERVAL 720 HOURS AS expired
FROM (SELECT source_ip, environment, written_at AS seen_at FROM sightings
      UNION ALL SELECT source_ip, environment, published_at FROM published)
WHERE source_ip IS NOT NULL AND environment IS NOT NULL GROUP BY source_ip, environment"""

_ISSUES = f"""{PUBLISHED_CTES},
issues AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY published_at) AS issue
    FROM (SELECT DISTINCT site_id, published_at FROM published)),
listed AS (
    SELECT DISTINCT site_id, issue, source_ip, environment
    FROM published JOIN issues USING (site_id, published_at)
    WHERE source_ip IS NOT NULL AND environment IS NOT NULL)"""


def publication_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed between each site's consecutive publications."""
    return publications.diff_publications(read_table(spark, data_dir, "published_rows"))


PUBLICATION_DIFF_SQL = f"""
WITH {_ISSUES},
carried AS (SELECT * REPLACE (issue + 1 AS issue) FROM listed),
changed AS (
    SELECT *, 'added' AS change FROM (FROM listed EXCEPT FROM carried)
    UNION ALL SELECT *, 'removed' FROM (FROM carried EXCEPT FROM listed))
SELECT changed.site_id, later.published_at, source_ip, environment,
       earlier.published_at AS previous_at, change
FROM changed
JOIN issues later ON later.site_id = changed.site_id AND later.issue = changed.issue
JOIN issues earlier ON earlier.site_id = changed.site_id AND earlier.issue = changed.issue - 1"""


def pair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 table of validity intervals per site and pair."""
    intervals = publications.build_validity_intervals(
        read_table(spark, data_dir, "published_rows")
    )
    return overwrite_table(intervals, new_workspace(spark, "history").path("intervals"))


PAIR_HISTORY_SQL = f"""
WITH {_ISSUES},
runs AS (
    SELECT site_id, source_ip, environment, min(issue) AS first_issue, count(*) AS publications
    FROM (SELECT *, issue - row_number() OVER (
                 PARTITION BY site_id, source_ip, environment ORDER BY issue) AS run FROM listed)
    GROUP BY site_id, source_ip, environment, run)
SELECT runs.site_id, source_ip, environment, opening.published_at AS valid_from,
       closing.published_at AS valid_to, publications
FROM runs
JOIN issues opening ON opening.site_id = runs.site_id AND opening.issue = first_issue
LEFT JOIN issues closing
    ON closing.site_id = runs.site_id AND closing.issue = first_issue + publications"""


def verify_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each publication for valid addresses, unique pairs and numeric sort order."""
    return publications.audit_publications(
        read_table(spark, data_dir, "published_rows")
    )


VERIFY_PUBLICATIONS_SQL = f"""
WITH {PUBLISHED_CTES},
keyed AS (
    SELECT *, CASE WHEN {IS_VALID_SQL} AND environment IS NOT NULL THEN {IP_NUMBER_SQL} END AS ip_number
    FROM published),
stepped AS (
    SELECT *, ip_number < lag(ip_number IGNORE NULLS) OVER (
               PARTITION BY site_id, published_at ORDER BY record_no) AS falls
    FROM keyed)
SELECT site_id, published_at, count(*) AS records, count(*) - count(ip_number) AS bad_rows,
       count(ip_number) - count(DISTINCT (source_ip, environment)) FILTER (ip_number IS NOT NULL)
           AS repeated_rows,
       count(*) FILTER (falls) AS order_breaks,
       bad_rows + repeated_rows + order_breaks = 0 AS passed
FROM stepped GROUP BY site_id, published_at"""
