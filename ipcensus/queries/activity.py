"""Address activity queries: traffic, sharing between environments, growth and moves."""

from pyspark.sql import DataFrame, SparkSession

from ipcensus.operators import sharing, timeline, traffic
from ipcensus.queries.sql_views import FEED_CTES
from ipcensus.sources.feed import read_sightings

_COUNTED = f"""{FEED_CTES},
counted AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM sightings WHERE event_count > 0)"""


def region_stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate records, addresses, events and peak rate by environment, region, stage, overall."""
    return traffic.compute_region_stage_totals(read_sightings(spark, data_dir))


REGION_STAGE_TOTALS_SQL = f"""
WITH {FEED_CTES}
SELECT ['environment', 'region', 'stage', 'all'][grouping(region, stage) + 1] AS level,
       region, stage, count(*) AS records, count(DISTINCT source_ip) AS addresses,
       sum(event_count)::BIGINT AS total_count, max(events_per_second) AS max_rate
FROM (SELECT *, split_part(environment, ' ', 1) AS region, split_part(environment, ' ', 2) AS stage
      FROM sightings)
GROUP BY CUBE (region, stage) HAVING count(*) > 0"""


def top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each environment's top ten addresses by event count, with their share of events."""
    return traffic.top_talkers(read_sightings(spark, data_dir))


TOP_TALKERS_SQL = f"""
WITH {_COUNTED},
totals AS (SELECT environment, source_ip, sum(event_count) AS events FROM counted GROUP BY ALL)
SELECT environment,
       (row_number() OVER (PARTITION BY environment ORDER BY events DESC, source_ip))::INT AS place,
       source_ip, events::BIGINT AS total_count,
       events / sum(events) OVER (PARTITION BY environment) AS share
FROM totals QUALIFY place <= 10"""


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a pair's event count exceeded ten times its rolling median."""
    return traffic.traffic_spikes(read_sightings(spark, data_dir))


TRAFFIC_SPIKES_SQL = f"""
WITH {_COUNTED}
SELECT *, median(day_count) OVER recent AS baseline
FROM (SELECT source_ip, environment, log_date, sum(event_count)::BIGINT AS day_count
      FROM counted GROUP BY ALL)
WINDOW recent AS (
    PARTITION BY source_ip, environment ORDER BY log_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 3 AND day_count > 10 * baseline"""


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses in multiple environments, a sign of shared gateways or broken isolation."""
    return sharing.find_shared_addresses(read_sightings(spark, data_dir))


SHARED_ADDRESSES_SQL = f"""
WITH {FEED_CTES}
SELECT source_ip, list(environment ORDER BY environment) AS environments,
       count(DISTINCT split_part(environment, ' ', 1)) AS regions,
       count(DISTINCT split_part(environment, ' ', 2)) AS stages,
       list(first_seen ORDER BY first_seen)[2] AS shared_since
FROM (SELECT source_ip, environment, min(written_at) AS first_seen FROM sightings GROUP BY ALL)
GROUP BY ALL HAVING count(*) > 1"""


def environment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise overlap and Jaccard similarity of the environments' address sets."""
    return sharing.environment_overlap(read_sightings(spark, data_dir))


ENVIRONMENT_OVERLAP_SQL = f"""
WITH {FEED_CTES},
pairs AS (
    SELECT *, count(*) OVER (PARTITION BY environment) AS size
    FROM (SELECT DISTINCT source_ip, environment FROM sightings))
SELECT a.environment AS environment_a, b.environment AS environment_b, count(*) AS shared,
       a.size - shared AS only_a, b.size - shared AS only_b,
       shared / (shared + only_a + only_b) AS jaccard
FROM pairs a JOIN pairs b ON a.source_ip = b.source_ip AND a.environment < b.environment
GROUP BY a.environment, b.environment, a.size, b.size"""


def inventory_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, 7-day active and cumulative addresses per environment and day."""
    return timeline.compute_inventory_growth(read_sightings(spark, data_dir))


INVENTORY_GROWTH_SQL = f"""
WITH {FEED_CTES},
seen AS (SELECT DISTINCT environment, source_ip, log_date AS seen_on FROM sightings),
calendar AS (
    SELECT environment,
           unnest(generate_series(min(seen_on), max(seen_on), INTERVAL 1 DAY))::DATE AS log_date
    FROM seen GROUP BY environment)
SELECT environment, log_date,
       count(DISTINCT source_ip) FILTER (seen_on = log_date) AS active_addresses,
       count(DISTINCT source_ip) - count(DISTINCT source_ip) FILTER (seen_on < log_date)
           AS new_addresses,
       count(DISTINCT source_ip) FILTER (seen_on > log_date - 7) AS active_7_days,
       count(DISTINCT source_ip) AS known_addresses
FROM calendar JOIN seen USING (environment) WHERE seen_on <= log_date GROUP BY ALL"""


def address_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention, grouping addresses by the week they were first seen."""
    return timeline.compute_address_retention(read_sightings(spark, data_dir))


ADDRESS_RETENTION_SQL = f"""
WITH {FEED_CTES},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY environment, cohort_week) AS size
    FROM (SELECT environment, source_ip, min(week_start) AS cohort_week
          FROM sightings GROUP BY ALL))
SELECT environment, cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_later,
       count(DISTINCT source_ip) AS addresses, addresses / size AS retention
FROM sightings JOIN cohorts USING (environment, source_ip)
GROUP BY environment, cohort_week, week_start, size"""


def address_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that moved to another environment, whose old entries may be obsolete."""
    return sharing.detect_address_moves(read_sightings(spark, data_dir))


ADDRESS_MOVES_SQL = f"""
WITH {FEED_CTES},
homes AS (
    SELECT source_ip, week_start, environment, count(DISTINCT file_path) AS files
    FROM sightings GROUP BY source_ip, week_start, environment
    QUALIFY 2 * files > sum(files) OVER (PARTITION BY source_ip, week_start))
SELECT source_ip, week_start, lag(week_start) OVER weeks AS previous_week,
       lag(environment) OVER weeks AS from_environment, environment AS to_environment
FROM homes WINDOW weeks AS (PARTITION BY source_ip ORDER BY week_start)
QUALIFY from_environment <> to_environment"""
