"""Record feed queries: rejected rows, address formats, lineage, logging gaps and delays."""

from pyspark.sql import DataFrame, SparkSession

from ipcensus.operators import address_quality, inventory, timeline
from ipcensus.plans import ingest
from ipcensus.queries.sql_views import FEED_CTES, IP_NUMBER_SQL, IS_VALID_SQL
from ipcensus.sources.feed import read_sightings
from ipcensus.sources.tables import read_table
from ipcensus.workspace import new_workspace


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into accepted and quarantine tables and return rejected rows with reasons."""
    workspace = new_workspace(spark, "quarantine")
    rejected_df = ingest.quarantine_records(
        read_table(spark, data_dir, "log_records"),
        workspace.path("accepted"),
        workspace.path("quarantine"),
    )
    return rejected_df.select(
        "file_path", "record_no", "written_at", "source_ip", "reason"
    )


QUARANTINE_ROWS_SQL = rf"""
WITH {FEED_CTES}
SELECT file_path, record_no, written_at, source_ip,
       CASE WHEN environment IS NULL THEN 'bad_name'
            WHEN regexp_full_match(coalesce(source_ip, ''), '[ \t\n\v\f\r]*') THEN 'missing'
            WHEN len(string_split(source_ip, '.')) <> 4 THEN 'not_four_parts'
            WHEN NOT {IS_VALID_SQL} THEN 'bad_octet' END AS reason
FROM feed WHERE reason IS NOT NULL"""


def address_sort_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct valid address string with its octets, numeric key and dense rank."""
    return address_quality.build_address_dimension(
        read_table(spark, data_dir, "log_records")
    )


ADDRESS_SORT_KEYS_SQL = f"""
SELECT source_ip, octets[1] AS octet_a, octets[2] AS octet_b, octets[3] AS octet_c,
       octets[4] AS octet_d, ip_number, dense_rank() OVER (ORDER BY ip_number) AS address_rank
FROM (SELECT DISTINCT source_ip, regexp_extract_all(source_ip, '[0-9]+')::INT[] AS octets,
             {IP_NUMBER_SQL} AS ip_number
      FROM log_records WHERE {IS_VALID_SQL})"""


def normalize_loose_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the short, octal and hex forms that ``inet_aton`` accepts to dotted decimal."""
    return address_quality.normalize_addresses(
        read_table(spark, data_dir, "log_records")
    )


def spelling_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that have multiple string representations within an environment."""
    return address_quality.find_spelling_collisions(read_sightings(spark, data_dir))


SPELLING_COLLISIONS_SQL = f"""
WITH {FEED_CTES}
SELECT environment, ip_number, count(*) AS spellings, sum(uses)::BIGINT AS records,
       first(source_ip ORDER BY uses DESC, source_ip) AS usual_spelling
FROM (SELECT environment, ip_number, source_ip, count(*) AS uses FROM sightings GROUP BY ALL)
GROUP BY ALL HAVING count(*) > 1"""


def pair_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record and the last file in which each pair was seen."""
    return inventory.trace_pair_lineage(read_sightings(spark, data_dir))


PAIR_LINEAGE_SQL = f"""
WITH {FEED_CTES}
SELECT source_ip, environment, min(written_at) AS first_seen,
       first(file_path ORDER BY written_at, file_path) AS first_path,
       first(record_no ORDER BY written_at, file_path, record_no) AS first_record_no,
       max(written_at) AS last_seen, last(file_path ORDER BY written_at, file_path) AS last_path,
       count(DISTINCT file_path) AS files
FROM sightings GROUP BY ALL"""


def silent_environments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which an environment wrote no logs."""
    return timeline.find_logging_gaps(read_table(spark, data_dir, "log_records"))


SILENT_ENVIRONMENTS_SQL = f"""
WITH {FEED_CTES},
active AS (SELECT DISTINCT environment, log_date FROM logs),
calendar AS (
    SELECT environment, unnest(generate_series(min(log_date), (SELECT max(log_date) FROM active),
                                               INTERVAL 1 DAY))::DATE AS log_date
    FROM active GROUP BY environment),
silent AS (
    SELECT *,
           log_date - (row_number() OVER (PARTITION BY environment ORDER BY log_date))::INT AS run
    FROM (FROM calendar EXCEPT FROM active))
SELECT environment, min(log_date) AS first_date, max(log_date) AS last_date,
       count(*)::INT AS silent_days, last_date = (SELECT max(log_date) FROM active) AS ongoing
FROM silent GROUP BY environment, run"""


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute file delivery latency and redelivery counts per environment."""
    return timeline.delivery_delays(read_table(spark, data_dir, "log_records"))


DELIVERY_DELAYS_SQL = f"""
WITH {FEED_CTES},
delivered AS (
    SELECT environment, count(DISTINCT landed_at) AS deliveries,
           floor((epoch_us(min(landed_at)) - epoch_us(written_at)) / 1e6)::BIGINT AS delay
    FROM logs GROUP BY environment, file_path, written_at)
SELECT environment, count(*) AS versions, count(*) FILTER (delay > 86400) AS late_versions,
       count(*) FILTER (deliveries > 1) AS redelivered_versions,
       list(delay ORDER BY delay)[(versions + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(versions * 95 + 99) // 100] AS p95_delay, max(delay) AS max_delay
FROM delivered GROUP BY environment"""
