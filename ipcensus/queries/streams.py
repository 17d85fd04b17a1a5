"""Queries that replay stored tables through the streaming jobs, with restarts mid-replay."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ipcensus.queries.publishing import IP_INVENTORY_SQL
from ipcensus.queries.sql_views import FEED_CTES
from ipcensus.sources.tables import read_table
from ipcensus.sources.tree import restore_tree
from ipcensus.streaming import feed_jobs, runner
from ipcensus.streaming.file_inventory import FileInventory
from ipcensus.workspace import new_workspace


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    make_job: Callable[[SparkSession, str], feed_jobs.FeedJob],
) -> DataFrame:
    workspace = new_workspace(spark, "stream")
    job = make_job(spark, workspace.path("state"))
    records = read_table(spark, data_dir, "log_records")
    runner.replay_feed(records, workspace.path("inbox"), job.start)
    workspace.remove(workspace.path("inbox"))
    return job.result()


def stream_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest log files incrementally, append only new pairs, and publish the final inventory."""
    workspace = new_workspace(spark, "file-stream")
    job = FileInventory(spark, workspace.subfolder("logs"), workspace.path("state"))
    for delivery in runner.split_into_deliveries(
        read_table(spark, data_dir, "log_files"), "modified_at"
    ):
        restore_tree(delivery, job.input_dir)
        job.catch_up()
    workspace.remove(job.input_dir)
    job.publish(workspace.subfolder("output"), workspace.remove)
    return job.pairs.read()


STREAM_FILE_INVENTORY_SQL = IP_INVENTORY_SQL


def stream_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, emitting each pair exactly once."""
    return _run_replay(spark, data_dir, feed_jobs.DistinctPairs)


STREAM_DISTINCT_PAIRS_SQL = f"""
WITH {FEED_CTES} SELECT DISTINCT source_ip, environment, ip_number FROM sightings"""


def stream_unknown_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an alert for each feed address that has never been published."""
    published_df = read_table(spark, data_dir, "published_rows")
    return _run_replay(
        spark, data_dir, partial(feed_jobs.UnknownAddresses, known=published_df)
    )


STREAM_UNKNOWN_ADDRESSES_SQL = f"""
WITH {FEED_CTES}
SELECT source_ip, min(landed_at) AS first_landed,
       first(environment ORDER BY landed_at, environment) AS first_environment, count(*) AS records
FROM sightings ANTI JOIN published_rows USING (source_ip) GROUP BY ALL"""


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated daily traffic per environment, counting late rows separately."""
    return _run_replay(spark, data_dir, feed_jobs.DailyTotals)


STREAM_DAILY_TOTALS_SQL = f"""
WITH {FEED_CTES},
once AS (
    SELECT * EXCLUDE (landed_at), landed_at > written_at + INTERVAL 72 HOURS AS late,
           count(*) AS copies
    FROM sightings GROUP BY ALL)
SELECT environment, log_date, count(*) FILTER (NOT late) AS records,
       (sum(event_count) FILTER (NOT late))::BIGINT AS total_count,
       max(events_per_second) FILTER (NOT late) AS max_rate,
       sum(if(late, copies, 0))::BIGINT AS late_rows
FROM once GROUP BY ALL"""


def stream_presence_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize sightings into periods of activity per address and environment."""
    return _run_replay(spark, data_dir, feed_jobs.PresenceSessions)


STREAM_PRESENCE_SESSIONS_SQL = f"""
WITH {FEED_CTES},
paused AS (
    SELECT *, written_at - lag(written_at) OVER (
               PARTITION BY source_ip, environment ORDER BY written_at) AS pause
    FROM (SELECT DISTINCT source_ip, environment, written_at FROM sightings)),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 48 HOURS) OVER (
               PARTITION BY source_ip, environment ORDER BY written_at) AS session_no
    FROM paused)
SELECT source_ip, environment, min(written_at) AS session_start, max(written_at) AS session_end,
       count(*) AS sightings
FROM numbered GROUP BY source_ip, environment, session_no"""


def stream_spread_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on possible scanners: addresses seen in three or more environments on the same day."""
    return _run_replay(spark, data_dir, feed_jobs.SpreadAlerts)


STREAM_SPREAD_ALERTS_SQL = f"""
WITH {FEED_CTES}
SELECT source_ip, log_date, count(*) AS environments, list(arrival ORDER BY arrival)[3] AS alert_at
FROM (SELECT source_ip, log_date, environment, min(written_at) AS arrival
      FROM sightings GROUP BY ALL)
GROUP BY ALL HAVING count(*) >= 3"""
