"""Ingestion jobs that load raw input into tables and record what was rejected and why."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ipcensus.functions import names
from ipcensus.operators import address_quality, file_audit
from ipcensus.sinks.table import overwrite_table
from ipcensus.sources import feed, logs
from ipcensus.sources.chunks import read_chunks
from ipcensus.sources.tree import list_tree
from ipcensus.workspace import materialize

RECORD_COLUMNS = (
    "file_path",
    "record_no",
    "environment",
    "source_ip",
    "event_count",
    "events_per_second",
)

# Keeps partition directory names under 255 bytes, even at four bytes per character.
_MAX_PARTITION_CHARS = 40


def load_records(
    spark: SparkSession, input_dir: str, record_table: str, skipped_table: str
) -> DataFrame:
    """Load all usable logs under ``input_dir`` into one typed table, partitioned by environment.

    Each run overwrites the table. Only files that produced no records are read a second time, to
    determine why they were skipped. Returns the table's rows.
    """
    listing = list_tree(spark, input_dir)
    is_log = names.is_log("file_path")
    log_files = listing.where(is_log)
    records = logs.parse_records(logs.inspect_logs(read_chunks(log_files)))
    # Rebalancing writes few files per environment while splitting large ones across tasks.
    records = records.select(
        *RECORD_COLUMNS, environment_partition_key(F.col("environment"))
    )
    records = records.hint("rebalance", "environment_key")
    loaded = overwrite_table(
        records, record_table, partition_by="environment_key"
    ).drop("environment_key")

    loaded_paths = loaded.where(F.col("record_no") == 1).select("file_path")
    files_without_records = log_files.with_files(
        log_files.files.join(loaded_paths, "file_path", "left_anti")
    )
    unusable = logs.inspect_content(read_chunks(files_without_records)).where(
        F.col("status") != logs.USABLE
    )
    misnamed = listing.files.where(~is_log).select(
        "file_path", F.lit("bad_name").alias("reason")
    )
    skipped = misnamed.union(unusable.where("is_first").select("file_path", "status"))
    if listing.unreadable is not None:
        skipped = skipped.union(listing.unreadable)
    overwrite_table(skipped, skipped_table)
    return loaded


def environment_partition_key(environment: Column) -> Column:
    """Return the environment name as a partition key; long names are truncated and hash-suffixed."""
    shortened = F.concat(
        environment.substr(1, _MAX_PARTITION_CHARS), F.md5(environment)
    )
    is_short = F.length(environment) <= _MAX_PARTITION_CHARS
    return F.when(is_short, environment).otherwise(shortened).alias("environment_key")


def quarantine_files(files: DataFrame, quarantine_table: str) -> DataFrame:
    """Audit files, quarantine the rejected ones with their reason, and return all audit results."""
    audit_results = materialize(file_audit.audit(files))
    rejected = audit_results.where(F.col("status") != logs.USABLE)
    overwrite_table(
        rejected.select("file_path", F.col("status").alias("reason")), quarantine_table
    )
    return audit_results


def quarantine_records(
    records: DataFrame, accepted_table: str, quarantine_table: str
) -> DataFrame:
    """Write each record to the accepted or the quarantine table, and return the quarantined rows."""
    overwrite_table(feed.filter_sightings(records), accepted_table)
    return overwrite_table(
        address_quality.find_rejected_records(records), quarantine_table
    )
