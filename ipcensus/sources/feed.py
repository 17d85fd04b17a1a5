"""Record feed transformations shared by most jobs. They support both batch and streaming input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipcensus.functions import addresses, names
from ipcensus.operators.slices import slice_with_stats
from ipcensus.sources.tables import read_table

# Deduplication key: rows that match on these columns are deliveries of the same record.
RECORD_KEYS = (
    "file_path",
    "written_at",
    "record_no",
    "source_ip",
    "event_count",
    "events_per_second",
)


def filter_log_rows(df: DataFrame) -> DataFrame:
    """Keep rows whose ``file_path`` matches the log naming pattern, and add ``environment``."""
    # Exploding parses each name once; a filter plus a projection would parse it twice.
    return df.withColumn(
        "environment", F.explode(names.environment_if_log("file_path"))
    )


def filter_sightings(records: DataFrame) -> DataFrame:
    """Keep the records used for the inventory: those from a log file with a valid ``source_ip``."""
    return filter_log_rows(records).where(addresses.is_valid("source_ip"))


def colocate_duplicates(records: DataFrame) -> tuple[DataFrame, int]:
    """Add a ``slice`` column so that grouping by it and the record keys bounds the task size.

    Also returns the row count including duplicates, which later steps can use to size their tasks.
    """
    return _colocate_and_count(records)


def _colocate_and_count(records: DataFrame) -> tuple[DataFrame, int]:
    if records.isStreaming:
        return records.withColumn("slice", F.lit(0)), 0
    slices = slice_with_stats(records, "file_path", RECORD_KEYS)
    return slices.rows.drop("cut_id"), slices.row_count


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate log records on ``RECORD_KEYS`` and add their ``environment``."""
    return deduplicate_records_with_count(records)[0]


def deduplicate_records_with_count(records: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`deduplicate_records`, but also return the input row count (0 for a stream)."""
    colocated, input_count = _colocate_and_count(records.select(*RECORD_KEYS))
    deduplicated = colocated.distinct().drop("slice")
    return (
        deduplicated.withColumn("environment", names.environment("file_path")),
        input_count,
    )


def read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the record feed from a data folder and apply :func:`filter_sightings`."""
    return filter_sightings(read_table(spark, data_dir, "log_records"))
