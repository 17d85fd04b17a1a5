"""Schemas and reader for the Parquet tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ipcensus import storage

SCHEMAS = {
    # An archive of the input tree: one row per file, null bytes if it could not be fetched.
    "log_files": "file_path string, modified_at timestamp, file_bytes binary",
    # The record feed: log rows delivered by a forwarder, possibly late or duplicated.
    "log_records": (
        "file_path string, record_no bigint, source_ip string, event_count bigint, "
        "events_per_second bigint, written_at timestamp, landed_at timestamp"
    ),
    # (source_ip, environment) pairs written by workers for a collection run.
    "worker_results": "worker_no int, source_ip string, environment string",
    # Inventories previously published by sites.
    "published_rows": (
        "site_id bigint, published_at timestamp, record_no bigint, source_ip string, "
        "environment string"
    ),
    # The network's address plan.
    "address_blocks": "block_id bigint, cidr string, team string, planned_environment string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        storage.join(data_dir, f"{name}.parquet")
    )
