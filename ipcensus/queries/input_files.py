"""Input file queries: ingestion, validation, and detection of missing or duplicate files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipcensus.operators import file_audit, salvage
from ipcensus.plans import ingest
from ipcensus.plans.archive import Archive
from ipcensus.queries.publishing import SECOND_DELIVERY
from ipcensus.queries.sql_views import ENVIRONMENT_SQL, FILE_CTES, IS_VALID_SQL
from ipcensus.sources.tables import read_table
from ipcensus.sources.tree import restore_tree
from ipcensus.workspace import new_workspace


def load_record_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log directory into one typed table, so downstream jobs need not parse it again."""
    workspace = new_workspace(spark, "load")
    log_dir = restore_tree(
        read_table(spark, data_dir, "log_files"), workspace.path("logs")
    )
    records = ingest.load_records(
        spark, log_dir, workspace.path("records"), workspace.path("skipped")
    )
    workspace.remove(log_dir)
    return records


LOAD_RECORD_TABLE_SQL = (
    f"WITH {FILE_CTES} SELECT {', '.join(ingest.RECORD_COLUMNS)} FROM file_records"
)


def pack_log_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Losslessly archive the log directory after each of two deliveries and return the manifest."""
    workspace = new_workspace(spark, "pack")
    archive = Archive(spark, workspace.path("archive"))
    files = read_table(spark, data_dir, "log_files").where(
        F.col("file_bytes").isNotNull()
    )
    is_first_delivery = F.col("modified_at") < SECOND_DELIVERY
    for delivery in (files.where(is_first_delivery), files.where(~is_first_delivery)):
        archive.pack(restore_tree(delivery, workspace.path("logs")))
    workspace.remove(workspace.path("logs"))
    return archive.manifest()


PACK_LOG_TREE_SQL = f"""
SELECT file_path, make_timestamp(epoch_us(modified_at)) AS modified_at,
       octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS sha256,
       if(epoch(log_files.modified_at) < {SECOND_DELIVERY.timestamp()}, 1, 2) AS run_no
FROM log_files WHERE file_bytes IS NOT NULL"""


def classify_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate file names against the log naming convention and parse region, stage and part."""
    return file_audit.classify_names(read_table(spark, data_dir, "log_files"))


CLASSIFY_FILE_NAMES_SQL = """
WITH named AS (
    SELECT *, string_split(file_path, '/')[-1] AS base_name, string_split(base_name, '.') AS halves,
           string_split(halves[1], ' ') AS words,
           CASE WHEN len(halves) <> 2 THEN 'dots' WHEN halves[2] <> 'csv' THEN 'extension'
                WHEN len(words) NOT IN (2, 3) THEN 'pieces' ELSE 'ok' END AS verdict,
           CASE WHEN verdict = 'ok' THEN words END AS pieces
    FROM log_files)
SELECT file_path, base_name, verdict, pieces[1] AS region, pieces[2] AS stage, pieces[3] AS part_id,
       pieces[1] || ' ' || pieces[2] AS environment, octet_length(file_bytes) AS size_bytes
FROM named"""


def audit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's status and write unusable files to a quarantine table with the reason."""
    quarantine_path = new_workspace(spark, "audit").path("quarantine")
    return ingest.quarantine_files(
        read_table(spark, data_dir, "log_files"), quarantine_path
    )


AUDIT_FILES_SQL = f"""
WITH {FILE_CTES}
SELECT file_path, status, if(status = 'usable', ip_position, NULL) AS ip_position,
       if(status = 'usable', len(header), NULL)::INT AS header_fields,
       if(status = 'usable', len(lines) - 1, NULL) AS records
FROM files"""


def header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize distinct header layouts to detect schema drift before it causes rejected files."""
    return file_audit.header_variants(read_table(spark, data_dir, "log_files"))


HEADER_VARIANTS_SQL = f"""
WITH {FILE_CTES}
SELECT array_to_string(header, '|') AS header, count(*) AS files,
       count(*) FILTER (status = 'usable') AS usable_files,
       count(DISTINCT environment) AS environments,
       min(modified_at) AS first_modified, max(modified_at) AS last_modified
FROM files WHERE status IN ('usable', 'no_column') GROUP BY 1"""


def ragged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with too few or too many fields, and flag whether their address is valid."""
    return file_audit.ragged_records(read_table(spark, data_dir, "log_files"))


RAGGED_RECORDS_SQL = f"""
WITH {FILE_CTES}
SELECT file_path, record_no, len(header)::INT AS header_fields, len(fields)::INT AS record_fields,
       source_ip, {IS_VALID_SQL} AS kept
FROM file_records WHERE len(header) <> len(fields)"""


def reduction_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input files, bytes and records per environment, and how many passed validation."""
    return file_audit.reduction_funnel(read_table(spark, data_dir, "log_files"))


REDUCTION_FUNNEL_SQL = f"""
WITH {FILE_CTES},
arrived AS (
    SELECT environment, count(*) AS files,
           coalesce(sum(octet_length(file_bytes)), 0)::BIGINT AS size_bytes,
           count(*) FILTER (status = 'usable') AS usable_files
    FROM files WHERE environment IS NOT NULL GROUP BY ALL)
SELECT arrived.*, count(record_no) AS records, count(*) FILTER ({IS_VALID_SQL}) AS valid_records,
       count(DISTINCT source_ip) FILTER ({IS_VALID_SQL}) AS addresses
FROM arrived LEFT JOIN file_records USING (environment) GROUP BY ALL"""


def salvage_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover addresses from rejected log files and report the repairs applied to each file."""
    return salvage.salvage(read_table(spark, data_dir, "log_files"))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-for-byte duplicates of earlier files, regardless of file name."""
    return file_audit.duplicate_files(read_table(spark, data_dir, "log_files"))


DUPLICATE_FILES_SQL = """
SELECT file_path,
       first(file_path) OVER (PARTITION BY file_bytes ORDER BY modified_at, file_path)
           AS original_path,
       octet_length(file_bytes) AS size_bytes,
       count(*) OVER (PARTITION BY file_bytes) AS group_files
FROM log_files WHERE octet_length(file_bytes) > 0 QUALIFY file_path <> original_path"""


def missing_file_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing files from gaps in each source's part numbers."""
    return file_audit.missing_parts(read_table(spark, data_dir, "log_files"))


MISSING_FILE_PARTS_SQL = rf"""
WITH parts AS (
    SELECT DISTINCT regexp_replace(file_path, '/?[^/]*$', '') AS folder,
           {ENVIRONMENT_SQL} AS environment,
           TRY_CAST(regexp_extract(file_path, '(?:^|/)[^./ ]* [^./ ]* ([0-9]{{1,9}})\.csv$', 1)
                    AS BIGINT) AS part
    FROM log_files)
SELECT folder, environment,
       lag(part, 1, 0) OVER (PARTITION BY folder, environment ORDER BY part) + 1 AS first_missing,
       part - 1 AS last_missing
FROM parts WHERE part > 0 QUALIFY first_missing <= last_missing"""
