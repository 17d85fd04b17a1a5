"""Queries that detect near-duplicate and redundant files by address overlap."""

from pyspark.sql import DataFrame, SparkSession

from ipcensus.operators import cover, similarity
from ipcensus.sources.feed import read_sightings
from ipcensus.sources.tables import read_table

_LINKS = """
members AS (
    SELECT *, count(*) OVER (PARTITION BY file_path) AS size
    FROM (SELECT DISTINCT file_path, source_ip FROM log_records WHERE source_ip IS NOT NULL)
    QUALIFY size >= 20),
links AS MATERIALIZED (
    SELECT a.file_path AS path_a, b.file_path AS path_b, count(*) AS shared,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM members a JOIN members b ON a.source_ip = b.source_ip AND a.file_path <> b.file_path
    GROUP BY a.file_path, b.file_path, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*)))"""


def similar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file pairs whose address sets have high Jaccard similarity, such as resent exports."""
    return similarity.similar_files(read_table(spark, data_dir, "log_records"))


SIMILAR_FILES_SQL = f"WITH {_LINKS} SELECT * FROM links WHERE path_a < path_b"


def file_copy_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files derived from the same export into connected components of near-duplicates."""
    return similarity.copy_families(read_table(spark, data_dir, "log_records"))


def minimal_file_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files to retain to rebuild the inventory, as an irredundant set cover."""
    return cover.irredundant_cover(read_sightings(spark, data_dir))
