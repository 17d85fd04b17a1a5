"""Validate raw log files and parse them into records.

The input is any DataFrame with ``file_path`` and ``file_bytes``: an archive table, the chunks of a
folder tree, or the output of a custom reader. Each row is validated and split within its partition,
so resolving each file's header requires neither a join nor a second pass.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ipcensus.functions import csv_text, names
from ipcensus.sources.chunks import as_chunks, read_chunks
from ipcensus.sources.feed import filter_log_rows
from ipcensus.sources.tree import Listing, list_tree

USABLE = "usable"

# Header names of the columns that sensors export; the rate column has two spellings.
ADDRESS_HEADER = "Source IP"
COUNT_HEADER = "Count"
RATE_HEADERS = ("Events per Second", "Events / Second")


def list_logs(spark: SparkSession, root: str) -> Listing:
    """List the files under ``root`` that match the log naming pattern."""
    return list_tree(spark, root).where(names.is_log("file_path"))


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """Return chunks for all files under ``root``. Only logs are read; others have null bytes."""
    listing = list_tree(spark, root)
    is_log = names.is_log("file_path")
    non_log_files = listing.files.where(~is_log).withColumn("is_first", F.lit(True))
    chunks = read_chunks(listing.where(is_log), with_damaged_lines=True)
    return chunks.unionByName(non_log_files, allowMissingColumns=True)


def inspect_content(files: DataFrame) -> DataFrame:
    """Validate file content, regardless of file name. Any fault rejects the whole file.

    ``status``
        The first of ``unfetched``, ``bad_encoding``, ``open_quote``, ``empty`` and ``no_column``
        that applies, otherwise ``usable``. A ``fault`` reported by the reader takes precedence.
    ``header``
        The fields of the first record, if the file is readable CSV.
    ``ip_position``, ``count_position``, ``rate_position``
        The 1-based positions of the known columns.
    ``text``
        The decoded content of a usable file.
    """
    text = F.col("text")
    fault = F.col("fault")
    header = F.col("header")
    content_fault = (
        F.when(text.isNull(), "unfetched")
        .when(~F.is_valid_utf8(text), "bad_encoding")
        .when(csv_text.ends_in_quotes(text), "open_quote")
        .when(F.col("first_record") == "", "empty")
    )
    has_ip_column = F.col("ip_position").isNotNull()
    return (
        as_chunks(files)
        .withColumn("text", csv_text.decode(F.col("file_bytes")))
        .withColumn("first_record", csv_text.first_record(text))
        .withColumn("fault", F.coalesce(fault, content_fault))
        .withColumn(
            "header", F.when(fault.isNull(), csv_text.fields(F.col("first_record")))
        )
        .withColumns(
            {
                "ip_position": csv_text.find_header_position(header, [ADDRESS_HEADER]),
                "count_position": csv_text.find_header_position(header, [COUNT_HEADER]),
                "rate_position": csv_text.find_header_position(header, RATE_HEADERS),
            }
        )
        .withColumns(
            {
                "status": F.coalesce(
                    fault, F.when(has_ip_column, USABLE).otherwise("no_column")
                ),
                "text": F.when(has_ip_column, text),
            }
        )
        .drop("fault", "first_record")
    )


def inspect_logs(files: DataFrame) -> DataFrame:
    """Apply :func:`inspect_content` to log files only, and add their ``environment``."""
    return inspect_content(filter_log_rows(files))


def column_by_header(*aliases: str) -> Column:
    """Extract an additional field from a record by looking up its name in the file's header."""
    return csv_text.get_field(
        F.col("record"), csv_text.find_header_position(F.col("header"), aliases)
    )


def parse_records(inspected_files: DataFrame) -> DataFrame:
    """Return one row per data record in the usable files, with a 1-based ``record_no`` per file.

    ``record`` is the raw text. ``source_ip``, ``event_count`` and ``events_per_second`` are
    extracted by header position and are null if empty, missing or, for numeric fields, malformed.
    """
    records = csv_text.records(F.col("text"))
    return (
        inspected_files.select("*", F.posexplode(records).alias("place", "record"))
        .where(F.col("place") > 0)
        .withColumn("record_no", F.col("records_before") + F.col("place"))
        .drop("place", "records_before")
        .transform(_with_address)
        .transform(with_numbers)
    )


def parse_lines(inspected_files: DataFrame) -> DataFrame:
    """Parse addresses only: a cheaper :func:`parse_records` for callers that drop invalid ones.

    Headers and blank lines are kept, since neither contains a valid address. An unusable file
    yields one row of nulls so that it can be accounted for in the same pass.
    """
    lines = F.explode_outer(csv_text.split_records(F.col("text")))
    return _with_address(inspected_files.withColumn("record", lines))


def with_numbers(records: DataFrame) -> DataFrame:
    """Add each record's ``event_count`` and ``events_per_second``."""
    positions = {
        "event_count": F.col("count_position"),
        "events_per_second": F.col("rate_position"),
    }
    # Use a separate column per step, or Spark would re-evaluate it in every branch of a CASE.
    fields = {
        name: csv_text.get_field_or_empty(F.col("record"), pos)
        for name, pos in positions.items()
    }
    integers = {name: csv_text.parse_integer(F.col(name)) for name in positions}
    return records.withColumns(fields).withColumns(integers)


def _with_address(records: DataFrame) -> DataFrame:
    address = csv_text.get_field_or_empty(F.col("record"), F.col("ip_position"))
    return records.drop("text", "file_bytes").withColumn(
        "source_ip", F.nullif(address, F.lit(""))
    )
