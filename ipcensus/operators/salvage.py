"""Recover addresses from logs that the strict reader rejects.

The strict reader rejects a whole file on a single error. Most such files are recoverable: they use
UTF-16 or semicolons, have a misspelled or missing header, or end in an unterminated quote. This
lenient reader applies repairs and reports them, so users can decide whether to trust the result.
It never guesses the address column: a header with only, say, ``Destination IP`` yields no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipcensus.functions import addresses, csv_text
from ipcensus.operators.joins import join_lookup
from ipcensus.sources import logs
from ipcensus.sources.chunks import LEGIBLE_FAULTS
from ipcensus.workspace import materialize, materialized

# Candidate delimiters, in order of preference.
DELIMITERS = (",", ";", "\t", "|")

# Header aliases for the source address column, normalized to lowercase letters only.
ADDRESS_ALIASES = (
    "sourceip",
    "srcip",
    "sourceaddress",
    "sourceipaddress",
    "srcaddr",
    "ipsource",
)

# A headerless file is accepted if exactly one column's ratio of valid addresses exceeds this.
MIN_ADDRESS_COLUMN_RATIO = 0.5

_FILE_KEYS = ["file_path", "environment", "status"]


@materialized
def salvage(files: DataFrame) -> DataFrame:
    """Recover valid addresses from rejected logs, returning one row per file and address.

    ``status`` is the rejection reason, ``repairs`` lists the repairs applied, and ``records`` counts
    the address's occurrences in the file. ``files`` is an archive or the output of ``logs.read_tree``.
    Each chunk starts with its file's first line, so chunks can be parsed independently.
    """
    content_cols = [
        name for name in ("damaged_lines", "file_bytes") if name in files.columns
    ]
    rejected = materialize(
        logs.inspect_logs(files)
        .where(F.col("status").isin(*LEGIBLE_FAULTS, "no_column"))
        .select(*_FILE_KEYS, "is_first", F.coalesce(*content_cols).alias("file_bytes"))
    )
    address_counts = materialize(
        _count_addresses(
            _with_candidate_columns(_with_parsed_rows(_with_ascii_text(rejected)))
        )
    )
    is_address_column = F.col("is_titled") | (F.col("share") > MIN_ADDRESS_COLUMN_RATIO)
    valid_count = F.sum(F.when(F.col("source_ip").isNotNull(), F.col("records")))
    unambiguous_columns = (
        address_counts.groupBy("file_path", "is_titled", "position")
        .agg((valid_count / F.sum("records")).alias("share"))
        .where(is_address_column)
        .groupBy("file_path")
        .agg(F.min("position").alias("position"), F.count("*").alias("candidates"))
        .where(F.col("candidates") == 1)
    )
    recovered = join_lookup(
        address_counts.dropna(),
        unambiguous_columns,
        ["file_path", "position"],
        "left_semi",
    )
    return recovered.select(*_FILE_KEYS, "repairs", "source_ip", "records")


def _count_addresses(chunks: DataFrame) -> DataFrame:
    """Count rows per candidate column and ``source_ip``, grouping invalid values under null."""
    field = F.get("row", F.col("position") - 1)
    is_repeated_header = ~F.col("is_first") & (F.col("place") == 0)
    metadata_cols = [*_FILE_KEYS, "repairs", "is_titled"]
    # Use outer explodes: with a plain explode, Spark infers filters that repeatedly reparse each chunk.
    return (
        chunks.withColumn("repairs", _repair_labels())
        .select(
            *metadata_cols,
            "is_first",
            "candidates",
            F.posexplode_outer("rows").alias("place", "row"),
        )
        .where(~is_repeated_header)
        .withColumn("position", F.explode_outer("candidates"))
        .where(F.col("position").isNotNull())
        .groupBy(
            *metadata_cols,
            "position",
            F.when(addresses.is_valid(field), field).alias("source_ip"),
        )
        .agg(F.count("*").alias("records"))
    )


def _with_ascii_text(files: DataFrame) -> DataFrame:
    """Decode each file into ``text``. Only ASCII must be preserved to parse addresses and headers.

    Latin-1 decodes any byte sequence without errors. UTF-16 is detected by its BOM or a zero byte in
    the first character, and only its code units with a zero high byte are kept.
    """
    raw = F.col("raw")
    is_little_endian = raw.rlike(r"\A(?:\xFF\xFE|[^\x00]\x00)")
    is_big_endian = raw.rlike(r"\A(?:\xFE\xFF|\x00[^\x00])")
    text = (
        F.when(is_little_endian, F.regexp_replace(raw, r"(?s)(.)\x00|..?", "$1"))
        .when(is_big_endian, F.regexp_replace(raw, r"(?s)\x00(.)|..?", "$1"))
        .otherwise(F.regexp_replace(raw, r"\A\xEF\xBB\xBF", ""))
    )
    is_recoded = is_little_endian | is_big_endian | (F.col("status") == "bad_encoding")
    with_raw = files.withColumn("raw", F.decode("file_bytes", "ISO-8859-1"))
    return with_raw.withColumns({"text": text, "is_recoded": is_recoded})


def _with_parsed_rows(files: DataFrame) -> DataFrame:
    """Add the detected ``delimiter`` and ``rows``, the trimmed fields of each line."""
    text = F.col("text")
    delimiter = F.col("delimiter")
    # If the quoting or encoding is malformed, do not let quoted fields span multiple lines.
    physical_lines = F.filter(F.split(text, r"[\r\n]"), csv_text.has_record)
    is_malformed = F.col("has_open_quote") | F.col("is_recoded")
    lines = F.when(is_malformed, physical_lines).otherwise(csv_text.records(text))
    field_pattern = F.format_string(
        ' *+("(?:[^"]++|"")*+"|[^%1$s]*+)[^%1$s]*+[%1$s]', delimiter
    )

    def parse_fields(line: Column) -> Column:
        raw_fields = F.regexp_extract_all(
            F.concat(line, delimiter), F.col("field_pattern"), 1
        )
        return F.transform(
            raw_fields, lambda field: F.btrim(field, F.lit('" \t\r\n\v\f'))
        )

    return (
        files.withColumn("has_open_quote", F.col("status") == "open_quote")
        .withColumn("lines", lines)
        .withColumn("delimiter", _detect_delimiter(F.get("lines", 0)))
        .withColumn("field_pattern", field_pattern)
        .withColumn("rows", F.transform("lines", parse_fields))
    )


def _detect_delimiter(line: Column) -> Column:
    unquoted = F.regexp_replace(line, r'"[^"]*+"', "")
    candidates = [
        F.struct(
            F.regexp_count(unquoted, F.lit(f"[{delimiter}]")).alias("uses"),
            F.lit(-index).alias("preference"),
            F.lit(delimiter).alias("delimiter"),
        )
        for index, delimiter in enumerate(DELIMITERS)
    ]
    return F.greatest(*candidates)["delimiter"]


def _with_candidate_columns(files: DataFrame) -> DataFrame:
    """Add candidate address column positions: the header match, or all columns if headerless."""
    first_row = F.col("first_row")

    def is_address_header(header: Column) -> Column:
        normalized = F.regexp_replace(F.lower(header), "[^a-z]", "")
        # Require the "ip" suffix so that "Source ID" is not accepted as a typo.
        is_fuzzy_match = normalized.endswith("ip") & (
            F.levenshtein(normalized, F.lit(ADDRESS_ALIASES[0])) <= 2
        )
        return normalized.isin(*ADDRESS_ALIASES) | is_fuzzy_match

    header_position = F.nullif(
        F.array_position(F.transform(first_row, is_address_header), True), F.lit(0)
    )
    candidates = F.when(F.col("is_titled"), F.array("titled")).when(
        F.col("is_headerless"), F.sequence(F.lit(1), F.size(first_row))
    )
    return (
        files.withColumn("first_row", F.get("rows", 0))
        .withColumn("is_headerless", F.exists(first_row, addresses.is_valid))
        .withColumn("titled", header_position.cast("int"))
        .withColumn("is_titled", F.col("titled").isNotNull())
        .withColumn("candidates", candidates)
    )


def _repair_labels() -> Column:
    exact_header_pattern = F.format_string(
        r'(?:\A|[%1$s])"?%2$s"?(?:[%1$s]|\z)', "delimiter", F.lit(logs.ADDRESS_HEADER)
    )
    repair_conditions = {
        "encoding": F.col("is_recoded"),
        "quote": F.col("has_open_quote"),
        "delimiter": F.col("delimiter") != DELIMITERS[0],
        "no_header": F.col("is_headerless"),
        "title": ~F.col("is_headerless")
        & ~F.rlike(F.get("lines", 0), exact_header_pattern),
    }
    return F.concat_ws(
        "+",
        *[F.when(condition, label) for label, condition in repair_conditions.items()],
    )
