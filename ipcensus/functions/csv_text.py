"""Column expressions that parse the logs' CSV dialect.

Spark's CSV reader applies one header to every file and silently repairs malformed quotes. The logs
need per-file headers and exact validation, so the dialect is implemented here:

* fields are comma-delimited; LF, CRLF, CR or the end of the text terminates a record;
* a quote opens a quoted field only at the start of a field and is a literal elsewhere;
* inside quotes, ``""`` is an escaped quote, and commas and line breaks are literals;
* lines that are empty or contain only spaces and tabs are skipped;
* whitespace is not trimmed, and backslash is not an escape character.

All quantifiers are possessive, so matching takes linear time and constant stack space on any
input. Text without quotes, the common case, takes a fast path that avoids regex matching.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ipcensus.functions.numbers import parse_integer_if_matches

BYTE_ORDER_MARK = b"\xef\xbb\xbf"

_QUOTED_FIELD_PREFIX = r'(?<![^,\r\n])"(?:[^"]++|"")*+'
_BLANK_LINES = r"(?:[ \t]*+[\r\n])*+"
_LINE = rf'(?:[^"\r\n]++|{_QUOTED_FIELD_PREFIX}"?+|")++'
_BALANCED_QUOTES = rf'\A(?:[^"]++|{_QUOTED_FIELD_PREFIX}"|(?<=[^,\r\n])")*+\z'
_FIELD_AND_COMMA = rf'((?:{_QUOTED_FIELD_PREFIX}")?+[^,]*+),'
# A quoted field is a run of adjacent quoted sections; each but the first keeps its opening quote.
_QUOTED_SECTION = r'(?:\A"|\G("))([^"]*+)"'
_INTEGER = r"\A *-?\d{1,18} *\z"


def decode(content: Column) -> Column:
    """Cast bytes to a string, stripping a leading BOM. Keep invalid bytes for ``is_valid_utf8``."""
    has_bom = F.substring(content, 1, len(BYTE_ORDER_MARK)) == F.lit(BYTE_ORDER_MARK)
    without_bom = F.substr(content, F.lit(len(BYTE_ORDER_MARK) + 1))
    return F.when(has_bom, without_bom).otherwise(content).cast("string")


def ends_in_quotes(text: Column) -> Column:
    """Return whether the text ends inside an unterminated quoted field."""
    return text.contains('"') & ~text.rlike(_BALANCED_QUOTES)


def has_record(text: Column) -> Column:
    """Return whether the text contains a non-blank line."""
    return text.rlike(r"[^ \t\r\n]")


def first_record(text: Column) -> Column:
    """Return the first raw record, or an empty string if there is none."""
    return F.regexp_extract(text, rf"\A{_BLANK_LINES}(?![ \t]*+\z)({_LINE})", 1)


def split_records(text: Column) -> Column:
    """Split the text into raw records, in order. The result may include blank lines."""
    matched_records = F.regexp_extract_all(text, F.lit(_LINE), 0)
    line_feed = F.lit("\n")
    normalized = F.replace(
        F.replace(text, F.lit("\r\n"), line_feed), F.lit("\r"), line_feed
    )
    return F.when(text.contains('"'), matched_records).otherwise(
        F.split(normalized, "\n")
    )


def records(text: Column) -> Column:
    """Return the non-blank raw records in order, starting with the header."""
    return F.filter(split_records(text), lambda line: line.rlike(r"[^ \t]"))


def split_raw_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    matched_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(record.contains('"'), matched_fields).otherwise(F.split(record, ","))


def unquote(raw_field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes inside them."""
    unquoted = F.regexp_replace(raw_field, _QUOTED_SECTION, "$1$2")
    return F.when(raw_field.startswith('"'), unquoted).otherwise(raw_field)


def fields(record: Column) -> Column:
    """Split a record into unquoted fields."""
    return F.transform(split_raw_fields(record), unquote)


def field_count(record: Column) -> Column:
    """Return the number of fields in a record."""
    return F.size(split_raw_fields(record))


def get_field(record: Column, position: Column) -> Column:
    """Return the unquoted field at a 1-based position, or null if the record is too short."""
    raw_field = F.get(split_raw_fields(record), position - 1)
    return (
        F.when(
            record.contains('"'), F.regexp_replace(raw_field, _QUOTED_SECTION, "$1$2")
        )
        .when(position == 1, F.substring_index(record, ",", 1))
        .otherwise(raw_field)
    )


def get_field_or_empty(record: Column, position: Column) -> Column:
    """Like :func:`get_field`, but return an empty string if the record is too short.

    The record is split only if a quote appears in or before the requested field.
    """
    # If the record has too few fields, the prefix ends with the appended comma, which yields "".
    comma = F.lit(",")
    prefix = F.call_function(
        "substring_index", F.concat(record, comma), comma, position
    )
    parsed_field = F.coalesce(get_field(record, position), F.lit(""))
    has_quote = record.contains('"') & prefix.contains('"')
    return F.when(has_quote, parsed_field).otherwise(F.substring_index(prefix, ",", -1))


def find_header_position(header: Column, column_names: Sequence[str]) -> Column:
    """Return the 1-based position of the first header field in ``column_names``, or null."""
    positions = [
        F.nullif(F.array_position(header, name), F.lit(0)) for name in column_names
    ]
    return F.array_min(F.array(*positions)).cast("int")


def parse_integer(value: Column) -> Column:
    """Parse up to 18 digits, with an optional minus sign and space padding; null otherwise."""
    return parse_integer_if_matches(value, _INTEGER)
