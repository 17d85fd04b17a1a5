"""Tests for the file name, IP address, CSV parsing and date column functions."""

import random
import socket
from datetime import date
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ipcensus.functions import addresses, csv_text, dates, names
from tests import brute_force
from tests.samples import EDGE_CASE_ADDRESSES, make_timestamp


@pytest.fixture
def value(spark):
    return F.col("value")


def evaluate(spark, values, *expressions) -> dict:
    """Map each input value to its result, or to a tuple of results for multiple expressions."""
    df = spark.createDataFrame(pa.table({"value": list(values)})).repartition(4)
    results = df.select("value", *expressions).collect()
    return {row[0]: row[1] if len(expressions) == 1 else row[1:] for row in results}


def test_classify_name_returns_first_violated_rule(spark, value):
    expected = {
        "West Live.csv": "ok",
        "v1.2/.inbox/West Live 3.csv": "ok",
        " .csv": "ok",
        "West  .csv": "ok",
        "Combined.csv": "pieces",
        "a b c d.csv": "pieces",
        "West Live/x.csv": "pieces",
        ".Combined_0.csv": "dots",
        "West Live": "dots",
        "West Live.CSV": "extension",
        "West Live.csv\n": "extension",
    }
    assert evaluate(spark, expected, names.classify_name(value)) == expected


def test_extracts_site_folder_environment_and_part_from_path(spark, value):
    expected = {
        "s1/day/West Live 07.csv": ("s1", "s1/day", "West Live", "07"),
        "R+D A%20B.csv": ("", "", "R+D A%20B", None),
        "s2/West  .csv": ("s2", "s2", "West ", ""),
    }
    extractors = (names.site, names.folder, names.environment, names.part_id)
    assert (
        evaluate(spark, expected, *[extract(value) for extract in extractors])
        == expected
    )


def normalize_ip_with_libc(text: str) -> str | None:
    try:
        return socket.inet_ntoa(socket.inet_aton(text))
    except OSError:
        return None


def test_is_valid_matches_libc_for_all_octets_up_to_four_digits(spark, value):
    octets = [
        "".join(digits)
        for size in range(5)
        for digits in product("0123456789", repeat=size)
    ]
    texts = [
        template.format(octet)
        for octet in octets
        for template in ("{}.1.1.1", "1.1.1.{} ")
    ]
    expected = {text: normalize_ip_with_libc(text) is not None for text in texts}
    assert evaluate(spark, texts, addresses.is_valid(value)) == expected


def test_lenient_ip_parsing_matches_libc(spark, value):
    numbers = [
        "",
        "0",
        "00",
        "7",
        "08",
        "010",
        "255",
        "256",
        "0377",
        "0400",
        "65535",
        "65536",
        "16777215",
        "16777216",
        "4294967295",
        "4294967296",
        "037777777777",
        "040000000000",
        "0x0",
        "0XfF",
        "0x100",
        "0xffffffff",
        "0x100000000",
        "0xg",
        "0x" + "0" * 30 + "a",
        "0" * 30 + "17",
        "9" * 25,
        "+1",
        "１",
    ]
    rng = random.Random(1)
    texts = set(filter(None, EDGE_CASE_ADDRESSES)) | {
        ".".join(rng.choices(numbers[:10], k=rng.randrange(5)) + [last_part]) + suffix
        for last_part in numbers * 40
        for suffix in ("", " x.y", "\n", "x")
    }
    expected = {text: normalize_ip_with_libc(text) for text in texts}
    assert (
        evaluate(
            spark, texts, addresses.long_to_ip(addresses.ip_to_long_lenient(value))
        )
        == expected
    )


def test_lenient_ip_parsing_rejects_hex_prefix_without_digits(spark, value):
    expected = {"0x": None, "1.0X.1": None}
    assert evaluate(spark, expected, addresses.ip_to_long_lenient(value)) == expected


def test_ip_to_long_parses_octets_as_decimal(spark, value):
    expected = {"12.0.6.1": 201328129, "0.0.0.010\r\n": 10, "0377.0.0.0": 377 << 24}
    assert evaluate(spark, expected, addresses.ip_to_long(value)) == expected


def test_invalid_addresses_have_rejection_reason(spark, value):
    expected = {
        "10.0.0.010\t": None,
        None: "missing",
        " \v": "missing",
        "10.1": "not_four_parts",
        "\xa0": "not_four_parts",
        "...": "bad_octet",
        " 10.0.0.1": "bad_octet",
        "10.0.0.1\x85": "bad_octet",
    }
    assert evaluate(spark, expected, addresses.rejection_reason(value)) == expected


def test_csv_parsing_matches_reference_parser_for_all_short_inputs(spark, value):
    texts = [
        "".join(chars)
        for size in range(7)
        for chars in product('a,"\n\r ', repeat=size)
    ]
    records = F.transform(csv_text.records(value), csv_text.fields)
    parsed = evaluate(spark, texts, F.when(~csv_text.ends_in_quotes(value), records))
    assert parsed == {text: brute_force.parse_csv(text) for text in texts}


def test_get_field_and_field_count_match_reference_parser(spark, value):
    texts = [
        "".join(chars) for size in range(1, 8) for chars in product('a,"', repeat=size)
    ]
    fields_by_text = {
        text: parsed[0] for text in texts if (parsed := brute_force.parse_csv(text))
    }
    field_cols = [csv_text.get_field(value, F.lit(position)) for position in (1, 2, 3)]
    assert evaluate(
        spark, fields_by_text, csv_text.field_count(value), *field_cols
    ) == {
        text: (len(fields), *[*fields, None, None][:3])
        for text, fields in fields_by_text.items()
    }


def test_multi_megabyte_field_does_not_overflow_stack(spark, value):
    text = 'a\n"' + 'x""\n' * 500_000 + '",b\n'
    length = F.length(csv_text.get_field(csv_text.records(value)[1], F.lit(1)))
    actual = evaluate(spark, [text], csv_text.ends_in_quotes(value), length)
    assert actual[text] == (False, 1_500_000)


def test_parse_integer_accepts_only_plain_integers(spark, value):
    malformed = dict.fromkeys(["1" * 19, "+1", "1.0", "\t1"])
    expected = {" -7 ": -7, "9" * 18: int("9" * 18), **malformed}
    assert evaluate(spark, expected, csv_text.parse_integer(value)) == expected


def test_date_and_week_truncation_use_utc(spark, value):
    timestamps = [make_timestamp(microseconds=-1), make_timestamp(6, hours=23)]
    actual = evaluate(spark, timestamps, dates.utc_date(value), dates.utc_week(value))
    assert sorted(actual.values()) == [
        (date(2025, 3, 2), date(2025, 2, 24)),
        (date(2025, 3, 9), date(2025, 3, 3)),
    ]
