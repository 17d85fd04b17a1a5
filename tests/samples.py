"""Small test datasets and builders. All names, addresses and corrupt files are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ipcensus.sources.tables import SCHEMAS

BASE_TIMESTAMP = datetime(2025, 3, 3, tzinfo=UTC)
HEADER = b"Source IP,Count,Events per Second\n"

EDGE_CASE_ADDRESSES = [
    None,
    "",
    " ",
    "\t\n",
    "NA",
    "null",
    "10.0.0",
    "10.0.0.1.2",
    "10.0.0.",
    "10..0.1",
    "10.0.0.256",
    "10.0.0.08",
    "10.0.0.0400",
    "10.0.0.0377",
    "0377.0377.0377.0377",
    "010.0.0.1",
    "10.0.0.01",
    "10.0.0.000000000000000000000000001",
    "10.0.0.1 ",
    "10.0.0.1\t",
    "10.0.0.1\n",
    "10.0.0.1\r",
    "10.0.0.1\r\n",
    "10.0.0.1\v\f",
    " 10.0.0.1",
    "10.0.0.1 x",
    "10.0.0.1\xa0",
    "10.0.0.1\x85",
    "10.0.0.1\x1c",
    "+10.0.0.1",
    "-1.0.0.1",
    "0x0a.0.0.1",
    "１０.0.0.1",
    "10.0.0.1:80",
    "::1",
    "0.0.0.0",
    "255.255.255.255",
    "0256.0.0.0",
    '10.0.0.1"',
    "10.0.0.1,",
    "#10.0.0.1",
    "167772161",
]

EDGE_CASE_PATHS = [
    " .csv",
    "  .csv",
    "West .csv",
    " Live.csv",
    "West  7.csv",
    "west live.csv",
    "R+D Lab.csv",
    "A%20B Lab 1.csv",
    "East,Old Live.csv",
    'Say"Hi Live.csv',
    "_held Lab 2.csv",
    "#1 Lab.csv",
    "Éa Live.csv",
    "Éa Live.csv",
    "Ａ Live.csv",
    "\U0001f600 Live.csv",
    "NULL NULL.csv",
    "a=b c:d.csv",
    "[x] {y}*.csv",
    "back\\slash Lab.csv",
    "two\nlines Lab.csv",
    "2025-01-01 10.csv",
    ".hidden/West Live 3.csv",
    "_retry/v1.2/West Live 007.csv",
    "a b.csv/West Live 0.csv",
    "s1/West Live 999999999.csv",
    "s1/West Live 1000000000.csv",
    "s1/West Live 7.csv",
    "Combined.csv",
    ".Combined_3.csv",
    "West.csv",
    "a b c d.csv",
    "West Live.CSV",
    "x.y z.csv",
    "West Live.csv.bak",
    "West Live.csv\n",
    "West Live",
    "a.csv b.csv",
    "papers/notes.txt",
]

EDGE_CASE_CONTENTS = [
    None,
    b"",
    b"\xef\xbb\xbf",
    b" \t\r\n\n ",
    b"Source IP",
    b"\xef\xbb\xbf\xef\xbb\xbfSource IP\n10.9.0.1\n",
    b"\n\xef\xbb\xbfSource IP\n10.9.0.2\n",
    b'\xef\xbb\xbf"Source IP",Count\r10.9.0.3,4\r\r10.9.0.4, -5 \r',
    b'\n \n"Note, long",Count,Source IP,Source IP\n"a\n\nb",1,10.9.0.5,10.9.0.6\nx\n,,,,\n',
    b'"Source "IP,Events / Second,Events per Second\n"10.9."0.7,1,2\n""\n10.9.0.8,1e3\n',
    b'Note,Source IP\n19" rack,10.9.0.9\n"spool\\",10.9.0.10\n "x,10.9.0.11\n',
    b"Source IP,Count\n10.9.0.12,999999999999999999\n10.9.0.13,1000000000000000000\n"
    + b"Source IP,Count\n",
    b'Source IP,Note\n10.9.0.14,"cut off\n10.9.0.15,\n',
    b'Source IP,Note\n10.9.0.16,"ends with two""',
    b"Source IP,Note\n10.9.0.17,caf\xe9\n",
    b"Source IP,Note\n10.9.0.18,\xed\xa0\x80\n",
    b"Source IP,Note\n10.9.0.19,\xc0\x80\n",
    b"Source IP,Note\n10.9.0.20,\xe2\x82",
    b"Source IP,Note\n10.9.0.21,\x00\x0b\x0c\xc2\x85\xe2\x80\xa8 x\n\x0b\n",
    "Source IP,Count\r\n10.9.0.22,1\r\n".encode("utf-16"),
    b"Source IP;Count\n10.9.0.23;1\n",
    b"Count, Source IP\n1, 10.9.0.24\n",
    b"Destination IP,Count\n10.9.0.25,1\n",
    b"10.9.0.26,1,0\n10.9.0.27,1,0\n",
    b"Source IP|Count\n",
    b"Source IP,Count\nnone,1\n",
    b'""\n',
]

EDGE_CASE_CIDR_BLOCKS = [
    None,
    "",
    "10.0.0.0",
    "10.0.0.0/33",
    "10.0.0.0/08",
    "010.0.0.0/8",
    " 10.0.0.0/8",
    "10.0.0.0/8\n",
    "10.0.0.256/24",
    "0.0.0.0/0",
    "10.9.9.9/8",
    "10.0.0.0/8",
    "10.0.1.7/29",
    "10.0.0.1/32",
    "10.0.0.0/23",
    "172.16.0.0/12",
    "255.255.255.255/31",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_timestamp(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp offset from BASE_TIMESTAMP, a Monday at midnight UTC."""
    return BASE_TIMESTAMP + timedelta(days=days, **timedelta_kwargs)


def make_log_file(*addresses: str) -> bytes:
    """Return the contents of a well-formed CSV log with one row per address."""
    return HEADER + "".join(f"{address},3,1\n" for address in addresses).encode()


def make_record(
    path: str,
    address: str | None,
    written_at: datetime = BASE_TIMESTAMP,
    landed: datetime | None = None,
    count: int | None = 1,
    rate: int | None = 0,
    number: int = 1,
) -> tuple:
    """Build a row of the log_records table."""
    return path, number, address, count, rate, written_at, landed or written_at


def make_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from rows, using the schema of the named table."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, table_name: str, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from rows, using the schema of the named table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_archive_df(
    spark: SparkSession, files: Mapping[str, bytes | None]
) -> DataFrame:
    """Build a log_files archive DataFrame from a mapping of path to content."""
    return make_df(
        spark,
        "log_files",
        [(path, BASE_TIMESTAMP, content) for path, content in files.items()],
    )


def write_files(root: Path, files: Mapping[str, bytes]) -> str:
    """Write files under the root directory and return its path."""
    root.mkdir(exist_ok=True)
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every table as Parquet and return the directory. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates, ties, boundary values and malformed text."""
    rng = random.Random(7)
    # Two contiguous address ranges: one crosses an octet boundary, the other a /16 boundary.
    hosts = [f"10.0.{offset // 256}.{offset % 256}" for offset in range(243, 280)]
    hosts += ["10.0.255.254", "10.0.255.255", "10.1.0.0", "10.1.0.1"]
    return {
        "log_files": _make_edge_case_files(rng, hosts),
        "log_records": _make_edge_case_records(rng, hosts),
        "worker_results": [
            (worker, address, path.removesuffix(".csv"))
            for worker in (-1, 0, 3, 17, 18)
            for address in EDGE_CASE_ADDRESSES[1:]
            for path in rng.sample(["", *EDGE_CASE_PATHS[:22]], 3)
        ]
        + [(3, "10.3.3.3", "West Live")] * 2,
        "published_rows": _make_edge_case_publications(rng, hosts),
        "address_blocks": [
            (
                block_id,
                cidr,
                rng.choice([None, "blue", "red"]),
                rng.choice([None, "West Live"]),
            )
            for block_id, cidr in enumerate(EDGE_CASE_CIDR_BLOCKS)
        ],
    }


def _make_edge_case_files(rng: random.Random, hosts: list[str]) -> list[tuple]:
    def quote_field(address: str | None) -> str:
        return '"' + (address or "").replace('"', '""') + '"'

    files = {
        path: make_log_file(
            *map(quote_field, rng.sample(EDGE_CASE_ADDRESSES, 12)),
            *rng.sample(hosts, 3),
        )
        for path in EDGE_CASE_PATHS
    }
    for i, content in enumerate(EDGE_CASE_CONTENTS):
        files[f"South Lab {2 * i}.csv"] = files[f"only-{i}/South Live.csv"] = content
    return [
        (path, make_timestamp(rng.choice([0, 28, 29, 40])), content)
        for path, content in files.items()
    ]


def _make_edge_case_records(rng: random.Random, hosts: list[str]) -> list[tuple]:
    paths = EDGE_CASE_PATHS + [
        f"s{site}/West Live {part}.csv" for site in (1, 2) for part in range(12)
    ]
    jitters = [timedelta(0), timedelta(microseconds=1), timedelta(microseconds=-1)]
    counts = [None, -1, 0, 1, 2, 3, 5, 400, 2**32, 2**53 + 1]
    rows = []
    for path in paths:
        for day in rng.sample(range(56), 3):
            written_at = make_timestamp(day) + rng.choice(jitters)
            addresses = (
                rng.choices(EDGE_CASE_ADDRESSES, k=4)
                + rng.choices(hosts, k=6)
                + ["10.0.0.1"]
            )
            version_rows = [
                (address, rng.choice(counts), rng.choice(counts))
                for address in addresses
            ]
            for delay in rng.sample([-0.5, 0, 1, 3, 9], rng.choice([1, 1, 2])):
                landed_at = written_at + timedelta(days=delay) + rng.choice(jitters)
                rows += [
                    (path, row_no, *row, written_at, landed_at)
                    for row_no, row in enumerate(version_rows, 1)
                ]
    for copy_no, start in enumerate([0, 0, 2, 4, 6, 6]):
        addresses = enumerate([None, *hosts[start : start + 24]], 1)
        rows += [
            make_record(
                f"copy-{copy_no}", address, make_timestamp(copy_no % 3), number=row_no
            )
            for row_no, address in addresses
        ]
    return rows + rng.sample(rows, 40)


def _make_edge_case_publications(rng: random.Random, hosts: list[str]) -> list[tuple]:
    environments = [None, "West Live", "WEST LIVE"]
    rows = [
        (1, make_timestamp(-3), 1, None, None),
        (4, make_timestamp(-30), 1, "10.0.0.1", "West Live"),
    ]
    for site in (1, 2, 3):
        for week in rng.sample(range(1, 8), 5):
            addresses = rng.choices(hosts[:6], k=8) + rng.choices(
                EDGE_CASE_ADDRESSES, k=8
            )
            rows += [
                (
                    site,
                    make_timestamp(-7 * week),
                    3 * position,
                    address,
                    rng.choice(environments),
                )
                for position, address in enumerate(addresses, 1)
            ]
    return rows
