"""Tests for recovering IP addresses from rejected logs. All corruption here is synthetic."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ipcensus import settings
from ipcensus.operators.salvage import salvage
from ipcensus.queries.input_files import salvage_rejected_files
from ipcensus.sources import chunks, logs
from tests import brute_force
from tests.comparison import sort_rows, collect_sorted
from tests.samples import make_archive_df, write_files

VALID_CSV = 'Note,Source IP,Count\r\n"a, b",10.0.0.1,5\r\nx,none,1\r\n\r\nx,10.0.0.2,7\r\nx,10.0.0.1,1\r\n'

RECOVERABLE_CASES = [
    ("encoding", VALID_CSV.encode("utf-16")),
    ("encoding", VALID_CSV.encode("utf-16-be")),
    ("encoding", VALID_CSV.replace("x,", "ਊⰬ,").encode("utf-16-le")),
    ("encoding", VALID_CSV.replace("x,", "café,").encode("latin-1")),
    ("delimiter", VALID_CSV.replace(",", ";").encode("utf-8-sig")),
    ("delimiter", VALID_CSV.replace(",", "\t").replace("x", "").encode()),
    ("delimiter", VALID_CSV.replace(",", "|").encode()),
    ("title", VALID_CSV.replace("Source IP", "source ip").encode()),
    ("title", VALID_CSV.replace("Source IP", "Sorce IP").encode()),
    (
        "title",
        VALID_CSV.replace("Source IP", "src_ip").replace("a, b", "a\nb").encode(),
    ),
    ("title", VALID_CSV.replace(",", ", ").encode()),
    ("no_header", VALID_CSV.partition("\n")[2].encode()),
    ("quote", VALID_CSV.replace("x,none,1", 'x,none,"cut').encode()),
    ("quote", VALID_CSV.replace("x,10.0.0.2", '"x,10.0.0.2').encode()),
    ("encoding+delimiter+title", VALID_CSV.replace(",", ";").upper().encode("utf-16")),
]

UNSALVAGEABLE_CONTENTS = [
    None,
    b"",
    VALID_CSV.encode(),
    VALID_CSV.replace("Source IP", "Destination IP").encode(),
    VALID_CSV.replace("Source IP", "Source ID").encode(),
    b"10.0.0.1,10.0.0.2\n10.0.0.3,10.0.0.4\n",
    b"The sensor 10.0.0.1 moves next week.\n",
    bytes(range(256)),
    b"\xff\xfe\x00",
]


def test_recovers_exact_addresses_from_malformed_logs(spark):
    files = {
        f"A b {index}.csv": content
        for index, (_, content) in enumerate(RECOVERABLE_CASES)
    }
    result_df = salvage(make_archive_df(spark, files)).select(
        "file_path", "repairs", "source_ip", "records"
    )
    assert collect_sorted(result_df) == sort_rows(
        (f"A b {index}.csv", repairs, address, record_count)
        for index, (repairs, _) in enumerate(RECOVERABLE_CASES)
        for address, record_count in (("10.0.0.1", 2), ("10.0.0.2", 1))
    )


def test_skips_ambiguous_unrecoverable_and_valid_files(spark):
    files = {
        f"A b {index}.csv": content
        for index, content in enumerate(UNSALVAGEABLE_CONTENTS)
    }
    assert (
        collect_sorted(
            salvage(
                make_archive_df(spark, {**files, "notes.txt": RECOVERABLE_CASES[0][1]})
            )
        )
        == []
    )


@pytest.mark.parametrize("block_bytes", [1, 7, 40, 1 << 20])
def test_directory_tree_matches_archive_at_any_block_size(
    spark, configure, monkeypatch, tmp_path, block_bytes
):
    configure(settings.BLOCK_BYTES, block_bytes)
    monkeypatch.setattr(chunks, "_BLOCKS_PER_TASK", 500)
    contents = [content for _, content in RECOVERABLE_CASES] + UNSALVAGEABLE_CONTENTS[
        1:
    ]
    contents += [
        f"\n \r\n{VALID_CSV}".encode(codec)
        for codec in ("utf-16", "utf-16-le", "utf-16-be")
    ]
    # Whether a column holds mostly addresses is determined per file, not per chunk.
    contents += [b"10.0.0.1\n" * ip_count + b"word\n" * 9 for ip_count in (9, 10)]
    contents += [b"\n\n10.0.0.1,\xff\n10.0.0.2\n", b'10.0.0.1\n"cut\n10.0.0.1\n']
    files = {f"A b {index}.csv": content for index, content in enumerate(contents)}
    tree_df = salvage(logs.read_tree(spark, write_files(tmp_path, files)))
    assert collect_sorted(tree_df) == collect_sorted(
        salvage(make_archive_df(spark, files))
    )


def test_recovers_only_addresses_present_in_rejected_files(spark, data_dir):
    log_files = pq.read_table(f"{data_dir}/log_files.parquet").to_pylist()
    contents = {file["file_path"]: file["file_bytes"] for file in log_files}
    rows = salvage_rejected_files(spark, data_dir).collect()
    assert {row.status for row in rows} == {"bad_encoding", "open_quote", "no_column"}
    for path, status in {(row.file_path, row.status) for row in rows}:
        assert brute_force.read_log(contents[path])[0] == status
        text = contents[path].replace(b"\0", b"").decode("latin-1")
        source_counts = Counter(re.findall(r"\d+\.\d+\.\d+\.\d+", text))
        recovered_counts = Counter(
            {row.source_ip: row.records for row in rows if row.file_path == path}
        )
        assert recovered_counts <= source_counts
        assert recovered_counts.total() >= 0.75 * source_counts.total()
