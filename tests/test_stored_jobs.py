"""Tests for the side outputs, idempotency and crash recovery of table load and maintenance jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ipcensus.operators import publications
from ipcensus.operators.inventory import PAIR_SCHEMA
from ipcensus.plans import ingest, maintain
from ipcensus.sinks.table import Table
from ipcensus.sources import feed
from ipcensus.workspace import materialize, create_literal_frame
from tests.comparison import collect_sorted, rows_per_folder
from tests.samples import (
    HEADER,
    make_archive_df,
    make_timestamp,
    make_df,
    make_log_file,
    make_record,
    write_files,
)

LOG_PATH = "West Live.csv"


def make_sightings_df(spark, *records: tuple):
    return feed.filter_sightings(make_df(spark, "log_records", records))


def read_table_rows(spark, location) -> list[tuple]:
    return collect_sorted(Table(spark, str(location)).read())


def test_load_records_is_idempotent(spark, tmp_path):
    files = {
        LOG_PATH: make_log_file("10.0.0.1", ""),
        "A b.csv": HEADER,
        "C d.csv": b'"',
        "notes.txt": b"",
    }
    root = write_files(tmp_path / "logs", files)
    skipped_path = tmp_path / "skipped"
    for _ in range(2):
        loaded_df = ingest.load_records(
            spark, root, str(tmp_path / "records"), str(skipped_path)
        )
        assert collect_sorted(loaded_df) == [
            (LOG_PATH, 1, "West Live", "10.0.0.1", 3, 1),
            (LOG_PATH, 2, "West Live", None, 3, 1),
        ]
    assert read_table_rows(spark, skipped_path) == [
        ("C d.csv", "open_quote"),
        ("notes.txt", "bad_name"),
    ]
    assert list(tmp_path.glob("records/*/environment_key=West Live/*.parquet"))


def test_loads_environments_exceeding_partition_name_limit(spark, tmp_path):
    environments = ["A " + "%20" * 60, "A " + "%20" * 61, "B " + "🙂" * 62]
    root = write_files(
        tmp_path / "logs", {f"{name}.csv": make_log_file("1") for name in environments}
    )
    loaded_df = ingest.load_records(
        spark, root, str(tmp_path / "records"), str(tmp_path / "skipped")
    )
    assert collect_sorted(loaded_df.select("environment")) == [
        (name,) for name in environments
    ]
    assert len(list(tmp_path.glob("records/*/environment_key=*"))) == len(environments)


def test_rejected_files_are_quarantined(spark, tmp_path):
    ingest.quarantine_files(
        make_archive_df(spark, {LOG_PATH: HEADER, "A b.csv": None}), str(tmp_path)
    )
    assert read_table_rows(spark, tmp_path) == [("A b.csv", "unfetched")]


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, tmp_path, odd_dir):
    records_df = feed.read_table(spark, odd_dir, "log_records")
    rejected_df = ingest.quarantine_records(
        records_df, str(tmp_path / "good"), str(tmp_path / "bad")
    )
    accepted_df = Table(spark, str(tmp_path / "good")).read()
    assert collect_sorted(
        accepted_df.drop("environment").union(rejected_df.drop("reason"))
    ) == collect_sorted(records_df)


def test_merge_sites_publishes_csv_and_stores_rejected_rows(spark, tmp_path):
    rows = [
        (1, make_timestamp(0), 1, "10.0.0.99", "A b"),
        (1, make_timestamp(7), 1, "10.0.0.10", "A b"),
        (2, make_timestamp(0), 1, "10.0.0.9", "A b"),
        (2, make_timestamp(0), 2, "10.0.0.8", None),
    ]
    published_df = make_df(spark, "published_rows", rows)
    maintain.merge_sites(published_df, str(tmp_path), str(tmp_path / "refused"))
    merged_csv = (tmp_path / "Combined.csv").read_text()
    assert merged_csv == "Source IP,Environment\n10.0.0.9,A b\n10.0.0.10,A b\n"
    assert read_table_rows(spark, tmp_path / "refused") == [
        (*rows[3], "no_environment")
    ]


def test_as_of_snapshots_reproduce_every_publication(spark, odd_dir):
    published_df = feed.read_table(spark, odd_dir, "published_rows")
    intervals_df = materialize(publications.build_validity_intervals(published_df))
    rows = collect_sorted(published_df.where("site_id = 2"))
    for as_of in {row[1] for row in rows}:
        expected = {
            (2, *row[3:]) for row in rows if row[1] == as_of and None not in row
        }
        snapshot_df = publications.get_snapshot_as_of(intervals_df, as_of).where(
            "site_id = 2"
        )
        assert collect_sorted(snapshot_df) == sorted(expected)


def test_insert_new_pairs_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path), PAIR_SCHEMA)
    sightings_df = make_sightings_df(
        spark, make_record(LOG_PATH, "10.0.0.1"), make_record(LOG_PATH, "10.0.0.1")
    )
    pair = ("10.0.0.1", "West Live")
    assert collect_sorted(maintain.insert_new_pairs(table, sightings_df)) == [
        (*pair, "inserted")
    ]
    files_before = sorted(tmp_path.rglob("*"))
    assert collect_sorted(maintain.insert_new_pairs(table, sightings_df)) == [
        (*pair, "matched")
    ]
    assert sorted(tmp_path.rglob("*")) == files_before


def test_weekly_upserts_resume_and_deduplicate_redeliveries(spark, tmp_path):
    sightings_df = make_sightings_df(
        spark,
        make_record(LOG_PATH, "10.0.0.1", make_timestamp(2), count=10),
        make_record(
            LOG_PATH, "10.0.0.1", make_timestamp(2), landed=make_timestamp(8), count=10
        ),
        make_record(
            LOG_PATH,
            "10.0.0.1",
            make_timestamp(1),
            landed=make_timestamp(15),
            count=None,
        ),
    )
    table = Table(spark, str(tmp_path), maintain.TOTALS_SCHEMA)
    maintain.upsert_weeks(
        table, sightings_df.where(F.col("landed_at") < make_timestamp(7))
    )
    for _ in range(2):
        totals_df = maintain.upsert_weeks(Table(spark, str(tmp_path)), sightings_df)
        assert collect_sorted(totals_df) == [
            ("10.0.0.1", "West Live", make_timestamp(1), make_timestamp(2), 2, 10, 2)
        ]


def test_incremental_midweek_upserts_match_full_run(spark, tmp_path):
    max_long = 2**63 - 1
    records = [
        make_record(LOG_PATH, "10.0.0.1", make_timestamp(1), count=max_long),
        make_record(LOG_PATH, "10.0.0.2", make_timestamp(8), count=None),
        make_record(LOG_PATH, "10.0.0.1", make_timestamp(8), count=max_long),
        make_record(LOG_PATH, "10.0.0.3", make_timestamp(8)),
        make_record(
            LOG_PATH,
            "10.0.0.1",
            make_timestamp(8),
            landed=make_timestamp(10),
            count=max_long,
        ),
        make_record(
            LOG_PATH, "10.0.0.2", make_timestamp(0), landed=make_timestamp(11), count=7
        ),
        make_record(LOG_PATH, "10.0.0.1", make_timestamp(12), count=-max_long),
        make_record(LOG_PATH, "10.0.0.3", make_timestamp(15), count=None),
    ]
    table = Table(spark, str(tmp_path), maintain.TOTALS_SCHEMA)
    for num_records in (3, 5, 8, 8):
        totals_df = maintain.upsert_weeks(
            table, make_sightings_df(spark, *records[:num_records])
        )
    assert collect_sorted(totals_df) == [
        (
            "10.0.0.1",
            "West Live",
            make_timestamp(1),
            make_timestamp(12),
            3,
            max_long,
            2,
        ),
        ("10.0.0.2", "West Live", make_timestamp(0), make_timestamp(8), 2, 7, 1),
        ("10.0.0.3", "West Live", make_timestamp(8), make_timestamp(15), 2, 1, 2),
    ]


def test_upsert_writes_only_changed_pairs(spark, tmp_path):
    records = [make_record(LOG_PATH, f"10.0.0.{host}") for host in range(200)]
    table = Table(spark, str(tmp_path), maintain.TOTALS_SCHEMA)
    for new_records in (
        [],
        [make_record(LOG_PATH, "10.0.0.7", make_timestamp(3))],
        [make_record(LOG_PATH, "10.0.0.8", make_timestamp(9))],
    ):
        records += new_records
        maintain.upsert_weeks(table, make_sightings_df(spark, *records))
    assert rows_per_folder(table) == [200, 1, 1]
    assert table.read().count() == 200


def test_upserts_read_stored_totals_once_for_all_weeks(spark, tmp_path, monkeypatch):
    folder_counts, original_read = [], Table.read

    def read_spy(table: Table, *args, **kwargs):
        folder_counts.append(len(table.folders()))
        return original_read(table, *args, **kwargs)

    monkeypatch.setattr(Table, "read", read_spy)
    sightings_df = make_sightings_df(
        spark,
        *[
            make_record(LOG_PATH, "10.0.0.1", make_timestamp(7 * week))
            for week in range(4)
        ],
    )
    totals_df = maintain.upsert_weeks(
        Table(spark, str(tmp_path), maintain.TOTALS_SCHEMA), sightings_df
    )
    assert collect_sorted(totals_df) == [
        ("10.0.0.1", "West Live", make_timestamp(0), make_timestamp(21), 4, 4, 4)
    ]
    # The table is read once before the first of the four commits, and once for the result.
    assert folder_counts == [0, 4]


def test_upserts_with_nulls_and_duplicates_resume_after_crash(
    spark, tmp_path, monkeypatch
):
    # Synthetic records with nulls and duplicates.
    records = [
        make_record(LOG_PATH, None),
        *[make_record(LOG_PATH, "10.0.0.1", make_timestamp(1), count=None, rate=None)]
        * 2,
        make_record(LOG_PATH, "10.0.0.2", make_timestamp(1), count=4),
        make_record(LOG_PATH, "10.0.0.1", make_timestamp(2), count=None),
        make_record(LOG_PATH, "10.0.0.2", make_timestamp(8), count=None),
        make_record(LOG_PATH, "10.0.0.1", make_timestamp(8), count=None),
        make_record(
            LOG_PATH, "10.0.0.1", make_timestamp(0), landed=make_timestamp(15), count=5
        ),
    ]
    table = Table(spark, str(tmp_path), maintain.TOTALS_SCHEMA)
    original_append = Table.append

    def crash_on_third_week(table: Table, df, batch: int | None) -> None:
        if batch == make_timestamp(14).toordinal():
            raise RuntimeError("made-up crash")
        original_append(table, df, batch)

    assert (
        collect_sorted(
            maintain.upsert_weeks(table, make_sightings_df(spark, records[0]))
        )
        == []
    )
    maintain.upsert_weeks(table, make_sightings_df(spark, *records[:4]))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        patch.setattr(Table, "append", crash_on_third_week)
        maintain.upsert_weeks(table, make_sightings_df(spark, *records))
    unchanged_row = (
        "10.0.0.2",
        "West Live",
        make_timestamp(1),
        make_timestamp(8),
        2,
        4,
        2,
    )
    assert [row[:7] for row in collect_sorted(table.read())] == [
        ("10.0.0.1", "West Live", make_timestamp(1), make_timestamp(8), 3, None, 2),
        unchanged_row,
    ]
    totals_df = maintain.upsert_weeks(table, make_sightings_df(spark, *records))
    assert collect_sorted(totals_df) == [
        ("10.0.0.1", "West Live", make_timestamp(0), make_timestamp(8), 4, 5, 3),
        unchanged_row,
    ]


def test_late_arriving_older_version_does_not_overwrite_latest(spark, tmp_path):
    records = [
        make_record(LOG_PATH, "10.0.0.2", make_timestamp(1)),
        make_record(LOG_PATH, "10.0.0.1", make_timestamp(0), landed=make_timestamp(9)),
    ]
    active_path = tmp_path / "active"
    withdrawn_path = tmp_path / "withdrawn"
    maintain.apply_rewrites(
        make_df(spark, "log_records", records), str(active_path), str(withdrawn_path)
    )
    assert read_table_rows(spark, active_path) == [("10.0.0.2", "West Live")]
    assert read_table_rows(spark, withdrawn_path) == [("10.0.0.1", "West Live")]


def test_refresh_rewrites_only_affected_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), maintain.DAILY_SCHEMA, partition_by="log_date")
    initial_df = make_sightings_df(
        spark,
        *[make_record(LOG_PATH, "10.0.0.1", make_timestamp(day)) for day in (0, 1)],
    )
    maintain.refresh_daily_partitions(table, initial_df)
    files_before = set(table.read().inputFiles())
    updates_df = make_sightings_df(
        spark,
        make_record(LOG_PATH, "10.0.0.1", make_timestamp(1)),
        make_record(LOG_PATH, "10.0.0.2", make_timestamp(1)),
    )
    assert maintain.refresh_daily_partitions(table, updates_df) == [date(2025, 3, 4)]
    (unchanged_file,) = files_before & set(table.read().inputFiles())
    assert "log_date=2025-03-03" in unchanged_file
    assert table.read().count() == 3


def test_expiry_recovers_from_crash_between_archive_and_delete(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path / "inventory"), maintain.LAST_SEEN_SCHEMA)
    archive_table = Table(spark, str(tmp_path / "archive"), maintain.LAST_SEEN_SCHEMA)
    pairs = [
        ("1", "A b", make_timestamp(microseconds=-1)),
        ("2", "A b", make_timestamp(0)),
        ("3", "A b", make_timestamp(30)),
    ]
    table.replace(create_literal_frame(spark, pairs, maintain.LAST_SEEN_SCHEMA))

    def crash(df):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "replace", crash)
        maintain.expire_pairs(table, archive_table)
    for _ in range(2):
        maintain.expire_pairs(table, archive_table)
        assert (collect_sorted(archive_table.read()), collect_sorted(table.read())) == (
            pairs[:1],
            pairs[1:],
        )
