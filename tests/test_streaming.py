"""Tests for streaming jobs with out-of-order data, crashes and batch replays."""

import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ipcensus.queries import streams
from ipcensus.sinks.table import Table
from ipcensus.sources import feed
from ipcensus.sources.tables import read_table
from ipcensus.streaming import feed_jobs, runner
from ipcensus.streaming.file_inventory import FileInventory
from tests.comparison import assert_matches_sql, collect_sorted, rows_per_folder
from tests.samples import (
    make_timestamp,
    make_df,
    make_log_file,
    make_record,
    write_files,
)

SQL_BY_JOB = {
    feed_jobs.DistinctPairs: streams.STREAM_DISTINCT_PAIRS_SQL,
    feed_jobs.UnknownAddresses: streams.STREAM_UNKNOWN_ADDRESSES_SQL,
    feed_jobs.DailyTotals: streams.STREAM_DAILY_TOTALS_SQL,
    feed_jobs.PresenceSessions: streams.STREAM_PRESENCE_SESSIONS_SQL,
    feed_jobs.SpreadAlerts: streams.STREAM_SPREAD_ALERTS_SQL,
}


def inject_crash_after_next_commit(patch: pytest.MonkeyPatch) -> None:
    original_commit = Table._commit

    def commit_and_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("made-up crash")

    patch.setattr(Table, "_commit", commit_and_crash)


def ingest_records(job: feed_jobs.FeedJob, input_dir, records_df) -> None:
    records_df.coalesce(1).write.mode("append").parquet(str(input_dir))
    job.start(
        runner.read_feed(job.spark, str(input_dir), files_per_batch=1)
    ).awaitTermination()


@pytest.mark.parametrize("kind", SQL_BY_JOB, ids=lambda job_class: job_class.__name__)
def test_result_matches_sql_after_out_of_order_data_and_mid_batch_crash(
    spark, tmp_path, odd_dir, monkeypatch, kind
):
    make_job = partial(kind, spark, str(tmp_path / "state"))
    if kind is feed_jobs.UnknownAddresses:
        make_job = partial(make_job, known=read_table(spark, odd_dir, "published_rows"))
    records_df = read_table(spark, odd_dir, "log_records")
    in_first_batch = F.xxhash64(*records_df.columns) < 0
    remaining_df = records_df.where(~in_first_batch)

    ingest_records(make_job(), tmp_path / "inbox", records_df.where(in_first_batch))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        inject_crash_after_next_commit(patch)
        ingest_records(
            make_job(), tmp_path / "inbox", remaining_df.where(F.col("record_no") > 5)
        )
    ingest_records(
        make_job(), tmp_path / "inbox", remaining_df.where(F.col("record_no") <= 5)
    )
    assert_matches_sql(make_job().result(), SQL_BY_JOB[kind], odd_dir)


def test_late_sighting_merges_two_sessions(spark, tmp_path):
    job = feed_jobs.PresenceSessions(spark, str(tmp_path / "state"))

    def ingest_and_get_sessions(*days: int) -> list[tuple]:
        records = [
            make_record(
                "A b.csv", "10.0.0.1", make_timestamp(day), landed=make_timestamp(30)
            )
            for day in days
        ]
        ingest_records(job, tmp_path / "inbox", make_df(spark, "log_records", records))
        return [row[2:] for row in collect_sorted(job.result())]

    assert ingest_and_get_sessions(5, 9) == [
        (make_timestamp(5), make_timestamp(5), 1),
        (make_timestamp(9), make_timestamp(9), 1),
    ]
    assert ingest_and_get_sessions(7, 9) == [(make_timestamp(5), make_timestamp(9), 3)]


def test_late_sighting_rewrites_only_affected_session(spark, tmp_path):
    job = feed_jobs.PresenceSessions(spark, str(tmp_path / "state"))
    initial_records = [
        make_record("A b.csv", f"10.0.0.{host}", make_timestamp(3))
        for host in range(200)
    ]
    for records in (
        initial_records,
        [
            make_record(
                "A b.csv", "10.0.0.7", make_timestamp(2), landed=make_timestamp(30)
            )
        ],
    ):
        ingest_records(job, tmp_path / "inbox", make_df(spark, "log_records", records))
    # The second batch holds the extended session and a tombstone for the one it replaces.
    assert (rows_per_folder(job.sessions), rows_per_folder(job.seen)) == (
        [200, 2],
        [200, 1],
    )
    rows_before = collect_sorted(job.result())
    job.sessions.compact()
    assert (rows_per_folder(job.sessions), collect_sorted(job.result())) == (
        [200],
        rows_before,
    )


def test_sessions_handle_nulls_duplicates_and_gap_boundary(spark, tmp_path):
    job = feed_jobs.PresenceSessions(spark, str(tmp_path))

    def apply_and_get_sessions(batch_id: int, *event_times) -> list[tuple]:
        # Synthetic records: each sighting appears twice, plus once with a null address.
        addresses = ("10.0.0.1", "10.0.0.1", None)
        records = [
            make_record("A b.csv", address, event_time)
            for event_time in event_times
            for address in addresses
        ]
        job.apply_batch(
            feed.filter_sightings(make_df(spark, "log_records", records)), batch_id
        )
        return [row[2:] for row in collect_sorted(job.result())]

    beyond_gap = make_timestamp(10, microseconds=1)
    assert apply_and_get_sessions(
        0, None, make_timestamp(2), make_timestamp(4), make_timestamp(6)
    ) == [(make_timestamp(2), make_timestamp(6), 3)]
    # One new sighting is inside the stored session; another extends it into the next week. Then replay the batch.
    for _ in range(2):
        sessions = apply_and_get_sessions(
            1, None, make_timestamp(3), make_timestamp(4), make_timestamp(8), beyond_gap
        )
        assert sessions == [
            (make_timestamp(2), make_timestamp(8), 5),
            (beyond_gap, beyond_gap, 1),
        ]


def test_pairs_are_emitted_once_with_frozen_processing_time(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(F, "current_timestamp", lambda: F.lit(make_timestamp(0)))
    job = feed_jobs.DistinctPairs(spark, str(tmp_path / "state"))
    for hosts in ("12", "23"):
        records = [make_record("A b.csv", f"10.0.0.{host}") for host in hosts]
        ingest_records(job, tmp_path / "inbox", make_df(spark, "log_records", records))
    assert [row[0] for row in collect_sorted(job.result())] == [
        "10.0.0.1",
        "10.0.0.2",
        "10.0.0.3",
    ]


def test_alert_is_stored_at_threshold_and_updated_by_late_data(spark, tmp_path):
    job = feed_jobs.SpreadAlerts(spark, str(tmp_path / "state"))

    def ingest_and_get_alerts(**hour_by_env: int) -> list[tuple]:
        records = [
            make_record(
                f"{name} x.csv", "10.0.0.1", make_timestamp(hours=hour_by_env[name])
            )
            for name in hour_by_env
        ]
        ingest_records(job, tmp_path / "inbox", make_df(spark, "log_records", records))
        return [row[2:] for row in collect_sorted(job.result())]

    assert ingest_and_get_alerts(A=1, B=5) == []
    assert ingest_and_get_alerts(C=9) == [(3, make_timestamp(hours=9))]
    assert ingest_and_get_alerts(D=1) == [(4, make_timestamp(hours=5))]


def test_late_rows_are_routed_to_side_output(spark, tmp_path):
    job = feed_jobs.DailyTotals(spark, str(tmp_path / "state"))
    on_time_record = make_record("A b.csv", "10.0.0.1", landed=make_timestamp(3))
    late_record = make_record(
        "A b.csv", "10.0.0.1", landed=make_timestamp(3, microseconds=1)
    )
    ingest_records(
        job,
        tmp_path / "inbox",
        make_df(spark, "log_records", [on_time_record, late_record, late_record]),
    )
    assert collect_sorted(job.late.read().drop("batch")) == [late_record, late_record]
    assert collect_sorted(job.result().select("records", "late_rows")) == [(1, 2)]


def test_redelivered_records_with_nulls_are_deduplicated_across_replay(
    spark, tmp_path, monkeypatch
):
    job = feed_jobs.DailyTotals(spark, str(tmp_path))

    def apply_batch(batch_id: int, *records: tuple) -> None:
        job.apply_batch(
            feed.filter_sightings(make_df(spark, "log_records", records)), batch_id
        )

    def crash(*args) -> None:
        raise RuntimeError("made-up crash")

    # Synthetic records with nulls, all sharing the same event time.
    null_count_record = make_record("A b.csv", "10.0.0.1", count=None, rate=None)
    record_with_count = make_record("A b.csv", "10.0.0.1", count=5, rate=None, number=2)
    apply_batch(0, null_count_record, null_count_record)
    apply_batch(1, make_record("A b.csv", None))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        patch.setattr(job.totals, "replace", crash)
        apply_batch(2, null_count_record, record_with_count)
    apply_batch(2, null_count_record, record_with_count)
    assert collect_sorted(job.result()) == [
        ("A b", make_timestamp().date(), 2, 5, None, 0)
    ]


def test_incoming_files_are_processed_exactly_once_across_crash(
    spark, tmp_path, monkeypatch
):
    logs_dir = tmp_path / "logs"
    state_dir = str(tmp_path / "state")
    write_files(
        logs_dir, {".in/_a b.csv": make_log_file("10.0.0.2"), "C d.csv": b"Count\n1\n"}
    )
    FileInventory(spark, str(logs_dir), state_dir).catch_up(files_per_batch=1)

    write_files(logs_dir, {"_a b 2.csv": b"Count,Source IP\n1,10.0.0.2\n1,10.0.0.1\n"})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        inject_crash_after_next_commit(patch)
        FileInventory(spark, str(logs_dir), state_dir).catch_up()

    job = FileInventory(spark, str(logs_dir), state_dir)
    job.catch_up()
    assert collect_sorted(job.ignored.read()) == [("C d.csv", "no_column")]
    published_df = job.publish(str(tmp_path)).read()
    assert collect_sorted(published_df) == [
        (1, "10.0.0.1", "_a b"),
        (2, "10.0.0.2", "_a b"),
    ]


def test_incoming_files_without_pairs_match_batch_outcomes(spark, tmp_path):
    job = FileInventory(spark, str(tmp_path / "logs"), str(tmp_path / "state"))
    outcomes = []
    for new_files in ({"A b.csv": b"Count\n1\n"}, {"C d.csv": make_log_file("none")}):
        write_files(tmp_path / "logs", new_files)
        job.catch_up()
        outcomes.append(job.publish(str(tmp_path)).outcome)
    assert outcomes == ["absent", "header_only"]


def test_running_stream_picks_up_new_file(spark, tmp_path):
    initial_addresses = [f"10.0.0.{host}" for host in range(200)]
    root = write_files(
        tmp_path / "logs", {"A b 1.csv": make_log_file(*initial_addresses)}
    )
    job = FileInventory(spark, root, str(tmp_path / "state"))

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while (
            not job.pairs.has_applied(batch_id)
            and query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)

    query = job.start("1 second")
    try:
        wait_for_batch(0)
        (tmp_path / "draft").write_bytes(make_log_file("10.0.0.1", "10.0.1.1"))
        (tmp_path / "draft").rename(tmp_path / "logs" / "A b 2.csv")
        wait_for_batch(1)
    finally:
        query.stop()
        for active_query in spark.streams.active:
            active_query.awaitTermination()
    assert rows_per_folder(job.pairs) == [200, 1]
