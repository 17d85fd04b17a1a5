"""Small test cases with hand-computed expected results, independent of any SQL."""

from datetime import date

from ipcensus.queries import activity, maintenance, record_feed
from tests.comparison import collect_sorted
from tests.samples import make_timestamp, make_record, write_tables

LOG_PATH = "A b.csv"


def test_top_talkers(spark, tmp_path):
    records = [
        make_record(LOG_PATH, f"10.0.0.{host}", count=5) for host in range(1, 13)
    ]
    records += [
        make_record(
            LOG_PATH,
            "10.0.0.9",
            make_timestamp(1),
            landed=make_timestamp(day),
            count=40,
        )
        for day in (1, 2)
    ]
    records += [
        make_record(LOG_PATH, "10.0.0.1", count=-3),
        make_record("C d.csv", "10.0.0.1", count=2),
    ]
    rows = collect_sorted(
        activity.top_talkers(spark, write_tables(tmp_path, log_records=records))
    )
    lexicographic_hosts = [1, 10, 11, 12, 2, 3, 4, 5, 6]
    assert rows == [
        ("A b", 1, "10.0.0.9", 45, 0.45),
        *[
            ("A b", rank, f"10.0.0.{host}", 5, 0.05)
            for rank, host in enumerate(lexicographic_hosts, 2)
        ],
        ("C d", 1, "10.0.0.1", 2, 1.0),
    ]


def test_traffic_spikes(spark, tmp_path):
    counts_by_address = {
        "10.0.0.1": [1, 2, 3, 4, 26],
        # Not spikes: the first is exactly 10x the median; the second has too little history.
        "10.0.0.2": [1, 2, 3, 20],
        "10.0.0.3": [1, 1, 900],
        # The first day is outside the window of the last seven active days; otherwise the median would be 5.
        "10.0.0.4": [9, 9, 9, 9, 1, 1, 1, 1, 11],
    }
    records = [
        make_record(LOG_PATH, address, make_timestamp(2 * day), count=count)
        for address, counts in counts_by_address.items()
        for day, count in enumerate(counts)
    ]
    assert collect_sorted(
        activity.traffic_spikes(spark, write_tables(tmp_path, log_records=records))
    ) == [
        ("10.0.0.1", "A b", date(2025, 3, 11), 26, 2.5),
        ("10.0.0.4", "A b", date(2025, 3, 19), 11, 1.0),
    ]


def test_address_moves(spark, tmp_path):
    paths_by_week = [
        ["A b 1.csv", "A b 2.csv", "C d.csv", "C d.csv", "C d.csv"],
        ["A b.csv", "C d.csv"],
        ["C d.csv"],
        ["C d 1.csv"],
    ]
    records = [
        make_record(path, "10.0.0.1", make_timestamp(7 * week + 6))
        for week, paths in enumerate(paths_by_week)
        for path in paths
    ]
    assert collect_sorted(
        activity.address_moves(spark, write_tables(tmp_path, log_records=records))
    ) == [("10.0.0.1", date(2025, 3, 17), date(2025, 3, 3), "A b", "C d")]


def test_delivery_delays(spark, tmp_path):
    deliveries = [
        (0, -0.5),
        (1, 60),
        (1, 90_000),
        (2, 86_400.9),
        (3, 86_401),
        (3, 86_401),
    ]
    records = [
        make_record(
            LOG_PATH, None, make_timestamp(day), make_timestamp(day, seconds=delay)
        )
        for day, delay in deliveries
    ]
    records.append(
        make_record("C d.csv", "x", make_timestamp(0), make_timestamp(seconds=-0.5))
    )
    data_dir = write_tables(tmp_path, log_records=records)
    assert collect_sorted(record_feed.delivery_delays(spark, data_dir)) == [
        ("A b", 4, 1, 1, 60, 86_401, 86_401),
        ("C d", 1, 0, 0, -1, -1, -1),
    ]


def test_verify_publications(spark, tmp_path):
    pairs_by_site = {
        1: [("10.0.0.9", "B"), ("10.0.0.9", "A"), ("10.0.0.10", "A")],
        2: [
            ("10.0.0.10", "A"),
            ("host", "A"),
            *[("10.0.0.9", "A")] * 2,
            ("1.1.1.1", None),
        ],
    }
    rows = [
        (site_id, make_timestamp(0), row_no, *pair)
        for site_id in pairs_by_site
        for row_no, pair in enumerate(pairs_by_site[site_id], 1)
    ]
    data_dir = write_tables(tmp_path, published_rows=rows)
    assert collect_sorted(maintenance.verify_publications(spark, data_dir)) == [
        (1, make_timestamp(0), 3, 0, 0, 0, True),
        (2, make_timestamp(0), 5, 2, 1, 1, False),
    ]
