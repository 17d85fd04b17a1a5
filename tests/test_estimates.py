"""Tests that approximate queries stay within their error bounds, even when sketches are saturated."""

import math
from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ipcensus.functions import addresses
from ipcensus.operators import inventory, membership
from ipcensus.queries import estimates
from ipcensus.sinks.table import overwrite_table
from ipcensus.sources.feed import read_sightings
from tests import samples
from tests.comparison import query_feed, sort_rows, collect_sorted


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory) -> str:
    """Create two environments whose address cardinality exceeds the capacity of every sketch."""
    rows = []
    for file_name, first_host in (("A b.csv", 0), ("C d.csv", 100_000)):
        for i in range(150_000):
            host = first_host + i if i % 25 else i % 3
            address = f"10.{host >> 16}.{host >> 8 & 255}.{host & 255}"
            rows.append(
                samples.make_record(
                    file_name,
                    address,
                    samples.make_timestamp(i % 10),
                    count=2**60 + host,
                )
            )
    return samples.write_tables(tmp_path_factory.mktemp("wide"), log_records=rows)


@pytest.fixture(params=["data_dir", "odd_dir", "wide_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_address_counts(spark, folder):
    cube_sql = "count(DISTINCT source_ip) FROM sightings GROUP BY CUBE (environment, week_start)"
    exact_rows = query_feed(f"SELECT environment, week_start, {cube_sql}", folder)
    exact = {row[:2]: row[2] for row in exact_rows}
    estimated = {
        row[:2]: row[2]
        for row in collect_sorted(estimates.approx_address_counts(spark, folder))
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[group] - count) <= 0.05 * count + 2
        for group, count in exact.items()
    )


def test_approx_environment_overlap(spark, folder):
    exact_rows = query_feed(
        "SELECT environment, list(source_ip) FROM sightings GROUP BY 1", folder
    )
    ips_by_env = {environment: set(ips) for environment, ips in exact_rows}
    rows = collect_sorted(estimates.approx_environment_overlap(spark, folder))
    assert [row[:2] for row in rows] == list(combinations(sorted(ips_by_env), 2))
    for a, b, overlap in rows:
        assert (
            abs(overlap - len(ips_by_env[a] & ips_by_env[b]))
            <= 0.01 * len(ips_by_env[a] | ips_by_env[b]) + 2
        )


def test_approx_traffic_quantiles(spark, folder):
    values_by_group = {
        (environment, measure): sorted(values)
        for measure in ("event_count", "events_per_second")
        for environment, values in query_feed(
            f"""SELECT environment, list({measure}) FROM sightings
                WHERE {measure} NOTNULL GROUP BY 1""",
            folder,
        )
    }
    rows = collect_sorted(estimates.approx_traffic_quantiles(spark, folder))
    assert [row[:3] for row in rows] == [
        (*key, p) for key in sorted(values_by_group) for p in (50, 90, 99)
    ]
    for environment, measure, percentile, observations, estimate in rows:
        sorted_values = values_by_group[environment, measure]
        lower_rank = bisect_left(sorted_values, estimate)
        upper_rank = bisect_right(sorted_values, estimate)
        assert observations == len(sorted_values) and lower_rank < upper_rank
        assert lower_rank / observations <= (percentile + 0.5) / 100
        assert upper_rank / observations >= (percentile - 0.5) / 100


def test_approx_frequent_addresses(spark, folder):
    count_exprs = "count(*), (sum(count(*)) OVER (PARTITION BY environment))::BIGINT"
    sql = f"SELECT environment, source_ip, {count_exprs} FROM sightings GROUP BY 1, 2"
    exact = {row[:2]: row[2:] for row in query_feed(sql, folder)}
    result_df = estimates.approx_frequent_addresses(spark, folder)
    estimated = {row[:2]: row[2:] for row in collect_sorted(result_df)}
    assert {
        key for key, (count, total) in exact.items() if count * 100 >= total
    } <= estimated.keys()
    for key, (estimate, total) in estimated.items():
        count = exact[key][0]
        assert (
            total == exact[key][1]
            and count * 200 >= total >= abs(estimate - count) * 200
        )


def test_screen_known_pairs_has_no_false_negatives(spark, folder):
    sql = """
        SELECT DISTINCT source_ip, environment, EXISTS (
            FROM published_rows p WHERE p.source_ip = s.source_ip AND p.environment = s.environment)
        FROM sightings s"""
    exact = sort_rows(query_feed(sql, folder))
    estimated = collect_sorted(estimates.screen_known_pairs(spark, folder))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    outcomes = [
        (exact_row[2], estimated_row[2])
        for exact_row, estimated_row in zip(exact, estimated)
    ]
    assert set(outcomes) <= {(True, True), (False, True), (False, False)}
    assert (
        outcomes.count((False, True))
        <= 0.02 * sum(not is_known for is_known, _ in outcomes) + 5
    )


@pytest.mark.parametrize("known", [1, 300, 50_000])
def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path, known):
    pairs_df = spark.range(known + 50_000).select(
        "id",
        addresses.long_to_ip("id").alias("source_ip"),
        F.lit("A b").alias("environment"),
    )
    bloom_filter_df = overwrite_table(
        membership.build_bloom_filter(pairs_df.where(F.col("id") < known)),
        str(tmp_path),
    )
    stored_bytes = sum(
        path.stat().st_size for path in tmp_path.rglob("*") if path.is_file()
    )
    assert stored_bytes <= 4 * known + 4096
    hits_df = membership.probe_bloom_filter(pairs_df, bloom_filter_df).where(
        "maybe_known"
    )
    assert hits_df.where(F.col("id") < known).count() == known
    assert hits_df.count() - known <= 0.015 * 50_000


def test_sample_is_ten_percent_and_deterministic_by_address(spark, folder):
    pairs = query_feed(
        "SELECT source_ip, environment, count(*) FROM sightings GROUP BY ALL", folder
    )
    sample = collect_sorted(estimates.sample_inventory(spark, folder))
    sampled_ips = {row[0] for row in sample}
    all_ips = {row[0] for row in pairs}
    assert (
        abs(len(sampled_ips) - len(all_ips) / 10) <= 1.5 * math.sqrt(len(all_ips)) + 1
    )
    assert sample == sort_rows(row for row in pairs if row[0] in sampled_ips)

    single_env_df = read_sightings(spark, folder).where(
        F.col("environment") == sample[0][1]
    )
    single_env_sample = collect_sorted(inventory.sample_addresses(single_env_df, 0.1))
    assert single_env_sample == [row for row in sample if row[1] == sample[0][1]]
