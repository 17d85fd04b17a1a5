"""Tests that each query with a reference SQL statement returns exactly the same rows as that SQL."""

import socket
from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from ipcensus import settings
from ipcensus.queries import record_feed
from ipcensus.queries.catalog import QUERIES, get_sql_statement
from ipcensus.queries.publishing import WORKERS
from tests.comparison import assert_matches_sql, query_feed, sort_rows, collect_sorted
from tests.samples import write_tables

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

# Queries that split files, salt joins or bucket windows on large inputs.
SIZE_DEPENDENT_QUERIES = (
    "publish_inventory",
    "publish_pair_totals",
    "reduce_to_partials",
    "publish_sorted_parts",
    "export_sorted_listing",
    "load_record_table",
    "trace_staged_run",
    "pack_log_tree",
    "duplicate_files",
    "missing_file_parts",
    "address_sort_keys",
    "delivery_delays",
    "merge_site_inventories",
    "apply_file_rewrites",
    "pair_history",
    "verify_publications",
    "address_ranges",
    "cidr_allow_lists",
    "block_owner_lookup",
    "block_utilization",
    "environment_overlap",
    "similar_files",
    "fill_missing_rates",
)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def run_checked(spark, monkeypatch) -> Callable[[str, str], DataFrame]:
    """Return a query runner that rejects slow operators in result and intermediate write plans."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def capture_plan_on_write(df: DataFrame):
        plans.append(get_executed_plan(df))
        return original_write(df)

    def run_query(name: str, folder: str) -> DataFrame:
        result_df = QUERIES[name](spark, folder)
        plan_text = "".join([*plans, get_executed_plan(result_df)])
        assert not [operator for operator in SLOW_OPERATORS if operator in plan_text]
        return result_df

    monkeypatch.setattr(df_class, "write", property(capture_plan_on_write))
    return run_query


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_sql_statement(name)])
def test_query_matches_reference_sql(run_checked, request, name, folder):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(run_checked(name, folder), get_sql_statement(name), folder)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_input_plan_matches_reference_sql(
    spark, configure, many_parts, odd_dir, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(settings.BROADCAST_BYTES, 0)
    configure(settings.GROUP_ROWS, 16)
    configure(settings.BLOCK_BYTES, 200)
    assert_matches_sql(QUERIES[name](spark, odd_dir), get_sql_statement(name), odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(run_checked, tmp_path, name):
    folder = write_tables(tmp_path)
    missing_workers = WORKERS if name == "audit_partials" else 0
    assert run_checked(name, folder).count() == missing_workers


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_normalize_loose_addresses_matches_libc(spark, request, folder):
    folder = request.getfixturevalue(folder)
    ip_counts = Counter(
        query_feed("SELECT source_ip FROM feed WHERE source_ip NOTNULL", folder)
    )
    expected = []
    for (raw_ip,), count in ip_counts.items():
        try:
            expected.append(
                (raw_ip, count, True, socket.inet_ntoa(socket.inet_aton(raw_ip)))
            )
        except OSError:
            expected.append((raw_ip, count, False, None))
    assert collect_sorted(
        record_feed.normalize_loose_addresses(spark, folder)
    ) == sort_rows(expected)
