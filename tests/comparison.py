"""Helpers for comparing Spark query results with reference SQL run in DuckDB."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ipcensus.queries.sql_views import FEED_CTES
from ipcensus.sinks.table import Table
from ipcensus.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_types(table: pa.Table) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [repr(value) for value in row if not isinstance(value, float)]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9)
    return one == other


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order."""
    actual = _normalize_types(df.toArrow())
    expected = _normalize_types(run_sql(sql, data_dir))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nexpected\n{expected.schema}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, with timestamps in UTC."""
    table = df.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sort_rows(zip(*[column.to_pylist() for column in columns]))


def rows_per_folder(table: Table) -> list[int]:
    """Return the number of rows written to each of a table's folders, oldest first."""
    locations = [f"{table.location}/{folder}" for folder in table.folders()]
    return [table.spark.read.parquet(location).count() for location in locations]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by value, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def query_feed(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the record feed CTEs and return its rows."""
    table = run_sql(f"WITH {FEED_CTES} {sql}", data_dir)
    return list(zip(*[column.to_pylist() for column in table.columns]))
