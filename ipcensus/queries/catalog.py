"""Registry for looking up queries and their SQL statements by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ipcensus.queries import (
    activity,
    address_space,
    estimates,
    input_files,
    learning,
    maintenance,
    publishing,
    record_feed,
    redundancy,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    publishing,
    input_files,
    record_feed,
    maintenance,
    address_space,
    activity,
    streams,
    estimates,
    redundancy,
    learning,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_sql_statement(name: str) -> str | None:
    """Return the query's equivalent DuckDB statement, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
