"""Repartition rows by key into tasks whose size stays bounded as the input grows.

Spark partially aggregates a whole input split before it shuffles. When nearly every key is unique,
that loads the split into a hash table without reducing it. These helpers shuffle first, so later
aggregations that group by the key and ``slice`` need no further shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ipcensus import settings
from ipcensus.functions.numbers import ceil_div
from ipcensus.operators.joins import Lookup

_SLICES_PER_TASK = 16
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_COALESCE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.enabled"


class SlicedRows(NamedTuple):
    """The sliced ``rows``, the minimal ``keys`` that identify a slice, and the total row count."""

    rows: DataFrame
    keys: list[str]
    row_count: int


def repartition_into_slices(
    rows: DataFrame, key: str, salt_by: Sequence[str], **key_aggregates: Column
) -> DataFrame:
    """Partition rows by ``key`` and a new salt column, ``slice``. The input is scanned twice.

    Most keys have one slice. A skewed key is split into several; rows with equal ``salt_by`` values
    stay together. Rows of a split key get its negative ``cut_id`` and the ``key_aggregates``
    computed over all its slices. Both are null for other keys.
    """
    return slice_with_stats(rows, key, salt_by, **key_aggregates).rows


def slice_with_stats(
    rows: DataFrame, key: str, salt_by: Sequence[str], **key_aggregates: Column
) -> SlicedRows:
    """Like :func:`repartition_into_slices`, but also return the slice keys and the row count."""
    spark = rows.sparkSession
    rows_per_task = settings.TASK_ROWS.of(spark)
    rows_per_slice = max(1, rows_per_task // _SLICES_PER_TASK)
    aggregates = [aggregate.alias(name) for name, aggregate in key_aggregates.items()]
    observation = Observation()
    skewed_keys = Lookup.of(
        rows.groupBy(key)
        .agg(F.count("*").alias("_rows"), *aggregates)
        .observe(observation, F.sum("_rows").alias("rows"))
        .where(F.col("_rows") > rows_per_slice)
        .withColumn("cut_id", -1 - F.monotonically_increasing_id())
    )
    if skewed_keys.is_empty:
        data_types = {
            name: skewed_keys.table.schema[name].dataType
            for name in (*key_aggregates, "cut_id")
        }
        null_columns = {
            name: F.lit(None).cast(data_type) for name, data_type in data_types.items()
        }
        sliced = rows.withColumns({**null_columns, "slice": F.lit(0).cast("long")})
        keys = [key]
    else:
        num_slices = F.coalesce(ceil_div(F.col("_rows"), rows_per_slice), F.lit(1))
        salt = F.pmod(F.xxhash64(*salt_by), num_slices)
        sliced = (
            skewed_keys.join(rows, [key], "left")
            .withColumn("slice", salt)
            .drop("_rows")
        )
        keys = [key, "slice"]
    row_count = observation.get.get("rows") or 0
    return SlicedRows(repartition_bounded(sliced, row_count, keys), keys, row_count)


def repartition_bounded(
    rows: DataFrame, row_count: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition by ``keys`` unless all rows fit in one task. Each key must have few rows."""
    spark = rows.sparkSession
    if row_count <= settings.TASK_ROWS.of(spark):
        return rows
    return rows.repartition(compute_task_count(spark, row_count), *keys)


@contextmanager
def bounded_shuffles(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Size the shuffles of aggregations and windows run within the block for ``row_count`` rows.

    Unlike a repartition, this lets Spark partially aggregate a hot key before the shuffle.
    """
    with ExitStack() as overrides:
        if row_count > settings.TASK_ROWS.of(spark):
            num_partitions = str(compute_task_count(spark, row_count))
            overrides.enter_context(
                settings.setting(spark, _SHUFFLE_PARTITIONS, num_partitions)
            )
            # AQE coalesces partitions by compressed size, which is a poor proxy for memory use.
            overrides.enter_context(
                settings.setting(spark, _COALESCE_PARTITIONS, "false")
            )
        yield


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that bounds the rows per task, rounded up to a multiple of the cores."""
    cores = spark.sparkContext.defaultParallelism
    return max(1, math.ceil(row_count / (settings.TASK_ROWS.of(spark) * cores))) * cores


def surrogate_key_id() -> Column:
    """Return a surrogate ID for the key. Needs one row per slice; stable only once materialized."""
    return F.coalesce("cut_id", F.monotonically_increasing_id())


def deduplicate_across_slices(rows: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate rows that are already distinct within each slice. Only split keys are shuffled."""
    is_split = F.col(id_column) < 0
    return rows.where(~is_split).union(rows.where(is_split).distinct())
