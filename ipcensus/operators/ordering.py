"""Ranks, running totals and lags over groups too large for a single task.

A window function processes each window partition in one task. To avoid that bottleneck, groups are
bucketed by range of the integer ``order_col`` and windows run within each bucket. A second window,
over only one or two rows per bucket, propagates values across bucket boundaries.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ipcensus import settings
from ipcensus.operators.joins import join_lookup
from ipcensus.workspace import materialize

# monotonically_increasing_id stores the row index in the low 33 bits and the partition ID above.
_PARTITION_SHIFT = 33


def _bucket(df: DataFrame, order_col: str) -> Column:
    """Return the bucket ID. The default width of 65,536 keeps IPv4 space under 100,000 buckets."""
    width = max(2, settings.GROUP_ROWS.of(df.sparkSession) // 16)
    return F.shiftright(order_col, width.bit_length() - 1)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number for sort keys of any type, via range partition offsets."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _PARTITION_SHIFT).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_ids = range(max(partition_sizes, default=0))
    offsets = accumulate(
        (partition_sizes.get(pid, 0) for pid in partition_ids), initial=1
    )
    offset = F.get(
        F.expr(f"array({', '.join(f'{number}L' for number in offsets)})"), partition_id
    )
    return sorted_df.withColumn(
        output_col, offset + F.col(output_col).bitwiseAND((1 << _PARTITION_SHIFT) - 1)
    )


def with_dense_rank(
    df: DataFrame, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add the 1-based dense rank of ``order_col`` within each group."""
    return _with_bucket_offset(
        df, keys, order_col, output_col, lambda window: F.dense_rank().over(window)
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_col: str, weight_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of a non-negative ``weight_col`` per group, ordered by ``order_col``."""
    return _with_bucket_offset(
        df, keys, order_col, output_col, lambda window: F.sum(weight_col).over(window)
    )


def _with_bucket_offset(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    output_col: str,
    cumulative_fn: Callable[[WindowSpec], Column],
) -> DataFrame:
    bucket_keys = [*keys, "_bucket"]
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(order_col)
    bucketed = materialize(
        df.withColumn("_bucket", _bucket(df, order_col)).withColumn(
            output_col, cumulative_fn(bucket_window)
        )
    )
    group_window = Window.partitionBy(*keys).orderBy("_bucket")
    preceding_buckets = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy(bucket_keys)
        .agg(F.max(output_col).alias("_total"))
        .select(
            *bucket_keys,
            F.coalesce(F.sum("_total").over(preceding_buckets), F.lit(0)).alias(
                "_carry"
            ),
        )
    )
    joined = join_lookup(bucketed, offsets, bucket_keys)
    return joined.select(
        *df.columns, (F.col(output_col) + F.col("_carry")).alias(output_col)
    )


def with_lag(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the previous row's ``value_col`` within each group, or null for the first row.

    Only duplicate rows may tie on ``order_col``.
    """
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    bucketed = materialize(
        df.withColumn("_bucket", _bucket(df, order_col)).withColumns(
            {
                output_col: F.lag(value_col).over(bucket_window),
                "_opens": F.lag(order_col).over(bucket_window).isNull(),
                "_closes": F.lead(order_col).over(bucket_window).isNull(),
            }
        )
    )
    boundary_rows = bucketed.where(F.col("_opens") | F.col("_closes"))
    boundary_lag = F.lag(value_col).over(
        Window.partitionBy(*keys).orderBy(order_col, F.desc("_opens"))
    )
    first_rows = boundary_rows.withColumn(output_col, boundary_lag).where("_opens")
    return (
        bucketed.where(~F.col("_opens"))
        .unionByName(first_rows)
        .select(*df.columns, output_col)
    )
