"""Tests that skew-aware joins and windows split hot keys and match native Spark results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ipcensus import settings
from ipcensus.operators import joins, ordering
from tests.comparison import collect_sorted


@pytest.fixture
def rows(spark, configure, many_parts):
    """Return a skewed DataFrame in which half the rows share one key and some keys are null."""
    configure(settings.GROUP_ROWS, 64)
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 != 0, F.col("id") % 101)
    return spark.range(4000).select(key.alias("key"), "id")


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_is_salted_above_broadcast_threshold(spark, configure, rows, how):
    lookup_df = spark.range(60).select(
        (F.col("id") % 50).alias("key"), F.col("id").alias("value")
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        joins.join_lookup(rows, lookup_df, ["key"], how)
    )
    configure(settings.BROADCAST_BYTES, 1000)
    salted_df = joins.join_lookup(rows, lookup_df, ["key"], how)
    assert "SortMergeJoin" in get_executed_plan(salted_df)
    assert collect_sorted(salted_df) == collect_sorted(rows.join(lookup_df, "key", how))
    if how != "left_anti":
        assert max_partition_fraction(salted_df) < 0.35


def test_tiled_join_splits_key_skewed_on_both_sides(rows):
    left_df = rows.where("id < 300")
    right_df = rows.where("id >= 3800").toDF("key", "other")
    tiled_df = joins.join_tiled(left_df, right_df, ["key"])
    assert collect_sorted(tiled_df) == collect_sorted(left_df.join(right_df, "key"))
    assert max_partition_fraction(tiled_df) < 0.25


def test_bucketed_windows_match_native_window_functions(rows):
    rows = rows.dropna().selectExpr(
        "*", "id * 3 - 900 AS unique", "id div 9 - 50 AS tied"
    )
    by_tied, by_unique = (
        Window.partitionBy("key").orderBy(name) for name in ("tied", "unique")
    )
    for bucketed_df, native_col in [
        (
            ordering.with_dense_rank(rows, ["key"], "tied", "x"),
            F.dense_rank().over(by_tied),
        ),
        (
            ordering.with_running_total(rows, ["key"], "tied", "id", "x"),
            F.sum("id").over(by_tied),
        ),
        (
            ordering.with_lag(rows, ["key"], "unique", "id", "x"),
            F.lag("id").over(by_unique),
        ),
    ]:
        assert collect_sorted(bucketed_df) == collect_sorted(
            rows.withColumn("x", native_col)
        )


def test_global_row_number_avoids_single_partition(rows):
    numbered_df = ordering.with_row_number(rows, [F.desc("id")], "place")
    expected = [(row_number, 4000 - row_number) for row_number in range(1, 4001)]
    assert collect_sorted(numbered_df.select("place", "id")) == expected
    assert max_partition_fraction(numbered_df) < 0.25
