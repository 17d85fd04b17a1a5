"""Deterministic holdout splits and stratified sampling for classifier training."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipcensus.operators.joins import join_lookup

NUM_FOLDS = 5

_HASH_RANGE = 1 << 52
_ROWS_PER_BUCKET = 500


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Return whether a row is in the 20% holdout split. Rows with a null id are never held out."""
    fold = F.crc32(F.concat_ws("", doc_id).cast("binary")) % NUM_FOLDS
    return F.isnotnull(doc_id) & (fold == 0)


def sample_per_class(
    df: DataFrame, label_col: str, row_hash: Column, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows per label, deterministically by ``row_hash``.

    Approximate counts set each label's sampling fraction, so only about twice ``max_rows`` rows per
    label are shuffled. These are hashed into buckets, each of which fills its part of the quota.
    """
    fractions = df.groupBy(label_col).agg(
        (2 * max_rows / F.approx_count_distinct(row_hash)).alias("_share")
    )
    num_buckets = math.ceil(max_rows / _ROWS_PER_BUCKET)
    bucket = F.col("_lot") % num_buckets
    row_number = F.row_number().over(
        Window.partitionBy(label_col, bucket).orderBy("_lot", *df.columns)
    )
    return (
        join_lookup(
            df.withColumn("_lot", F.pmod(row_hash, _HASH_RANGE)), fractions, [label_col]
        )
        .where(F.col("_lot") < F.col("_share") * _HASH_RANGE)
        .distinct()
        .withColumn("_place", row_number)
        .where(F.col("_place") * num_buckets <= max_rows + bucket)
        .select(df.columns)
    )
