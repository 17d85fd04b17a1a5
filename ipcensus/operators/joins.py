"""Skew-resistant equi-joins for data with hot keys.

Adaptive query execution (AQE) splits a skewed join only if neither side is aggregated on the join
key, and it detects skew from input bytes rather than output rows. These helpers cover both cases.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from ipcensus import settings
from ipcensus.functions.numbers import ceil_div
from ipcensus.workspace import materialize_with_count, materialize_with_metrics, release

# Hot keys are hashed into this many slots, which bounds the size of the broadcast table without
# dropping any key. A non-skewed key that collides with a hot key is simply salted too.
_SALT_SLOTS = 1 << 20
_ROW_OVERHEAD_BYTES = 32
_BLOOM_KEYS_PER_WORD = 6
_BLOOM_BITS_PER_KEY = 3


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with few rows per key and an estimated size.

    A small table is broadcast, so the other side of the join is not shuffled; a larger one uses a
    salted join.
    """

    table: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Materialize a table and estimate its size."""
        row_bytes = sum(
            map(_estimate_column_bytes, table.schema), F.lit(_ROW_OVERHEAD_BYTES)
        )
        table, metrics = materialize_with_metrics(
            table, size=F.coalesce(F.sum(row_bytes), F.lit(0))
        )
        return cls(table, metrics["size"])

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.size_bytes == 0

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is small enough for a broadcast join."""
        return self.size_bytes <= settings.BROADCAST_BYTES.of(self.table.sparkSession)

    def named(self, *columns: str) -> "Lookup":
        """Return the same lookup with its columns renamed."""
        return Lookup(self.table.toDF(*columns), self.size_bytes)

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
        """Join with ``df`` as the left side, using an inner, left, left semi or left anti join."""
        if self.is_broadcast:
            return df.join(F.broadcast(self.table), list(keys), how)
        return join_salted(df, self.table, keys, how)


def join_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a single-use :class:`Lookup` built from ``table``."""
    return Lookup.of(table).join(df, keys, how)


def bloom_prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows matching ``keys`` on its columns, plus a few false positives, without a shuffle.

    The keys are scanned twice and broadcast as a Bloom filter of bounded size. Exceeding its
    capacity only raises the false positive rate.
    """
    max_words = settings.BROADCAST_BYTES.of(df.sparkSession) // _ROW_OVERHEAD_BYTES
    num_words = 1 + min(keys.count() // _BLOOM_KEYS_PER_WORD, max_words)
    digest = F.xxhash64(
        *[F.col(key).try_cast(df.schema[key].dataType) for key in keys.columns]
    )
    word_index = F.pmod("_digest", F.lit(num_words))
    mask = F.lit(0).cast("long")
    for i in range(1, _BLOOM_BITS_PER_KEY + 1):
        bit = F.shiftright("_digest", 64 - 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    bloom_filter = (
        keys.select(digest.alias("_digest"))
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    probes = df.withColumn("_digest", digest)
    return probes.join(F.broadcast(bloom_filter), might_contain, "left_semi").drop(
        "_digest"
    )


def join_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts each hot key to spread its rows over as many tasks as needed.

    The lookup rows for a hot key are replicated once per salt value.
    """
    keys = list(keys)
    max_group_rows = settings.GROUP_ROWS.of(df.sparkSession)
    # Cast to a common type, since equal values of different types can hash differently.
    cast_keys = [F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    slot = F.pmod(F.xxhash64(*cast_keys), F.lit(_SALT_SLOTS)).alias("_slot")
    hot_slots, hot_slot_count = materialize_with_count(
        df.groupBy(keys)
        .agg(ceil_div(F.count("*"), max_group_rows).alias("_shares"))
        .where(F.col("_shares") > 1)
        .groupBy(slot)
        .agg(F.max("_shares").alias("_shares"))
    )
    if not hot_slot_count:
        release(hot_slots)
        return df.join(lookup.hint("merge"), keys, how)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.select("*", slot).join(
            F.broadcast(hot_slots), "_slot", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_slot", "_shares")

    salted = add_salt(df, _deterministic_salt("_shares", df))
    replicated = add_salt(lookup, _explode_salts("_shares"))
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def join_tiled(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run an inner join for many-to-many keys that are skewed on both sides.

    The cross product of each hot key is split into a grid of bounded-size tiles distributed across
    tasks, and every match falls in exactly one tile. Both sides are scanned twice.
    """
    keys = list(keys)
    spark = left.sparkSession
    tile_size = max(1, math.isqrt(settings.GROUP_ROWS.of(spark)))
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).unionByName(
        right.select(*keys, F.lit(False).alias("_left"))
    )
    grids = Lookup.of(
        tagged_keys.groupBy(keys)
        .agg(
            ceil_div(F.count_if("_left"), tile_size).alias("_rows"),
            ceil_div(F.count_if(~F.col("_left")), tile_size).alias("_columns"),
        )
        .where(F.col("_rows") * F.col("_columns") > 1)
    )
    if not grids.is_empty:
        left_tiles = {
            "_row": _deterministic_salt("_rows", left),
            "_column": _explode_salts("_columns"),
        }
        right_tiles = {
            "_row": _explode_salts("_rows"),
            "_column": _deterministic_salt("_columns", right),
        }
        left = (
            grids.join(left, keys, "left")
            .withColumns(left_tiles)
            .drop("_rows", "_columns")
        )
        right = (
            grids.join(right, keys, "left")
            .withColumns(right_tiles)
            .drop("_rows", "_columns")
        )
        keys += ["_row", "_column"]
    # Pin the partition count: the input is small, so AQE would coalesce it into one partition.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    left = left.repartition(num_partitions, *keys)
    right = right.repartition(num_partitions, *keys)
    return left.join(right.hint("merge"), keys).drop("_row", "_column")


def _deterministic_salt(salt_count_col: str, df: DataFrame) -> Column:
    """Derive the salt from a hash of the row, so that task retries produce the same value."""
    return F.pmod(F.xxhash64(*df.columns), F.coalesce(salt_count_col, F.lit(1)))


def _explode_salts(salt_count_col: str) -> Column:
    return F.explode(
        F.sequence(F.lit(0).cast("long"), F.coalesce(salt_count_col, F.lit(1)) - 1)
    )


def _estimate_column_bytes(column: StructField) -> Column:
    if isinstance(column.dataType, (StringType, BinaryType)):
        content = F.col(column.name)
    elif isinstance(column.dataType, (ArrayType, MapType, StructType)):
        content = F.to_json(column.name)
    else:
        return F.lit(8)
    return F.coalesce(F.octet_length(content), F.lit(0)) + 16
