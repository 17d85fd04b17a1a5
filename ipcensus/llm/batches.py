"""Run NumPy code over Arrow batches of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ipcensus.llm.arrays import chunk_boundaries, sizes_to_offsets

Batches = Iterator[pa.RecordBatch]
# Maps one input batch to zero or more output batches, each given as a sequence of columns.
Transform = Callable[[pa.RecordBatch], Iterable[Sequence]]


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definitions."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def small_batches(batches: Batches, size: int = 1 << 20) -> Batches:
    """Split batches so each has under ``size`` bytes and list elements, excluding its last row."""
    for batch in batches:
        row_sizes = sum(map(_row_sizes, batch.columns))
        for start, end in pairwise(chunk_boundaries(row_sizes, size)):
            yield batch.slice(start, end - start)


def _row_sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return pc.list_value_length(column).fill_null(0).to_numpy()
    if column.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy()
    return np.ones(len(column), np.int64)


def map_batches(
    df: DataFrame,
    transform: Transform,
    schema: str,
    rebatch: Callable[[Batches], Batches] = small_batches,
) -> DataFrame:
    """Rebatch each partition with ``rebatch`` and apply ``transform`` to every batch."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for batch in rebatch(batches):
            for columns in transform(batch):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused, so release unused memory for the executor's later tasks.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame, key: str, transform: Transform, schema: str, rows: int
) -> DataFrame:
    """Like :func:`map_batches`, but with batches of about ``rows`` rows that never split a group.

    Intended for millions of small groups, where the overhead of one call per group would dominate.
    The caller must ensure that no group is large.
    """

    def rebatch_by_group(batches: Batches) -> Batches:
        remainder = []
        for input_batch in batches:
            batch = pa.concat_batches([*remainder, input_batch])
            keys = batch[key].to_numpy()
            boundaries = np.unique(np.searchsorted(keys, keys[::rows]))
            for start, end in pairwise(boundaries):
                yield batch.slice(start, end - start)
            remainder = [batch.slice(start) for start in boundaries[-1:]]
        yield from remainder

    partitioned_df = df.repartition(key).sortWithinPartitions(key)
    return map_batches(partitioned_df, transform, schema, rebatch_by_group)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_struct_lists(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten lists of numeric structs into an array of row indices and one array per field."""
    row_indices = np.repeat(np.arange(len(lists)), _row_sizes(lists))
    return row_indices, *(
        field.to_numpy().astype(np.int64) for field in lists.flatten().flatten()
    )


def build_struct_lists(
    rows: np.ndarray, n_rows: int, **fields: Sequence
) -> pa.ListArray:
    """Invert :func:`flatten_struct_lists`. Elements must be sorted by row index."""
    structs = pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(rows, minlength=n_rows)), structs
    )
