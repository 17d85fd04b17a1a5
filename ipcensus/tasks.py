"""Run side effects in executor tasks when there are too many for the driver."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ipcensus.settings import setting

# Keep batches small: rows may contain whole files, and a worker holds each batch in memory twice,
# as Arrow data and as Python objects.
_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "2m")


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every row of a DataFrame and discard the output."""
    df.write.format("noop").mode("append").save()


def for_each_row(df: DataFrame, action: Callable[[dict], None]) -> None:
    """Call ``action`` on each row on the executors. A task retry repeats the calls."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                action(row)
            yield pa.record_batch({"rows": [batch.num_rows]})

    with setting(df.sparkSession, *_BATCH_BYTES):
        force_evaluation(df.mapInArrow(process_batches, "rows bigint"))
