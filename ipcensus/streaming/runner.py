"""Helpers for starting streaming queries and replaying a stored table as a stream."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ipcensus.sources.tables import SCHEMAS
from ipcensus.workspace import short_lived_results

# State is unbounded without a watermark, so keep it on disk in RocksDB with changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the record feed as a stream of the Parquet files arriving in ``input_dir``."""
    reader = spark.readStream.schema(SCHEMAS["log_records"])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def start(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a query that passes the updated rows of each micro-batch to ``apply_batch``.

    Without an ``interval``, the query processes all available data and then stops.
    """

    def apply_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_results():
            apply_batch(batch_df, batch_id)

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        apply_batch_with_cleanup
    )
    with _with_default_conf(stream_df.sparkSession, _STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _with_default_conf(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query keeps the config it starts with."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def split_into_deliveries(
    df: DataFrame, arrival_col: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split rows by arrival time into at most ``num_batches`` batches of similar size."""
    arrival_micros = F.unix_micros(arrival_col)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    cutoffs = (
        df.agg(F.percentile_approx(arrival_micros, quantiles, 100)).first()[0] or []
    )
    cutoff_filters = [
        F.col(arrival_col) <= F.timestamp_micros(F.lit(cutoff))
        for cutoff in sorted(set(cutoffs))
    ]
    return [
        df.where(~previous_filter & current_filter)
        for previous_filter, current_filter in pairwise(
            [F.lit(False), *cutoff_filters, F.lit(True)]
        )
    ]


def replay_feed(
    records: DataFrame,
    input_dir: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Backfill a streaming job from stored records in arrival order.

    After each batch is written to ``input_dir``, the job resumes from its checkpoint, catches up
    and stops.
    """
    for batch_df in split_into_deliveries(records, "landed_at", num_batches):
        batch_df.write.mode("append").parquet(input_dir)
        start_job(read_feed(records.sparkSession, input_dir)).awaitTermination()
