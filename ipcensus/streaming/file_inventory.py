"""Incrementally update an inventory as log files arrive in a directory tree.

Spark's file source skips hidden files and lists the tree in a single process. Instead, the tree is
listed in parallel tasks, new files are recorded in small Parquet manifests, and the stream reads the
manifests. Files must arrive atomically, for example by a rename, and are read only once.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ipcensus import storage
from ipcensus.operators.inventory import PAIR_KEYS, PAIR_SCHEMA, reduce_listing
from ipcensus.plans.publish import (
    Publication,
    publish_absence,
    publish_pairs,
    warn_about_ignored,
)
from ipcensus.sinks.table import COMPACTION_FOLDER_THRESHOLD, Table
from ipcensus.sources.logs import list_logs
from ipcensus.sources.tree import LISTING_SCHEMA, build_listing
from ipcensus.streaming import runner
from ipcensus.workspace import materialize_with_count, release, short_lived_results

FILES_PER_BATCH = 1_000_000


class FileInventory:
    """Incremental inventory of the logs under ``input_dir``, with all state stored in ``state_dir``."""

    def __init__(self, spark: SparkSession, input_dir: str, state_dir: str) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self.state_dir = storage.qualify(state_dir)
        self.pairs = Table(spark, storage.join(state_dir, "pairs"), PAIR_SCHEMA)
        self.ignored = Table(
            spark, storage.join(state_dir, "ignored"), "file_path string, reason string"
        )
        self._notices = storage.make_folder(storage.join(self.state_dir, "notices"))

    def announce_new_files(self, files_per_batch: int = FILES_PER_BATCH) -> None:
        """Write manifests for the log files that are not yet listed in one.

        Each manifest becomes one micro-batch that scans the stored pairs, so this writes as few
        manifests as ``files_per_batch`` allows.
        """
        log_files = list_logs(self.spark, self.input_dir).files
        new_files, file_count = materialize_with_count(
            log_files.join(self._announced(), "file_path", "left_anti")
        )
        if file_count:
            (
                new_files.repartition(math.ceil(file_count / files_per_batch))
                .write.option("maxRecordsPerFile", files_per_batch)
                .mode("append")
                .parquet(self._notices)
            )
        release(new_files)

    def start(
        self, interval: str | None = None, files_per_batch: int = FILES_PER_BATCH
    ) -> StreamingQuery:
        """Ingest new files once or, given an ``interval``, poll for them until stopped."""
        if interval is not None:
            ticks = self.spark.readStream.load(
                format="rate-micro-batch", rowsPerBatch=1
            )
            tick_checkpoint_dir = storage.join(self.state_dir, "clock")
            return runner.start(
                ticks,
                lambda *_: self.catch_up(files_per_batch),
                tick_checkpoint_dir,
                interval,
            )
        with short_lived_results():
            self.announce_new_files(files_per_batch)
        reader = self.spark.readStream.schema(LISTING_SCHEMA).option(
            "maxFilesPerTrigger", 1
        )
        checkpoint_dir = storage.join(self.state_dir, "progress")
        return runner.start(
            reader.parquet(self._notices), self.apply_batch, checkpoint_dir
        )

    def catch_up(self, files_per_batch: int = FILES_PER_BATCH) -> None:
        """Ingest all files that have arrived since the last run, then stop."""
        self.start(files_per_batch=files_per_batch).awaitTermination()

    def apply_batch(self, manifest_df: DataFrame, batch_id: int) -> None:
        """Ingest the files of one micro-batch, shuffling only the pairs that occur in it."""
        if self.pairs.has_applied(batch_id):
            return
        reduction = reduce_listing(build_listing(self.input_dir, manifest_df))
        if reduction.any_ignored:
            warn_about_ignored(reduction)
            self.ignored.append(reduction.ignored, batch_id)
        existing_pairs = self.pairs.read(matching=reduction.pairs).hint("merge")
        self.pairs.append(
            reduction.pairs.join(existing_pairs, PAIR_KEYS, "left_anti"), batch_id
        )
        for table in (self.pairs, self.ignored):
            table.compact(COMPACTION_FOLDER_THRESHOLD)

    def publish(
        self, output_dir: str, remove: storage.Remover = storage.report_obsolete
    ) -> Publication:
        """Publish the stored pairs as one sorted file, with the same result as a single batch run."""
        pairs = self.pairs.read()
        ignored = self.ignored.read()
        if (
            pairs.isEmpty()
            and self._announced().join(ignored, "file_path", "left_anti").isEmpty()
        ):
            return publish_absence(pairs, output_dir, remove, ignored)
        return publish_pairs(pairs, output_dir, set_aside=ignored)

    def _announced(self) -> DataFrame:
        return self.spark.read.schema(LISTING_SCHEMA).parquet(self._notices)
