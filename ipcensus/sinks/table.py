"""Parquet tables with atomic commits.

Spark's append and overwrite modes expose partial writes and repeat them on replay. Here, each
write goes to a new folder and is committed by replacing a small pointer file::

    <table>/_current.json
    <table>/commit=00000001-<random>/[<partition>=<value>/]part-*.parquet

The pointer file also records the last applied batch ID, which makes replays idempotent.
Concurrent writers are not supported.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ipcensus import storage
from ipcensus.operators.joins import Lookup, bloom_prefilter
from ipcensus.workspace import materialize_with_metrics, create_literal_frame

# Predicate on a partition value as it appears in the folder name, such as "2025-03-03".
PartitionFilter = Callable[[str], bool]

# Jobs that append to a table or partition compact it once it reaches this many folders.
COMPACTION_FOLDER_THRESHOLD = 200

_POINTER_FILE = "_current.json"
_COMMIT = "commit"
_DELETED = "_deleted"


@dataclass(frozen=True)
class _TableState:
    version: int = 0
    batch: int | None = None
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)


def _all_partitions(partition: str) -> bool:
    return True


def _parse_commit(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2]


class Table:
    """A Parquet table at ``location``, optionally partitioned by the ``partition_by`` column.

    If ``schema`` is given, the table reads as empty before its first commit. If ``key`` is given,
    an appended row supersedes the stored row with the same key (merge-on-read), so an upsert writes
    only changed rows. The key is stored in the table metadata, so readers need not specify it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str | None = None,
        partition_by: str | None = None,
        key: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.location = storage.qualify(location)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self.key = tuple(key)
        self._written: list[storage.ScratchFolder] = []

    def folders(self) -> list[str]:
        """Return the current version's data folders, relative to the table location."""
        return self._state().folders

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions, sorted lexicographically."""
        return sorted(set(map(_parse_partition, self.folders())))

    def last_batch(self) -> int | None:
        """Return the ID of the last committed batch, if any."""
        return self._state().batch

    def has_applied(self, batch: int | None) -> bool:
        """Return whether this batch or a later one has been committed."""
        last_batch = self.last_batch()
        return batch is not None and last_batch is not None and batch <= last_batch

    def read(
        self,
        partitions: PartitionFilter = _all_partitions,
        matching: Lookup | DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows. Folders excluded by ``partitions`` are pruned before listing.

        ``matching`` holds column values to filter on; in a keyed table, those columns must be part
        of the key. The filter runs before the shuffle. A ``Lookup`` is applied as an exact semi
        join. A DataFrame, which may be too large to broadcast, is applied as a Bloom filter, so
        some non-matching rows may remain.
        """
        state = self._state()
        schema = (
            self.schema if state.schema is None else StructType.fromJson(state.schema)
        )
        if schema is None:
            raise FileNotFoundError(f"no table has been committed at {self.location}")
        folders = [
            folder for folder in state.folders if partitions(_parse_partition(folder))
        ]
        if not folders:
            return create_literal_frame(self.spark, [], schema)
        metadata_fields = [
            StructField(_DELETED, BooleanType()),
            StructField(_COMMIT, StringType()),
        ]
        df = (
            self.spark.read.schema(StructType([*schema, *metadata_fields]))
            .option("basePath", self.location)
            .parquet(*[storage.join(self.location, folder) for folder in folders])
        )
        if isinstance(matching, Lookup):
            df = matching.join(df, matching.table.columns, "left_semi")
        elif matching is not None:
            df = bloom_prefilter(df, matching)
        if key := state.key or self.key:
            if len(set(map(_parse_commit, folders))) > 1:
                newest_first = Window.partitionBy(*key).orderBy(F.desc(_COMMIT))
                df = df.withColumn("_age", F.row_number().over(newest_first)).where(
                    "_age = 1"
                )
            df = df.where(F.col(_DELETED).isNull())
        return df.select(schema.names)

    def keyed_by(self, key: Sequence[str]) -> "Table":
        """Return a handle to the same table that upserts on ``key``."""
        return Table(self.spark, self.location, self.schema, self.partition_by, key)

    def append(
        self, df: DataFrame, batch: int | None = None, deleted: DataFrame | None = None
    ) -> None:
        """Append rows. In a keyed table, the same commit can tombstone the ``deleted`` rows."""
        if deleted is not None:
            tombstones = deleted.withColumn(_DELETED, F.lit(True))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        self._commit(df, batch, replaced=lambda partition: False)

    def append_flagged(
        self, df: DataFrame, delete_flag_col: str, batch: int | None = None
    ) -> None:
        """Like :meth:`append`, but in a single pass, with ``delete_flag_col`` marking deletes."""
        flagged_df = df.withColumn(_DELETED, F.when(F.col(delete_flag_col), True))
        self.append(flagged_df.drop(delete_flag_col), batch)

    def replace(
        self,
        df: DataFrame,
        batch: int | None = None,
        partitions: PartitionFilter = _all_partitions,
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        Existing files in partitions not selected by ``partitions`` are left unchanged.
        """
        self._commit(df, batch, replaced=partitions)

    def compact(self, min_folders: int = 2) -> None:
        """Compact each partition that has at least ``min_folders`` folders into a single folder."""
        folder_counts = Counter(map(_parse_partition, self.folders()))

        def needs_compaction(partition: str) -> bool:
            return folder_counts[partition] >= min_folders

        if any(map(needs_compaction, folder_counts)):
            self.replace(self.read(needs_compaction), partitions=needs_compaction)

    def unused_folders(self) -> list[str]:
        """Return superseded or orphaned commit folders, which the owner may delete between runs."""
        active_commits = set(map(_parse_commit, self.folders()))
        return [
            storage.join(self.location, entry.base_name)
            for entry in storage.children(self.location)
            if entry.base_name.startswith(f"{_COMMIT}=")
            and entry.base_name not in active_commits
        ]

    def _state(self) -> _TableState:
        return _TableState(
            **(storage.read_json(storage.join(self.location, _POINTER_FILE)) or {})
        )

    def _commit(
        self, df: DataFrame, batch: int | None, replaced: PartitionFilter
    ) -> None:
        if self.has_applied(batch):
            return
        old_state = self._state()
        folders = [
            folder
            for folder in old_state.folders
            if not replaced(_parse_partition(folder))
        ]
        folders += self._write(df, old_state.version + 1)
        if (
            folders != old_state.folders
            or old_state.schema is None
            or batch is not None
        ):
            if self._state() != old_state:
                raise RuntimeError(f"another writer has changed {self.location}")
            last_batch = old_state.batch if batch is None else batch
            schema = df.drop(_DELETED).schema.jsonValue()
            key = old_state.key or list(self.key)
            new_state = _TableState(
                old_state.version + 1, last_batch, schema, folders, key
            )
            storage.write_json(
                storage.join(self.location, _POINTER_FILE), asdict(new_state)
            )
        self._discard_own_folders(still_needed=[*old_state.folders, *folders])

    def _write(self, df: DataFrame, version: int) -> list[str]:
        """Write the data for a new commit and return its non-empty folders."""
        commit_dir = storage.ScratchFolder(self.location, f"{_COMMIT}={version:08d}")
        self._written.append(commit_dir)
        if self.partition_by is None:
            observation = Observation()
            observed_df = df.observe(observation, F.count("*").alias("rows"))
            observed_df.write.mode("append").parquet(commit_dir.location)
            return [commit_dir.name] if observation.get["rows"] else []

        df.write.partitionBy(self.partition_by).mode("append").parquet(
            commit_dir.location
        )
        return [
            f"{commit_dir.name}/{entry.base_name}"
            for entry in storage.children(commit_dir.location)
            if entry.base_name.startswith(f"{self.partition_by}=")
        ]

    def _discard_own_folders(self, still_needed: list[str]) -> None:
        """Delete this instance's commits that neither the current nor the previous version uses."""
        retained_commits = set(map(_parse_commit, still_needed))
        for folder in self._written:
            if folder.name not in retained_commits:
                folder.discard()
        self._written = [
            folder for folder in self._written if folder.name in retained_commits
        ]


def overwrite_table(
    df: DataFrame, location: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``location`` with ``df`` and read it back."""
    table = Table(df.sparkSession, location, partition_by=partition_by)
    table.replace(df)
    return table.read()


class PartitionSet(frozenset[str]):
    """A set of partition values, usable as a :data:`PartitionFilter` that matches its members."""

    def __call__(self, partition: str) -> bool:
        return partition in self


def materialize_with_partitions(
    df: DataFrame, date_col: str
) -> tuple[DataFrame, PartitionSet]:
    """Materialize ``df`` and return it with the distinct partition values in ``date_col``."""
    partition_values = F.collect_set(F.col(date_col).cast("string"))
    df, metrics = materialize_with_metrics(df, values=partition_values)
    return df, PartitionSet(metrics["values"])
