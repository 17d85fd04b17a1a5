"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ipcensus.errors import SharedFolderMissing
from ipcensus.settings import setting
from ipcensus.storage import ScratchFolder, SparkFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_schedule_removal = ContextVar("schedule_removal", default=atexit.register)
_materialized_folders: WeakKeyDictionary[DataFrame, SparkFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The application's folder below the one named by ``spark.checkpoint.dir``.

    A session on a single machine that names none gets a temporary folder for the life of the
    process. On a cluster the setting is required.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or _get_local_folder(
            context.master
        )
        context.setCheckpointDir(folder)
    # Spark returns a fully qualified URI, which identifies the file system of a bare path.
    return context.getCheckpointDir()


def _get_local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise SharedFolderMissing(
            f"set {SHARED_FOLDER_SETTING} to a folder on shared storage"
        )
    folder = ScratchFolder(f"file:{tempfile.gettempdir()}", "ipcensus")
    atexit.register(folder.discard)
    return folder.location


def new_workspace(spark: SparkSession, purpose: str) -> ScratchFolder:
    """Create an empty scratch directory on shared storage for one job's files and tables.

    It is deleted when the enclosing :func:`short_lived_results` block ends, or at process exit.
    """
    folder = ScratchFolder(get_shared_folder(spark), purpose)
    _schedule_removal.get()(folder.discard)
    return folder


class AppendOnlyTable:
    """Accumulates the results of a loop in one table instead of one table per iteration."""

    def __init__(self, first: DataFrame) -> None:
        self._reader = first.sparkSession.read.schema(first.schema)
        self._location = new_workspace(first.sparkSession, "intermediate").location
        self.append(first)

    def append(self, df: DataFrame) -> None:
        """Append rows that have the same schema as the initial DataFrame."""
        df.write.mode("append").parquet(self._location)

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self._reader.parquet(self._location)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to shared storage as Parquet.

    A checkpoint would retain the plan's size estimate, which compounds with every join in a loop.
    A Parquet table has accurate size statistics and supports column pruning. It is deleted by
    :func:`release`, when the enclosing :func:`short_lived_results` block ends, or at process exit.
    """
    return _write_and_reload(df, _schedule_removal.get())


def _write_and_reload(
    df: DataFrame, register_cleanup: Callable[[Callable], object]
) -> DataFrame:
    spark = df.sparkSession
    folder = SparkFolder(get_shared_folder(spark), "intermediate")
    register_cleanup(folder.discard)
    # The upstream shuffle files are no longer needed once the table is written.
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.mode("append").parquet(folder.location)
    materialized_df = spark.read.schema(df.schema).parquet(folder.location)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results that will not be read again."""
    for df in dfs:
        _materialized_folders.pop(df).discard()


def materialized(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and clean up its intermediate tables."""

    @wraps(compute)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        register_cleanup = _schedule_removal.get()
        with short_lived_results():
            return _write_and_reload(compute(*args, **kwargs), register_cleanup)

    return wrapper


def materialize_with_metrics(
    df: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    return materialize(df.observe(observation, *metric_exprs)), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, rows=F.count("*"))
    return materialized_df, metrics["rows"]


@contextmanager
def short_lived_results() -> Iterator[None]:
    """Delete results materialized in the block on exit, so long-running streams do not leak storage."""
    with ExitStack() as cleanup_stack:
        token = _schedule_removal.set(cleanup_stack.callback)
        cleanup_stack.callback(_schedule_removal.reset, token)
        yield


def create_literal_frame(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Build a small or empty DataFrame from plan literals, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    literals = F.array(*[F.struct(*map(F.lit, row)).cast(schema) for row in rows])
    df = spark.range(1, numPartitions=1).select(
        F.inline(literals.cast(ArrayType(schema)))
    )
    return df.where(F.lit(bool(rows)))
