"""Size thresholds that control partitioning. They affect execution plans, never results."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer threshold that can be overridden in the Spark configuration under ``key``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured table size for a broadcast join; larger tables use a salted shuffle join.
BROADCAST_BYTES = Limit("spark.ipcensus.broadcastBytes", 64 << 20)

# Files larger than this are split into blocks that are read by separate tasks.
BLOCK_BYTES = Limit("spark.ipcensus.blockBytes", 16 << 20)

# Groups with more rows than this are split across multiple tasks.
GROUP_ROWS = Limit("spark.ipcensus.groupRows", 1 << 20)

# Target rows per task for aggregations that barely reduce the row count.
TASK_ROWS = Limit("spark.ipcensus.taskRows", 1 << 19)

# Maximum folders a task lists before returning the rest of its subtree for redistribution.
FOLDERS_PER_TASK = Limit("spark.ipcensus.foldersPerTask", 2000)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
