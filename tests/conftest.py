"""Fixtures for the local Spark session, shared test data and per-test config overrides."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ipcensus.session import build_session
from ipcensus.settings import Limit
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Limit | str, object], None]]:
    """Override session config for the duration of one test."""
    original_conf = {}

    def set_conf(setting: Limit | str, value: object) -> None:
        key = setting.key if isinstance(setting, Limit) else setting
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


@pytest.fixture
def many_parts(configure: Callable[[str, object], None]) -> None:
    """Disable AQE partition coalescing so that even small results span multiple partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), **samples.make_edge_case_tables()
    )
