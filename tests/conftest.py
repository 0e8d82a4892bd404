"""Shared fixtures. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from nearpass.operators.lookups import BROADCAST_LIMIT_SETTING
from nearpass.session import build_session
from tests.tables import write_dirty_tables, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("nearpass tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if not (path := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(path)


@pytest.fixture(scope="session")
def usual_tables(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_tables(data_dir: Path) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dirty_tables(data_dir / "sf0.001", tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def table_sets(usual_tables: str, awkward_tables: str, empty_tables: str) -> list[str]:
    return [usual_tables, awkward_tables, empty_tables]


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable size-based broadcast joins to simulate cluster-scale tables that are too large to broadcast."""
    threshold_keys = (BROADCAST_LIMIT_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for key in threshold_keys:
        spark.conf.set(key, "-1")
    yield
    for key in threshold_keys:
        spark.conf.unset(key)
