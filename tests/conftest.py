"""Shared fixtures for Spark sessions and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.bulky import write_large_tables
from windrow import build_session, settings

# Low thresholds force small tables through the code paths for large and skewed data.
LARGE_SCALE_CONF = {
    settings.BROADCAST_BYTES.key: 0,
    settings.HOT_KEY_ROWS.key: 5,
    settings.GROUP_ROWS.key: 400,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Results must not depend on the session time zone, so use one with a half-hour UTC offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("windrow tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def fleet_dir() -> str:
    """Return the directory containing the fleet dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the small edge-case dataset and return its directory."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def bulky_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a clean dataset large enough to measure a job's workload and return its directory."""
    output_dir = tmp_path_factory.mktemp("bulky")
    write_large_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides session config for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> None:
    """Apply ``LARGE_SCALE_CONF`` to the shared session."""
    for key, value in LARGE_SCALE_CONF.items():
        configure(key, value)


@pytest.fixture(scope="session")
def spark_as_if_large(spark: SparkSession) -> SparkSession:
    """Create a separate session with ``LARGE_SCALE_CONF`` for use alongside the shared one."""
    session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["fleet", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide fleet data with the default config, then edge-case data with ``LARGE_SCALE_CONF``."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
