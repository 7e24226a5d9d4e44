import os
from pathlib import Path

import pytest

from moodwire.execution import BROADCAST_LIMIT_SETTING
from moodwire.session import build_session
from moodwire.sources.tables import TABLE_SCHEMAS
from tests.awkward_tables import build_edge_case_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a non-UTC time zone with DST, since results must not depend on either."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    previous_values = []

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            previous_values.append((name, spark.conf.get(name, None)))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(previous_values):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def without_broadcasts(settings):
    """Disable broadcast joins so that joins shuffle as they would with two large tables."""
    settings(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_LIMIT_SETTING: "0"}
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_tables(
        spark, tmp_path_factory.mktemp("awkward"), **build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_tables(
        spark, tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )
