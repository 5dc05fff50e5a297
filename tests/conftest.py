import os
from pathlib import Path

import pytest

from raintide import build_session
from tests import awkward_tables
from tests.builders import DataFrameBuilder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a DST time zone, since results must not depend on the zone."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(data_dir)
    return data_dir


@pytest.fixture
def make(spark) -> DataFrameBuilder:
    return DataFrameBuilder(spark)


@pytest.fixture
def settings(spark):
    """Provide a function that overrides the Spark config for a single test."""
    overridden_keys = []

    def set_conf(overrides: dict[str, str]) -> None:
        overridden_keys.extend(overrides)
        for key, value in overrides.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def no_broadcasts(settings, monkeypatch):
    """Disable size-based broadcast joins so queries are planned as if every table were large."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("raintide.operators.joins.BROADCAST_LIMIT_BYTES", -1)
