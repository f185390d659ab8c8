from __future__ import annotations

import os
from pathlib import Path

import pytest

from spendlake.session import build_session
from tests.hostile_data import generate_adversarial_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure):
    """Simulate cluster execution on small data: split files, multiple partitions and no automatic broadcast joins."""
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "150000",
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "America/Fortaleza",
        }
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("hostile"), generate_adversarial_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "hostile"])
def data_dir(request) -> str:
    """Parametrize over the sample dataset (default settings) and the adversarial one (cluster-like settings)."""
    if request.param == "hostile":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(f"{request.param}_dir")
