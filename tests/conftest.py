"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from coldslate import runtime
from coldslate.operators.joins import BROADCAST_CONFIG_KEY, SALT_CONFIG_KEY
from coldslate.session import build_session
from tests.support.odd_tables import write_edge_case_tables

# Force small inputs through the code paths used for very large datasets.
LARGE_DATA_SETTINGS = {
    BROADCAST_CONFIG_KEY: "-1",
    SALT_CONFIG_KEY: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST, which must not affect timezone-naive timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow one retry per task, as needed after an executor loss.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[dict[str, str]], None]) -> None:
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture
def own_scratch(monkeypatch: pytest.MonkeyPatch) -> None:
    """Isolate scratch folders from other processes by using this session's checkpoint directory."""
    original_shared_folder = runtime.shared_folder

    def get_isolated_folder(spark: SparkSession) -> str:
        original_shared_folder(spark)
        return spark.sparkContext.getCheckpointDir()

    monkeypatch.setattr(runtime, "shared_folder", get_isolated_folder)


@pytest.fixture(params=["small", "as_if_large"])
def either_scale(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with broadcasts enabled, and with the distributed large-data settings."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    return _data_folder("sf0.1")


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)
