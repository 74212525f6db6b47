"""Shared fixtures for the Spark session and test data."""

import os
import threading
from pathlib import Path

import pytest

from kerbwatch.session import build_session
from tests.support import connect_to_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="the folder under TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark():
    # Use an unusual session time zone to expose expressions that depend on it.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, pytestconfig) -> str:
    return str(data_root / pytestconfig.getoption("--tables"))


@pytest.fixture(scope="session")
def duck(data_dir):
    with connect_to_tables(data_dir) as connection:
        yield connection


@pytest.fixture
def spark_conf(spark):
    """Override session configuration for one test and restore it afterwards."""
    original_values = {}

    def set_conf(options: dict[str, str]) -> None:
        for key, value in options.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def losing_executors(spark, spark_conf):
    """Simulate executor loss by repeatedly unregistering shuffle outputs to force stage retries."""
    spark_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_outputs() -> None:
        # Back off exponentially so that every stage eventually completes, even on a slow machine.
        delay = 0.2
        while not stop_event.wait(delay := delay * 1.1):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()
