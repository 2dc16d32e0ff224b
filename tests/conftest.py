"""Shared fixtures for Spark sessions and input datasets."""

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from deskflow.operators.skew import HOT_KEY_MIN_ROWS_SETTING
from deskflow.runtime import build_session
from tests.odd_tables import generate_edge_case_tables, write_tables

# Let any repeated key qualify as a hot key, disable automatic broadcast joins, and use a time zone
# far from UTC. Results must not depend on any of these settings.
STRESS_SETTINGS = {
    HOT_KEY_MIN_ROWS_SETTING: "2",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # Tests are too short to benefit from the optimising (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:TieredStopAtLevel=1",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def awkward(spark):
    """Yield the session with ``STRESS_SETTINGS`` applied for the duration of one test."""
    original_settings = {name: spark.conf.get(name, None) for name in STRESS_SETTINGS}
    for name, value in STRESS_SETTINGS.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in original_settings.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture(params=["spark", "awkward"])
def either(request):
    """Run a test with default and stress settings to cover both the regular and hot-key code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def on_all_tables(spark, sample_dir, tmp_path_factory):
    """Return a helper that runs ``check(spark, data_dir)`` concurrently on sample, edge-case and empty data."""
    stress_session = spark.newSession()
    for name, value in STRESS_SETTINGS.items():
        stress_session.conf.set(name, value)
    datasets = {
        "sample": (spark, sample_dir),
        "odd": (
            stress_session,
            write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables()),
        ),
        "empty": (
            spark.newSession(),
            write_tables(tmp_path_factory.mktemp("empty"), {}),
        ),
    }

    def run_check(
        check: Callable[[SparkSession, str], None], names=tuple(datasets)
    ) -> None:
        with ThreadPoolExecutor() as pool:
            futures = {name: pool.submit(check, *datasets[name]) for name in names}
        for name, future in futures.items():
            if error := future.exception():
                error.add_note(f"on the {name} tables")
                raise error

    return run_check
