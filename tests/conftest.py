"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_market import generate_edge_case_market
from tests.rows import write_tables
from tickengine.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    shared_dir = tmp_path_factory.mktemp("shared")
    session = build_session(
        "tickengine-tests",
        {
            "spark.master": "local[8]",
            "spark.checkpoint.dir": str(shared_dir),
            "spark.sql.warehouse.dir": str(shared_dir / "warehouse"),
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "2",
            # Neither UTC nor the market time zone, so jobs that rely on this setting fail tests.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.driver.memory": "4g",
            # The suite's many short jobs run faster without the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 "
            f"-XX:ReservedCodeCacheSize=512m -Dderby.system.home={shared_dir}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, which contains a few days of captured feed data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with a wide range of edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_market(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes rows as tables in a new directory; omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture(scope="session")
def outcomes() -> dict:
    return {}


@pytest.fixture
def for_its_job(
    request: pytest.FixtureRequest, spark: SparkSession, outcomes: dict
) -> Callable:
    """Return a runner that calls ``check(spark, job)`` for a test parametrized by ``job``.

    These small jobs leave most cores idle, so the first test case runs the checks for all selected
    cases concurrently, each in its own Spark session. Each case then reports its own result.
    """

    def run_check(check: Callable) -> None:
        if request.node not in outcomes:
            with ThreadPoolExecutor(max_workers=5) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        job = item.callspec.params["job"]
                        outcomes[item] = pool.submit(check, spark.newSession(), job)
        outcomes[request.node].result()

    return run_check
