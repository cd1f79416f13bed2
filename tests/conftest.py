"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from wiresift.relational import BROADCAST_LIMIT_SETTING
from wiresift.session import RECOMMENDED_SETTINGS, build_session
from wiresift.sources import schemas


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="the set of tables under TEST_DATA_DIR to query (default: odd if there, else sf0.01)",
    )


@pytest.fixture(scope="session")
def spark():
    # Use an unusual time zone to expose results that depend on the session time zone.
    session = build_session(
        "wiresift-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    root = Path(os.environ["TEST_DATA_DIR"])
    default_dataset = "odd" if (root / "odd").is_dir() else "sf0.01"
    return str(root / (request.config.getoption("--tables") or default_dataset))


@pytest.fixture(scope="session")
def duck(data_dir):
    connection = duckdb.connect()
    for name in schemas.SCHEMAS_BY_TABLE:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture(scope="module")
def running_queries(request, spark, data_dir):
    """Run the module's selected test queries concurrently, as a single query leaves cores idle."""
    tests = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
            for query in (item.callspec.params["query"] for item in tests)
        }


@pytest.fixture
def result(running_queries, query):
    """Return the result of the test's ``query`` parameter on the test dataset as an Arrow table."""
    return running_queries[query].result()


@pytest.fixture
def plain_session(spark):
    """Return a session without the library's recommended settings or those set by its operators."""
    session = spark.newSession()
    for name in [*RECOMMENDED_SETTINGS, "spark.sql.variant.allowDuplicateKeys"]:
        if session.conf.isModifiable(name):
            session.conf.unset(name)
    return session


@pytest.fixture
def nothing_fits_a_broadcast(spark):
    """Set the broadcast limit to zero so every size-checked table is too large to broadcast."""
    spark.conf.set(BROADCAST_LIMIT_SETTING, "0")
    yield
    spark.conf.unset(BROADCAST_LIMIT_SETTING)
