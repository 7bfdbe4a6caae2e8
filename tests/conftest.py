"""Fixtures for the Spark session, data directories, and size limits that exercise large-scale code paths on small data."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from covey.runtime import build_session
from covey.sources.output import Output
from tests.support import TINY_LIMITS


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR on which queries are checked",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxPlanStringLength": "0",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages",
    }
    session = build_session("local[8, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--data"))


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir):
    """Run the queries in the selected tests' ``runs`` markers concurrently and yield a getter for their Arrow tables."""
    tests = (item for item in request.session.items if item.module is request.module)
    queries = dict.fromkeys(
        query
        for test in tests
        for mark in test.iter_markers("runs")
        for query in mark.args
    )
    with ThreadPoolExecutor(6) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }
        yield lambda query: futures[query].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides Spark settings or size limits."""

    @contextmanager
    def override_conf(settings):
        settings = {
            getattr(key, "setting", key): str(value) for key, value in settings.items()
        }
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def tiny_tasks(configured):
    """Lower the size limits so that a few hundred rows are split across many tasks and passes."""
    with configured(TINY_LIMITS):
        yield
