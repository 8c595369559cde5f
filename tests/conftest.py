"""Shared fixtures.

A test marked ``job(function)`` runs twice, receiving that job's result through the ``outcome`` fixture: once for
the tables under TEST_DATA_DIR and once for the synthetic tables in ``tests.world``. Spark is mostly idle on tables
this small, so the selected jobs and the tests marked ``scenario`` are submitted up front and run concurrently.
"""

import inspect
import os
import sys
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from popatlas.runtime import start_session
from popatlas.sources.store import Store
from tests import compare, world

MAX_CONCURRENT_JOBS = 6

_JOB_FUTURE_KEY = pytest.StashKey[Future]()


class JobResult(NamedTuple):
    source: str
    columns: list[str]
    rows: list[dict]
    store: Store

    def stored(self, name: str) -> list[dict]:
        return compare.rows(self.store.read(name))


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR to run the jobs on",
    )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Wait for a scenario test that was submitted in the background instead of calling it again."""
    if not pyfuncitem.get_closest_marker("scenario"):
        return None
    pyfuncitem.stash[_JOB_FUTURE_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset so that any job that depends on the session time zone fails.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = start_session("popatlas-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given(request) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{request.config.getoption('tables')}"


@pytest.fixture(scope="session")
def handmade(tmp_path_factory) -> str:
    return world.write_tables(tmp_path_factory.mktemp("handmade"), **world.tables())


@pytest.fixture(scope="session", autouse=True)
def start_in_background(request, tmp_path_factory):
    def resolve_argument(item, name: str):
        parameters = item.callspec.params if hasattr(item, "callspec") else {}
        if name in parameters:
            return parameters[name]
        return (
            tmp_path_factory.mktemp("scenario")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    # Switch threads more often; otherwise a brute-force check holding the GIL delays every JVM call from other threads.
    sys.setswitchinterval(1e-4)
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    futures = {}
    for item in request.session.items:
        if marker := item.get_closest_marker("job"):
            job_args = (
                marker.args[0],
                request.getfixturevalue("spark"),
                request.getfixturevalue(resolve_argument(item, "outcome")),
            )
            if job_args not in futures:
                futures[job_args] = pool.submit(
                    _run_job, *job_args, str(tmp_path_factory.mktemp("output"))
                )
            item.stash[_JOB_FUTURE_KEY] = futures[job_args]
        elif item.get_closest_marker("scenario"):
            arguments = {
                name: resolve_argument(item, name)
                for name in inspect.signature(item.function).parameters
            }
            item.stash[_JOB_FUTURE_KEY] = pool.submit(item.function, **arguments)
    request.addfinalizer(lambda: pool.shutdown(cancel_futures=True))


@pytest.fixture(params=["given", "handmade"])
def outcome(request) -> JobResult:
    return request.node.stash[_JOB_FUTURE_KEY].result()


def _run_job(job, spark, source: str, output: str) -> JobResult:
    result_df = (
        job(spark, source, output)
        if "output" in inspect.signature(job).parameters
        else job(spark, source)
    )
    return JobResult(
        source, result_df.columns, compare.rows(result_df), Store(spark, output)
    )
