"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from saleslens import settings
from tests.samples import LARGE_SCALE_CONF, write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        # The suite runs thousands of queries too short to benefit from the optimising JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "4")
        # Use a time zone with DST and a half-hour offset to catch timezone-dependent results.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    with settings.applied(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def started_cases(
    spark: SparkSession,
) -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    pool = ThreadPoolExecutor(max_workers=min(6, os.cpu_count()))
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest, spark: SparkSession, started_cases: tuple
) -> Callable[..., pa.Table]:
    """Return a function that collects ``query(session, **params)`` for the current test case.

    The first case submits all selected cases of the test to a thread pool, each in its own session
    with ``overrides`` applied. Running small queries sequentially would leave most cores idle.
    """
    pool, futures = started_cases

    def get_result(
        query: Callable[..., DataFrame], overrides: Mapping | None = None
    ) -> pa.Table:
        def run_case(params: dict) -> pa.Table:
            session = spark.newSession()
            with settings.applied(session, overrides or {}):
                return query(session, **params).toArrow()

        for case in request.session.items:
            if case.function is request.function and case.nodeid not in futures:
                futures[case.nodeid] = pool.submit(run_case, case.callspec.params)
        return futures[request.node.nodeid].result()

    return get_result
