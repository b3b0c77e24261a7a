"""Shared fixtures for the Spark session and the railway test datasets."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from railtally import Railway, build_session
from railtally.cli import find_jobs
from tests import railways
from tests.settings import CLUSTER_LIKE_SETTINGS, settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Thousands of tiny jobs gain nothing from the JVM's optimising compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            # Use the large-table key lookup path regardless of table size.
            "spark.railtally.lookup.minBytes": "0",
            # Use a time zone with daylight saving time, which must not affect any result.
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def cluster_like(spark: SparkSession) -> Iterator[None]:
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(test_data: Path) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return railways.write(tmp_path_factory.mktemp("small"), **railways.small())


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return railways.write(tmp_path_factory.mktemp("messy"), **railways.messy(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return railways.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def small(spark: SparkSession, small_dir: str) -> Railway:
    return Railway(spark, small_dir)


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize tests over the sample, messy and empty input directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str, messy_dir: str
) -> dict[str, Future]:
    """Run the jobs for the module's selected tests concurrently and return futures by job name.

    Each test identifies its job with the ``name`` parameter. The messy dataset runs with
    cluster-like settings to exercise the query plans used for large inputs.
    """
    jobs = find_jobs()
    job_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    }
    with settings(spark, CLUSTER_LIKE_SETTINGS if data_dir == messy_dir else {}):
        with ThreadPoolExecutor(6) as pool:
            return {
                name: pool.submit(
                    lambda job: job(spark, data_dir).toArrow(), jobs[name]
                )
                for name in sorted(job_names, reverse=True)
            }


@pytest.fixture
def out(tmp_path: Path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def written(spark: SparkSession, out: str) -> Callable[[str], DataFrame]:
    """Return a function that reads an output table as plain Parquet, like an external consumer."""
    return lambda name: spark.read.parquet(f"{out}/{name}.parquet")
