"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clickloom.runtime import build_session
from tests import awkward
from tests.rows import write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
            # Use a large, fractional-hour UTC offset: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            # On a few thousand rows, compilation takes longer than execution.
            "spark.sql.codegen.wholeStage": "false",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "3g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def for_each_name(request: pytest.FixtureRequest, spark: SparkSession) -> Callable:
    """Return a runner that calls a function concurrently for each `name` value in the module's selected tests.

    Small queries are dominated by query planning, which uses only one core per query.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    callspecs = [item.callspec for item in selected_tests if hasattr(item, "callspec")]
    names = dict.fromkeys(
        callspec.params["name"] for callspec in callspecs if "name" in callspec.params
    )

    def run_concurrently(func: Callable[[str], object]) -> dict[str, Future]:
        with ThreadPoolExecutor(5) as pool:
            return {name: pool.submit(func, name) for name in names}

    return run_concurrently


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return awkward.make_tables()


@pytest.fixture(scope="session")
def awkward_dir(
    spark: SparkSession, awkward_rows: dict, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)
