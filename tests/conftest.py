"""Shared fixtures for Spark sessions and source directories."""

import os
from collections.abc import Callable
from itertools import count

import pytest
from pyspark.sql import SparkSession

from spanledger.session import create_local_session
from tests.awkward import generate_edge_case_tables
from tests.rows import write_sources
from tests.sessions import create_large_scale_session

pytest.register_assert_rewrite("tests.comparison")

# Results must not depend on the session time zone, so use one with a fractional UTC offset and daylight saving.
_TIME_ZONE = "America/St_Johns"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.session.timeZone": _TIME_ZONE,
        "spark.sql.shuffle.partitions": "4",
    }
    session = create_local_session(8, spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark) -> SparkSession:
    return create_large_scale_session(spark)


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir(data_dir) -> str:
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sources_with(tmp_path) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new source directory, leaving all other tables empty."""
    counter = count()
    return lambda **tables: write_sources(
        tmp_path / f"sources-{next(counter)}", **tables
    )


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
