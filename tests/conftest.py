"""Shared fixtures for the Spark session and source tables."""

import os
from collections.abc import Iterator
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from tests.brute_force.model import Model
from tests.comparing import NO_BROADCASTS, settings_of
from tests.odd_sky import make_edge_case_tables, write_table
from zenithal.jobs.catalog import build_catalog
from zenithal.queries.sky import SkyDataset
from zenithal.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A Spark session in a time zone with DST, whose workers cannot import the package."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "8g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the sample tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytrace=False,
        )
    return os.path.abspath(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Temporary directory of the edge-case tables from `odd_sky`."""
    data_dir = tmp_path_factory.mktemp("odd-sky")
    for source, rows in make_edge_case_tables():
        write_table(data_dir, source, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def sky(spark, odd_dir) -> SkyDataset:
    """The edge-case tables loaded in Spark."""
    return SkyDataset(spark, odd_dir)


@pytest.fixture(scope="session")
def model(odd_dir) -> Model:
    """In-memory reference model of the edge-case tables."""
    return Model(odd_dir)


@pytest.fixture(scope="session")
def stored(spark, sky, tmp_path_factory) -> tuple[str, str]:
    """Paths of the catalogue and ephemeris built from the edge-case tables."""
    output_dir = tmp_path_factory.mktemp("stored")
    paths = str(output_dir / "catalog"), str(output_dir / "ephemeris")
    build_catalog(spark, sky.catalog_sources(), *paths)
    return paths


@pytest.fixture
def nothing_fits_a_broadcast(spark) -> Iterator[None]:
    """Disable broadcasts so that every join is planned as if both sides were large."""
    with settings_of(spark, NO_BROADCASTS):
        yield
