"""Shared Spark session and dataset fixtures."""

import os

import pytest

from registry_lake.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.helpers import LARGE_DATA_SETTINGS, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST to expose unintended shifts of timezone-naive timestamps."""
    settings = {
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    overridden_keys = []

    def apply_overrides(overrides):
        for key, value in overrides.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield apply_overrides
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(settings):
    """Force large-data code paths on small tables: key salting, shuffle joins and multiple partitions."""
    settings(LARGE_DATA_SETTINGS)


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample():
    """Return the path to the medium sample dataset."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    """Return the path to the largest sample dataset."""
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Create a small edge-case dataset with many nulls, ties, duplicates and boundary values."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """Create a dataset of empty tables."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def dataset(spark, tmp_path_factory):
    """Return a factory that writes tables, given as lists of dicts, to a new dataset."""
    return lambda **tables: write_dataset(tmp_path_factory.mktemp("dataset"), **tables)
