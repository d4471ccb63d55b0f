"""Shared fixtures for the local Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from flatworth.session import STARTUP_SETTINGS, configure_codegen_limit
from tests.hostile import write_corrupted_copy
from tests.support import LARGE_TABLE_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.stage.maxConsecutiveAttempts", "20")
        .config(map=STARTUP_SETTINGS)
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone far from UTC to expose dates mistakenly computed in local time.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure_codegen_limit(session)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("hostile")
    write_corrupted_copy(small_dir, folder)
    return str(folder)


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    overridden_keys = []

    def set_conf(name, value):
        overridden_keys.append(name)
        spark.conf.set(name, value)

    yield set_conf
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.fixture
def as_if_large(configure):
    for name, value in LARGE_TABLE_SETTINGS.items():
        configure(name, value)
