"""Shared fixtures: one local Spark session and the folders of the test tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from table_checks import sized_dir


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tessera-tests-")
    session = (SparkSession.builder.master("local[8]")
               .appName("tessera-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sized_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return sized_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return sized_dir("odd")
