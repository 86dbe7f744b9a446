"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from termweight.session import SESSION_SETTINGS


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="termweight-tests-")
    builder = (SparkSession.builder.master("local[*]").appName("termweight-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "8g")
               .config("spark.checkpoint.dir", scratch))
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture
def out_dir(spark) -> str:
    """A fresh output folder for one test."""
    return tempfile.mkdtemp(prefix="out-", dir=spark.conf.get("spark.checkpoint.dir"))
