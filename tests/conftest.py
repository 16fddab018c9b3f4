"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from linkframe.runtime.frames import small_table
from linkframe.runtime.session import create_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession. Its time zone is deliberately far from UTC, since results must not depend on it."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Dummy secret for tests only.
        "spark.linkframe.linkage.secret": "open sesame",
        # Thousands of tiny jobs run faster without the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(small_table, spark)


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """Return the folder containing the sample tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])
