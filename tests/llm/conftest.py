"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import duckdb
import pytest


@pytest.fixture(scope="session")
def sample(data_folder) -> str:
    """Return the path to a folder with 1,000 sample documents."""
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def ask(sample):
    """Return a function that runs SQL against the sample documents and labels in DuckDB."""
    connection = duckdb.connect()
    for name in ("documents", "labels"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{sample}/{name}.parquet'"
        )
    return lambda sql: connection.execute(sql).fetchall()


@pytest.fixture
def tiny_batches(spark):
    """Reduce the Arrow batch size so that groups span multiple batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
