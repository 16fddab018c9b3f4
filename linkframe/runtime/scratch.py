"""Intermediate tables in the cluster's shared checkpoint folder.

Results that are reused by later steps or iterations are written there as Parquet. Unlike cached data they survive
executor loss, and the planner sees their actual size and can prune their columns.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from linkframe.runtime.folders import TemporaryFolder

# Ids and values have high cardinality, so dictionary encoding would only add overhead.
PLAIN_ENCODING = {"parquet.enable.dictionary": "false"}

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path shared by all executors, valid until the ``scratch_scope`` or the application ends."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the intermediate tables created in a ``with`` block when it exits.

    To keep a result, write it to a store or pass it to the yielded function, which materializes it in the outer scope.
    """
    outer_context = copy_context()
    folder = TemporaryFolder(spark, _get_shared_folder(spark))
    token = _scope_folder.set(folder.absolute())
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, truncating its lineage."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    with releasing_shuffles(spark):
        rows.write.options(**PLAIN_ENCODING).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count its rows in the same pass."""
    materialized_df, metrics = materialize_measured(rows, rows_written=count("*"))
    return materialized_df, metrics["rows_written"]


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as a write finishes, instead of waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(conf_key, previous_value)


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(
            spark, shared_folder
        ).absolute()
    return _application_folders[cache_key]


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file:{tempfile.gettempdir()}"
