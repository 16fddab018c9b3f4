"""Partition counts based on data size, and bucketed tables that preserve their partitioning on disk.

A session has a fixed number of shuffle partitions, so per-task sorts and hash tables grow with the data until they
spill. Results never depend on the partition counts chosen here.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkframe.errors import JobError
from linkframe.runtime.folders import Folder
from linkframe.runtime.frames import quoted, estimate_source_sizes
from linkframe.runtime.scratch import releasing_shuffles, new_scratch_path

TASK_BYTES = 128 * 2**20

# A join's hash table cannot spill, so limit the build side to this many on-disk bytes per task.
MAX_HASHED_BYTES = 16 * 2**20

# Spark's default limit on the number of buckets.
_MAX_TASKS = 100_000

# Parquet readers ignore files whose names start with an underscore.
_LAYOUT_FILE = "_layout.json"


def estimate_task_count(spark: SparkSession, unpacked_bytes: float) -> int:
    """Estimate the task count: one per ``TASK_BYTES`` of in-memory data, and at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        min(ceil(unpacked_bytes / TASK_BYTES), _MAX_TASKS),
    )


def scale_up_partitions(df: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Repartition by ``keys`` before a join or aggregation if ``tasks`` exceeds the session's shuffle partitions."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if tasks > shuffle_partitions else df


def hint_hash_join_if_small(df: DataFrame, tasks: int) -> DataFrame:
    """Hint a shuffle hash join if the DataFrame is small enough per task. This avoids sorting either side."""
    return (
        df.hint("shuffle_hash")
        if sum(estimate_source_sizes(df)) <= tasks * MAX_HASHED_BYTES
        else df
    )


def write_bucketed(df: DataFrame, keys: Sequence[str], buckets: int, path: str) -> None:
    """Write bucketed Parquet to a new folder. The input should come from ``repartition(buckets, *keys)``."""
    spark = df.sparkSession
    folder = Folder(spark, path)
    if folder.exists():
        raise JobError(f"The folder {path} already exists.")
    writer = (
        df.write.bucketBy(buckets, *keys).sortBy(*keys).option("compression", "zstd")
    )
    with releasing_shuffles(spark), catalog_entry(spark) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=folder.absolute())
    folder.publish_text(
        _LAYOUT_FILE,
        json.dumps({"schema": df.schema.jsonValue(), "keys": keys, "buckets": buckets}),
    )


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder. If it was written by ``write_bucketed``, joins on its bucket keys do not shuffle it."""
    folder = Folder(spark, path)
    if not Folder(spark, f"{path}/{_LAYOUT_FILE}").exists():
        return spark.read.parquet(path)
    layout = json.loads(folder.read_text(_LAYOUT_FILE))
    schema_ddl = StructType.fromJson(layout["schema"]).toNullable().toDDL()
    keys_sql = ", ".join(map(quoted, layout["keys"]))
    location = folder.absolute().replace("\\", "\\\\").replace("'", "\\'")
    with catalog_entry(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema_ddl}) USING parquet
                CLUSTERED BY ({keys_sql}) INTO {int(layout["buckets"])} BUCKETS LOCATION '{location}'"""
        )
        return spark.table(table_name)


def materialize_bucketed(df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Materialize a bucketed table, so that it is shuffled at most once across multiple joins on ``keys``."""
    path = new_scratch_path(df.sparkSession, "table")
    write_bucketed(df.repartition(buckets, *keys), keys, buckets, path)
    return read_bucketed(df.sparkSession, path)


@contextmanager
def catalog_entry(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table, because Spark only supports bucketing through its catalog."""
    table_name = f"linkframe_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
