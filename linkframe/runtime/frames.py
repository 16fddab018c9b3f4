"""Small DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StringType, StructType

from linkframe.runtime.folders import Folder

# Approximate size of a Parquet row group, the smallest unit that a task can read.
_ROW_GROUP_BYTES = 128 * 2**20

# The size Spark reports for a table without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this exact name."""
    return col(quoted(name))


def build_stack_sql(
    column_names: Sequence[str], rows: Iterable[Sequence[object]]
) -> str:
    """Build SQL that expands each input row into several, filling ``column_names`` with the expressions in ``rows``.

    Spark's built-in ``stack`` rejects arrays that differ in element nullability, which the optimizer can change.
    """
    structs = (
        ", ".join(
            f"'{name}', {expr}" for name, expr in zip(column_names, row, strict=True)
        )
        for row in rows
    )
    return (
        f"inline(array({', '.join(f'named_struct({fields})' for fields in structs)}))"
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted parameters. Reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size in bytes of the DataFrame's source tables, skipping those of unknown size."""
    return sum(size for size in estimate_source_sizes(rows) if size < _UNKNOWN_BYTES)


def estimate_source_sizes(rows: DataFrame) -> list[int]:
    """Estimate the size in bytes of each source table. Unknown sizes are reported as ``_UNKNOWN_BYTES``."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]


def repartition_if_small(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a source that is too small to use every core, ahead of expensive per-row work.

    Rows are hash partitioned by ``partition_cols``, or by all numeric and string columns. A source with at least
    one file or row group per core is returned unchanged, so large inputs are never shuffled.
    """
    spark = rows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    # Keep the list in the JVM, because it may contain millions of paths.
    files = rows._jdf.inputFiles()
    if not 0 < len(files) < parallelism:
        return rows
    if (
        sum(Folder(spark, unquote(file)).size() for file in files)
        >= parallelism * _ROW_GROUP_BYTES
    ):
        return rows
    default_cols = (
        quoted(field.name)
        for field in rows.schema
        if isinstance(field.dataType, (NumericType, StringType))
    )
    return rows.repartition(parallelism, *(partition_cols or default_cols))
