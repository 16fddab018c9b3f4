"""Partition a graph into connected components small enough to process in a single task.

Some graph algorithms traverse paths edge by edge, which would take one Spark job per edge. Match graphs consist of
many small components, so these are shuffled to tasks and solved locally, many per task. A component with more than
``TASK_ROWS`` rows is never sent to a single task: each algorithm has an exact, distributed fallback for these.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkframe.graph.components import connected_components
from linkframe.runtime.scratch import materialize_counted, materialize_measured
from linkframe.runtime.skew import with_group_size

TASK_ROWS = 1_000_000
_MEDIAN_SAMPLE_SIZE = 1_001
_ROWS_PER_BATCH = 50_000

Solver = Callable[[list[tuple]], Iterable[tuple]]


def split_components(links: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Add each edge's ``component`` and return the edges of small components and of large ones (or ``None``)."""
    links, link_count = materialize_counted(links)
    component_links = links.join(connected_components(links), "pk")
    return (
        (component_links, None)
        if link_count <= TASK_ROWS
        else split_by_size(component_links)
    )


def split_by_size(
    df: DataFrame, salt_columns: Sequence[str] = ("pk", "other_pk")
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows that already have a ``component`` column by component size, as in ``split_components``."""
    sized = with_group_size(df, ["component"], "_rows", salt_columns)
    sized, metrics = materialize_measured(
        sized, in_large=expr(f"count_if(_rows > {TASK_ROWS})")
    )
    small, large = (
        sized.where(f"_rows {op} {TASK_ROWS}").drop("_rows") for op in ("<=", ">")
    )
    return small, large if metrics["in_large"] else None


def solve_components(
    small_components: DataFrame,
    columns: Sequence[str],
    solver: Solver,
    schema: str,
    order: Sequence[str] = (),
    if_alone: Sequence[str] = (),
) -> DataFrame:
    """Apply ``solver`` to each component's rows, as tuples of ``columns`` sorted by ``order``, and return its output.

    Most components have only a few edges, so they are streamed in Arrow batches rather than one group per call.
    ``if_alone`` holds the SQL result expressions for single-row components, keeping this most common case in the JVM.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _iter_keyed_rows(batch))
        results = (
            result
            for _, group in groupby(rows, itemgetter(0))
            for result in solver([row for _, row in group])
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), arrow_schema)

    partitioned = small_components.repartition("component").sortWithinPartitions(
        "component", *order
    )
    if not if_alone:
        return partitioned.select("component", *columns).mapInArrow(
            solve_partition, result_schema
        )
    flagged = partitioned.withColumn(
        "_alone", count("*").over(Window.partitionBy("component")) == 1
    )
    multi_row_components = (
        flagged.where("NOT _alone")
        .sortWithinPartitions("component", *order)
        .select("component", *columns)
    )
    return multi_row_components.mapInArrow(solve_partition, result_schema).union(
        flagged.where("_alone").selectExpr(*if_alone)
    )


def halves(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split two or more edges at the approximate median of their unique struct ``rank``. Neither half is empty."""
    sample = (
        links.orderBy(xxhash64("rank"))
        .select("rank")
        .limit(_MEDIAN_SAMPLE_SIZE)
        .orderBy("rank")
        .collect()
    )
    median = sample[(len(sample) - 1) // 2]["rank"]
    fields = links.schema["rank"].dataType.fields
    split_point = struct(
        *(
            lit(median[field.name]).cast(field.dataType).alias(field.name)
            for field in fields
        )
    )
    return links.where(col("rank") <= split_point), links.where(
        col("rank") > split_point
    )


def _iter_keyed_rows(batch: pa.RecordBatch) -> Iterator[tuple[int, tuple]]:
    components, *columns = (
        (
            column.to_pylist()
            if column.null_count
            else column.to_numpy(zero_copy_only=False).tolist()
        )
        for column in batch.columns
    )
    return zip(components, zip(*columns))
