"""Helpers for running vectorized corpus operators in Spark tasks, with memory use independent of partition size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnull, xxhash64

from linkframe.llm.arrays import lengths_to_offsets, changes, list_array, run_offsets

SLICE_BYTES = 2**20
BATCH_BYTES = 3 * 2**20

_ROW_BYTES = 256
_COUNTER_BLOCK_SIZE = 512
_COUNTER_BLOCK_SCHEMA = "block bigint, counts array<bigint>"

Batches = Iterator[pa.RecordBatch]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES`` instead of 64 MB, unless a limit is already configured.

    A task holds several off-heap copies of a batch, which matters on low-memory executors.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, str(BATCH_BYTES))


def weights(texts: pa.Array) -> np.ndarray:
    """Estimate the memory cost of processing each text as its byte length plus a fixed per-row overhead."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES


def iter_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES, groups: np.ndarray | None = None
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each. If ``groups`` is given, split only at those offsets."""
    boundaries = np.arange(len(texts) + 1) if groups is None else groups
    slice_ids = lengths_to_offsets(weights(texts))[boundaries[:-1]] // target_bytes
    return (
        slice(start, end)
        for start, end in pairwise(boundaries[run_offsets(changes(slice_ids))].tolist())
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches so that each holds about ``target_bytes`` in its ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_slices(batch["text"], target_bytes)
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by a bigint ``key`` so that no group spans batches. Group sizes must be bounded."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    target_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to about ``target_bytes`` of text at a time."""

    def apply_in_slices(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(texts[chunk])
            for texts in columns
            for chunk in iter_slices(texts, target_bytes)
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it a second time for a filter on its result.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine named arrays into a struct array that a UDF can return."""
    return pa.record_batch(fields).to_struct_array()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing existing columns with the same names."""
    name = temp_column_name()
    nested = df.withColumn(name, struct)
    return nested.withColumns(
        {field: col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def document_key() -> Column:
    """Return a key that distinguishes documents even with null or duplicate ids. Keys sort by id, nulls last."""
    return F.struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def shared(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size along with its class definitions, so executors do not need them installed."""
    return spark.sparkContext.broadcast(PickledValue(cloudpickle.dumps(value)))


def aggregate_counters(
    df: DataFrame, size: int, update: Callable[[np.ndarray, pa.RecordBatch], None]
) -> np.ndarray:
    """Aggregate ``size`` counters over all rows of ``df``, which must have a ``text`` column.

    ``update`` adds one batch to a task's counters in place. The partial counts are shuffled and summed by block, so
    the driver receives each counter only once.
    """
    shape = (-(-size // _COUNTER_BLOCK_SIZE), _COUNTER_BLOCK_SIZE)

    def emit_nonzero_blocks(counters: np.ndarray) -> Batches:
        block_ids = np.flatnonzero(counters.any(axis=1))
        counts = list_array(
            counters[block_ids].ravel(),
            np.arange(len(block_ids) + 1) * _COUNTER_BLOCK_SIZE,
        )
        yield pa.record_batch({"block": block_ids, "counts": counts})

    def count_partition(batches: Batches) -> Batches:
        counters = np.zeros(shape, np.int64)
        for batch in slice_batches(batches):
            update(counters.ravel()[:size], batch)
        return emit_nonzero_blocks(counters)

    def sum_blocks(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counters = np.zeros(shape, np.int64)
        for batch in batches:
            blocks = (
                batch["counts"].flatten().to_numpy().reshape(-1, _COUNTER_BLOCK_SIZE)
            )
            for block_id, counts in zip(batch["block"].to_pylist(), blocks):
                counters[block_id] += counts
        return counters

    partial_counts = df.mapInArrow(count_partition, _COUNTER_BLOCK_SCHEMA).repartition(
        "block"
    )
    totals = partial_counts.mapInArrow(
        lambda batches: emit_nonzero_blocks(sum_blocks(batches)), _COUNTER_BLOCK_SCHEMA
    )
    return sum_blocks(totals.toArrow().to_batches()).ravel()[:size]


class PickledValue:
    """A wrapper around pickled bytes that deserializes to the original value when sent to another process."""

    def __init__(self, pickled: bytes):
        self._pickled = pickled

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
