"""Write a stream to a store, and replay a log table as a stream."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from linkframe.runtime.scratch import scratch_scope
from linkframe.stores.store import Store

BatchHandler = Callable[[Store, DataFrame], None]


def stream_into_store(
    stream: DataFrame, folder: str, handler: BatchHandler, **trigger: Any
) -> StreamingQuery:
    """Start a query that calls ``handler`` with the store in ``folder`` and each micro-batch.

    The checkpoint is also saved under ``folder``. ``trigger`` is passed to ``DataStreamWriter.trigger``. By default
    the query stops after processing all available data.
    """
    spark = stream.sparkSession

    def handle_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope(spark):
            handler(Store(spark, folder), batch)

    return (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def replay(
    log: DataFrame,
    arrival_time_column: str,
    folder: str,
    handler: BatchHandler,
    num_batches: int = 3,
) -> Store:
    """Backfill a store by replaying a log table in batches of roughly equal size.

    Batches are appended unchanged to the store's ``inbox`` subfolder, in order of ``arrival_time_column``. After each
    one, the stream over that folder resumes from its checkpoint, catches up and stops, as it would under a scheduler.
    """
    spark, inbox = log.sparkSession, f"{folder}/inbox"
    arrival_micros = unix_micros(arrival_time_column)
    probabilities = [i / num_batches for i in range(1, num_batches)]
    bounds = log.select(arrival_micros.alias("moment")).approxQuantile(
        "moment", probabilities, 0.01
    )
    batch_index = sum(
        (when(arrival_micros > bound, 1).otherwise(0) for bound in bounds), lit(0)
    )
    for i in range(num_batches):
        log.filter(batch_index == i).write.mode("append").parquet(inbox)
        stream_into_store(
            spark.readStream.schema(log.schema).parquet(inbox), folder, handler
        ).awaitTermination()
    return Store(spark, folder)
