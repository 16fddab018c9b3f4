"""Maintain each record's latest state in the ``latest_state`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from linkframe.operators.changes import latest_changes
from linkframe.runtime.scratch import materialize
from linkframe.stores.store import Store

IDS_PER_RANGE = 2**16


def update_latest_state(
    store: Store, changes: DataFrame, key: str, fields: Sequence[str]
) -> None:
    """Merge a batch of changes with ``change_id``, ``updated_at`` and a ``deleted`` flag into the latest state.

    Each key keeps its latest change, with null ``fields`` for a delete, and a ``change_count`` of its distinct changes.
    The ``seen_changes`` table deduplicates redelivered changes, however late they arrive. It is sorted by ID range,
    so a batch from the end of the log does not scan earlier ranges.
    """
    payload_columns = (when(~col("deleted"), col(name)).alias(name) for name in fields)
    batch = changes.select(
        key, "change_id", "updated_at", "deleted", *payload_columns
    ).dropDuplicates(["change_id"])
    with_id_range = batch.withColumn("_stretch", expr(f"change_id DIV {IDS_PER_RANGE}"))
    unseen = materialize(store.unknown("seen_changes", with_id_range))
    new_states = unseen.drop("_stretch").withColumn(
        "change_count", lit(1).cast("bigint")
    )
    states = (
        new_states.unionByName(store.fetch("latest_state", new_states))
        if "latest_state" in store
        else new_states
    )
    latest = latest_changes(
        states, key, ["updated_at", "change_id"], total=F.sum("change_count")
    )
    store.put(
        "seen_changes",
        unseen.select("_stretch", "change_id"),
        ["_stretch", "change_id"],
    )
    store.put(
        "latest_state",
        latest.drop("change_count").withColumnRenamed("total", "change_count"),
        [key],
    )
    store.commit()
