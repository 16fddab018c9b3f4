"""Streaming queries that each replay a full log table, restarting between micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkframe.operators.entities import with_entity_size
from linkframe.operators.ids import with_ids
from linkframe.plans.linkage_job import run_linkage
from linkframe.plans.update_job import apply_changes
from linkframe.queries.inputs import bind_job, load_register_job, create_scratch_store
from linkframe.sources.changes import to_record_changes
from linkframe.sources.tables import read_table
from linkframe.stores.store import Store
from linkframe.streaming import counts
from linkframe.streaming.latest_state import update_latest_state
from linkframe.streaming.runner import BatchHandler, replay
from linkframe.streaming.screening import ScreeningHandler


def stream_record_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client's latest state from the change stream, handling late and duplicate events."""
    value_columns = ["firstnames", "lastnames", "identifications", "address"]
    store = _replay_changes(
        create_scratch_store(spark),
        folder,
        lambda store, changes: update_latest_state(
            store, changes, "clientid", value_columns
        ),
    )
    latest_states = store.read("latest_state")
    return latest_states.selectExpr(
        "clientid",
        "change_id",
        "updated_at AS changed_at",
        "deleted",
        "change_count",
        *value_columns,
    )


def stream_bucket_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain bucket sizes from the change stream, retracting the old values of updated and deleted clients."""
    job = load_register_job(spark, folder)

    def process_batch(store: Store, changes: DataFrame) -> None:
        counts.update_bucket_sizes(store, with_ids(changes, job.key), job.rules)

    return counts.read_live_bucket_sizes(
        _replay_changes(create_scratch_store(spark), folder, process_batch), job.cap
    )


def stream_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find weekly hot keys: incoming values shared by at least three clients and 1% of that week's changed clients."""
    job = load_register_job(spark, folder)

    def process_batch(store: Store, changes: DataFrame) -> None:
        counts.update_weekly_counts(store, with_ids(changes, job.key), job.rules)

    store = _replay_changes(create_scratch_store(spark), folder, process_batch)
    return counts.find_weekly_hot_values(
        store, min_records=3, min_percent=1
    ).selectExpr(
        "week_start",
        "attr_type",
        "std_value",
        "records AS value_clients",
        "week_records AS week_clients",
    )


def stream_entity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Update the register's entities from the change stream, merging on new links and splitting on removed ones."""
    job = load_register_job(spark, folder)
    initial_store = create_scratch_store(spark)
    run_linkage(job, initial_store)
    store = _replay_changes(
        initial_store, folder, lambda store, changes: apply_changes(job, store, changes)
    )
    return with_entity_size(store.read("entities"))


def stream_search_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match streaming search requests against the stored register, returning one result per request."""
    job = load_register_job(spark, folder)
    register_store = create_scratch_store(spark)
    run_linkage(job, register_store, ["values", "buckets"])
    requests_job = bind_job(spark, folder, "search_requests")
    screening_handler = ScreeningHandler(job, register_store, requests_job.rules)
    store = replay(
        read_table(spark, folder, "search_requests"),
        "requested_at",
        create_scratch_store(spark).folder,
        lambda store, batch: screening_handler(
            store, with_ids(batch, requests_job.key)
        ),
    )
    return store.read("answers").withColumnRenamed("pk", "request_id")


def _replay_changes(store: Store, folder: str, handler: BatchHandler) -> Store:
    change_log = read_table(store.spark, folder, "person_changes")
    return replay(
        change_log,
        "received_at",
        store.folder,
        lambda batch_store, batch: handler(batch_store, to_record_changes(batch)),
    )
