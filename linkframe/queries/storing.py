"""Queries that write results to a store, serve lookups from it, and update it from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkframe.operators.matching import explode_linkage
from linkframe.plans.linkage_job import TABLES, run_linkage
from linkframe.plans.update_job import apply_changes
from linkframe.queries.inputs import (
    bind_job,
    load_register_job,
    load_requests_by_id,
    create_scratch_store,
    create_unchecked_run,
)
from linkframe.runtime.skew import salted_join
from linkframe.sources.changes import to_record_changes
from linkframe.sources.tables import read_table
from linkframe.stores.buckets import probe_buckets
from linkframe.stores.linkage import compare_links, fetch_related_records
from linkframe.stores.records import fetch_records, read_records
from linkframe.stores.store import Store


def sink_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the register's raw records, keyed by ID, and read them back."""
    return read_records(_stored(spark, folder, "records"))


def sink_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Write the register's buckets, keyed by attribute type and value, and read them back."""
    return _stored(spark, folder, "buckets").read("buckets")


def sink_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Write the register's links and their scores, keyed by ID, and read them back."""
    return _stored(spark, folder, "linkage").read("linkage")


def record_store_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch the stored record for each search request that specifies a client ID."""
    results = fetch_records(
        _stored(spark, folder, "records"),
        load_requests_by_id(spark, folder),
        ["request_id"],
    )
    value_columns = results.drop("request_id", "pk", "clientid").columns
    return results.selectExpr("request_id", "pk AS clientid", *value_columns)


def bucket_store_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the stored clients that share each standardized value in a search request."""
    keys = create_unchecked_run(spark, bind_job(spark, folder, "search_requests")).keys
    results = probe_buckets(_stored(spark, folder, "buckets"), keys)
    return results.selectExpr(
        "pk AS request_id", "attr_type", "std_value", "bucket_size", "members"
    )


def entity_store_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the entity and the direct and indirect links for each search request that specifies a client ID."""
    requests = load_requests_by_id(spark, folder)
    related_records = fetch_related_records(
        _stored(spark, folder, "linkage", "entities", "members"), requests
    )
    results = salted_join(requests, related_records, ["pk"], ["request_id"], "left")
    return results.selectExpr(
        "request_id", "pk AS clientid", "entity_id", "direct", "indirect"
    )


def record_store_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored records after applying the change log's inserts, updates and deletes."""
    _, updated_store = _build_stores_before_and_after_changes(spark, folder, "records")
    return read_records(updated_store).drop("pk")


def bucket_store_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored buckets after updating their membership from the change log."""
    _, updated_store = _build_stores_before_and_after_changes(spark, folder, "buckets")
    return updated_store.read("buckets")


def linkage_store_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Report which stored links are added, kept or removed by applying the change log."""
    baseline_store, updated_store = _build_stores_before_and_after_changes(
        spark, folder, "linkage"
    )
    return compare_links(
        explode_linkage(baseline_store.read("linkage")),
        explode_linkage(updated_store.read("linkage")),
    )


def _stored(spark: SparkSession, folder: str, *tables: str) -> Store:
    store = create_scratch_store(spark)
    run_linkage(load_register_job(spark, folder), store, tables)
    return store


def _build_stores_before_and_after_changes(
    spark: SparkSession, folder: str, last_table: str
) -> tuple[Store, Store]:
    baseline_store = _stored(spark, folder, *TABLES[: TABLES.index(last_table) + 1])
    updated_store = Store(spark, baseline_store.folder)
    apply_changes(
        load_register_job(spark, folder),
        updated_store,
        to_record_changes(read_table(spark, folder, "person_changes")),
    )
    return baseline_store, updated_store
