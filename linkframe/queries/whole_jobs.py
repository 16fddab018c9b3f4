"""Queries that run the bundled jobs end to end from their config files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from linkframe.jobs import load_bundled_master_job
from linkframe.operators.entities import with_entity_size, with_entity_totals
from linkframe.plans.blocking_job import run_blocking
from linkframe.plans.linkage_job import run_linkage
from linkframe.plans.master_job import run_master_index
from linkframe.plans.private_job import with_source_keys, write_exchange, write_links
from linkframe.queries.inputs import (
    ACCOUNT_KEY,
    bind_job,
    load_accounts,
    load_register_job,
    create_scratch_store,
    create_unchecked_run,
)
from linkframe.runtime.scratch import materialize, new_scratch_path
from linkframe.runtime.session import get_configured_secret
from linkframe.sources.tables import register_tables
from linkframe.stores.records import read_records
from linkframe.stores.store import Store

SECRET_SETTING = "spark.linkframe.linkage.secret"

_TABLES_THROUGH_LINKAGE = ["records", "values", "buckets", "linkage"]


def person_blocking_job(spark: SparkSession, folder: str) -> DataFrame:
    """For each client and bucket, return the count and range of lower client IDs in that bucket."""
    summary_df = run_blocking(
        spark, bind_job(spark, folder, "person_blocking")
    ).related_summary
    return summary_df.select(
        "pk", "attr_type", "bucket_size", "related_count", "related_min", "related_max"
    )


def composite_key_blocking_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run blocking on accounts, with IDs hashed from two string columns and rows merged per key."""
    summary_df = load_accounts(spark, folder).related_summary
    return summary_df.select(
        "source_key.*", "attr_type", "std_value", "pk", "bucket_size", "related_count"
    )


def keyless_blocking_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run blocking on contact forms, which have no natural key and are assigned surrogate IDs."""
    summary_df = run_blocking(
        spark, bind_job(spark, folder, "contact_forms")
    ).related_summary
    return summary_df.select(
        "pk", "attr_type", "std_value", "bucket_size", "related_count"
    )


def person_linkage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the register's records, buckets and linkage to the store and return the linkage table."""
    store = create_scratch_store(spark)
    run_linkage(
        bind_job(spark, folder, "person_linkage"), store, _TABLES_THROUGH_LINKAGE
    )
    return store.read("linkage").select("pk", "linked")


def organization_linkage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve organizations using custom rules and return their stored entity assignments."""
    store = create_scratch_store(spark)
    run_linkage(
        bind_job(spark, folder, "organizations"),
        store,
        [*_TABLES_THROUGH_LINKAGE, "entities"],
    )
    return with_entity_size(store.read("entities")).withColumnRenamed("pk", "org_id")


def history_linkage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve clients using their full attribute history, so previous names, numbers and addresses also match."""
    store = create_scratch_store(spark)
    run_linkage(bind_job(spark, folder, "history"), store, ["entities"])
    return with_entity_size(store.read("entities"))


def linkage_job_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the linkage job after the buckets stage, resume it, and return each record's bucket count and links."""
    job = bind_job(spark, folder, "person_linkage")
    output_path = create_scratch_store(spark).folder
    run_linkage(
        job, Store(spark, output_path), _TABLES_THROUGH_LINKAGE, stop_after="buckets"
    )
    run_linkage(job, Store(spark, output_path), _TABLES_THROUGH_LINKAGE)
    store = Store(spark, output_path)
    bucket_counts_df = (
        store.read("buckets")
        .select(explode("members").alias("pk"))
        .groupBy("pk")
        .count()
    )
    return (
        read_records(store)
        .join(bucket_counts_df, "pk", "left")
        .join(store.read("linkage"), "pk", "left")
        .selectExpr(
            "pk",
            "coalesce(count, 0) AS listed_in",
            "coalesce(linked, array()) AS linked",
        )
    )


def master_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve entities across clients, accounts and forms, returning each record's entity and its counts by source."""
    job = load_bundled_master_job("master_index")
    store = create_scratch_store(spark)
    register_tables(spark, folder, *job.sources, "given_names", "address_terms")
    run_master_index(job, store)
    index_df = store.read("index").select(
        "pk", "source", "person_key.*", "account_holders_key.*", "entity_id"
    )
    aggregations = {
        "first_clientid": F.min("clientid"),
        "person_count": expr("count_if(source = 'person')"),
        "account_count": expr("count_if(source = 'account_holders')"),
        "form_count": expr("count_if(source = 'contact_forms')"),
    }
    return with_entity_totals(index_df, **aggregations).select(
        "source", "clientid", *ACCOUNT_KEY, "entity_id", *aggregations
    )


def private_linkage_job(
    spark: SparkSession, folder: str, secret: str | None = None
) -> DataFrame:
    """Link accounts to similar clients using only encodings. The secret defaults to the ``SECRET_SETTING`` config value."""
    secret = secret or get_configured_secret(spark, SECRET_SETTING)
    work_dir = new_scratch_path(spark, "private")
    register_job = load_register_job(spark, folder)
    for role, run in {
        "probe": load_accounts(spark, folder),
        "register": create_unchecked_run(spark, register_job),
    }.items():
        write_exchange(
            run, role, secret, f"{work_dir}/{role}", f"{work_dir}/{role}_ids"
        )
    write_links(
        spark,
        f"{work_dir}/probe",
        f"{work_dir}/register",
        f"{work_dir}/links",
        register_job.cap,
        min_similarity=0.7,
    )
    account_links_df = materialize(
        with_source_keys(
            spark.read.parquet(f"{work_dir}/links"), "probe", f"{work_dir}/probe_ids"
        )
    )
    links_df = with_source_keys(
        account_links_df, "register", f"{work_dir}/register_ids"
    )
    return links_df.select(*ACCOUNT_KEY, "clientid", "similarity")
