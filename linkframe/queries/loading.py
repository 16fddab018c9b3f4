"""Queries for record ingestion and ID assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from linkframe.operators.ids import audit_key
from linkframe.plans.blocking_job import run_blocking
from linkframe.plans.feed_job import read_line_statuses, load_feed
from linkframe.queries.inputs import (
    ACCOUNT_KEY,
    bind_job,
    load_accounts,
    load_register_job,
    create_scratch_store,
)
from linkframe.sources.tables import read_source, read_table

FEED_SCHEMA = """clientid bigint, firstnames array<string>, lastnames array<string>, identifications array<string>,
    address string"""


def source_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Read the history job's SQL source: every name, identifier and address ever recorded for each client."""
    return read_source(spark, bind_job(spark, folder, "history").source)


def feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the offices' JSON Lines feed, quarantine invalid lines, and return the status of each line."""
    store = create_scratch_store(spark)
    load_feed(store, read_table(spark, folder, "person_feed"), FEED_SCHEMA, "clientid")
    return read_line_statuses(store)


def id_passthrough(spark: SparkSession, folder: str) -> DataFrame:
    """Return the register's raw records, using the validated bigint key as the record ID."""
    return run_blocking(spark, load_register_job(spark, folder)).records


def id_hashed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each complete account key with its hashed ID and row count."""
    records = load_accounts(spark, folder).records
    return records.groupBy(*ACCOUNT_KEY, "pk").agg(count("*").alias("row_count"))


def id_generated(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each contact form, including duplicates, a surrogate ID that is stable within the run."""
    return run_blocking(spark, bind_job(spark, folder, "contact_forms")).records


def id_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report account keys that are incomplete, duplicated, or shared by conflicting rows."""
    return audit_key(read_table(spark, folder, "account_holders"), ACCOUNT_KEY)
