"""Shared query inputs: the bundled jobs, bound to the tables in a data folder."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from linkframe.jobs import load_bundled_job
from linkframe.operators import matching, reviews
from linkframe.operators.entities import cluster_connected_components
from linkframe.operators.index import RecordIndex
from linkframe.plans.blocking_job import BlockingRun, run_blocking
from linkframe.plans.description import Job
from linkframe.runtime.scratch import materialize, new_scratch_path
from linkframe.sources.tables import SCHEMAS, read_table, register_tables
from linkframe.stores.store import Store

# Attribute types used by the jobs that process person records.
GIVEN_NAME, SURNAME, IDENTIFIER, ADDRESS = range(4)

ACCOUNT_KEY = ["branch_code", "account_no"]

# Bucket size caps compared in the tuning reports.
CAPS = [10, 100, 1_000, 10_000, 100_000, 1_000_000]


def bind_job(spark: SparkSession, folder: str, name: str, **changes: Any) -> Job:
    """Load a bundled job with ``changes`` as overrides, and register the tables it references as SQL views."""
    job = replace(load_bundled_job(name), **changes)
    referenced_names = [*job.source.split(), *(rule.argument for rule in job.rules)]
    register_tables(
        spark, folder, *(table for table in SCHEMAS if table in referenced_names)
    )
    return job


def create_unchecked_run(spark: SparkSession, job: Job) -> BlockingRun:
    """Create a blocking run without ID validation, for a job whose source has a primary key."""
    return run_blocking(spark, job, check_ids=False)


def load_register_job(spark: SparkSession, folder: str, **changes: Any) -> Job:
    """Load the client register's linkage job, which reads all columns of ``person``."""
    return bind_job(spark, folder, "register", **changes)


def build_register_index(spark: SparkSession, folder: str, *keep: str) -> RecordIndex:
    """Build an index of the register's standardized values, retaining the raw columns in ``keep``."""
    return create_unchecked_run(spark, load_register_job(spark, folder)).index(*keep)


def load_accounts(spark: SparkSession, folder: str) -> BlockingRun:
    """Create the accounts blocking run, validating IDs and quarantining rows with an incomplete key."""
    return run_blocking(
        spark,
        bind_job(spark, folder, "accounts"),
        quarantine_to=new_scratch_path(spark, "quarantine"),
    )


def load_clerk_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the clerical review verdicts, one per reviewed pair."""
    return reviews.verdicts(read_table(spark, folder, "pair_reviews"))


def load_requests_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Load the distinct search requests that specify a client ID, aliased as ``pk``."""
    return (
        read_table(spark, folder, "search_requests")
        .selectExpr("request_id", "clientid AS pk")
        .dropna()
        .distinct()
    )


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty temporary store that lasts until the Spark application ends."""
    return Store(spark, new_scratch_path(spark, "store"))


class Resolution:
    """Entity resolution results for a job: its index, matches and entities.

    ``keep`` lists the raw columns to retain on the records. Set ``write_matches`` when reading both the matches and
    the entities, so that the matches are materialized rather than recomputed.
    """

    def __init__(
        self, spark: SparkSession, job: Job, *keep: str, write_matches: bool = False
    ):
        self.job = job
        self.index = create_unchecked_run(spark, job).index(*keep)
        self.records = self.index.values
        matches = matching.cross_match(self.index, job.threshold).select(
            "pk", "other_pk", "score"
        )
        self.matches = materialize(matches) if write_matches else matches

    @cached_property
    def members(self) -> DataFrame:
        """Each record's standardized values, retained raw columns and ``entity_id``."""
        return cluster_connected_components(self.records, self.matches)

    @property
    def entities(self) -> DataFrame:
        """The mapping from ``pk`` to ``entity_id``."""
        return self.members.select("pk", "entity_id")


def resolve_register(
    spark: SparkSession, folder: str, *keep: str, write_matches: bool = False
) -> Resolution:
    """Run entity resolution on the client register."""
    return Resolution(
        spark, load_register_job(spark, folder), *keep, write_matches=write_matches
    )
