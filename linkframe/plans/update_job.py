"""Update job: incrementally update the results of a linkage job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, raise_error

from linkframe.errors import JobError, StoreError
from linkframe.operators.ids import with_ids
from linkframe.operators.standardize import check_columns
from linkframe.plans.description import Job
from linkframe.plans.linkage_job import TABLES, check_store_matches_job
from linkframe.runtime.scratch import scratch_scope
from linkframe.stores.buckets import merge_buckets, merge_values, read_index
from linkframe.stores.linkage import merge_entities, merge_links
from linkframe.stores.records import merge_records, read_records
from linkframe.stores.store import Store


def apply_changes(
    job: Job, store: Store, changes: DataFrame, updated_at_col: str = "updated_at"
) -> None:
    """Merge changed records into every table of a store that ``run_linkage`` built from ``job``, in one commit.

    ``changes`` must have the job's source columns (including ``updated_at_col``), a ``change_id`` and a ``deleted``
    flag. The result is equivalent to a full rebuild over the merged records. Only changed records are standardized,
    only their buckets generate candidate pairs, and only entities whose links changed are reclustered.
    """
    _check_compatibility(job, store, changes, updated_at_col)
    non_null_pk = coalesce("pk", raise_error("A change has a null in its key."))
    with scratch_scope(store.spark):
        changed_records = merge_records(
            store,
            with_ids(changes, job.key).withColumn("pk", non_null_pk),
            updated_at_col,
        )
        if "values" in store:
            key_changes = merge_values(store, changed_records, job.rules)
        if "buckets" in store:
            neighbours = merge_buckets(store, key_changes, job.rules, job.cap)
        if "linkage" in store:
            index = read_index(store, job.rules, job.cap)
            link_changes = merge_links(
                store, index, changed_records, neighbours, job.threshold
            )
        if "entities" in store:
            merge_entities(store, changed_records, link_changes)
    store.commit()


def _check_compatibility(
    job: Job, store: Store, changes: DataFrame, updated_at_col: str
) -> None:
    if not job.key or job.pools_rows:
        raise JobError(
            "Changes replace whole records, so the job needs a key that identifies one row."
        )
    stored_tables = [name for name in TABLES if name in store]
    if not stored_tables or stored_tables != list(TABLES[: len(stored_tables)]):
        raise StoreError(
            f"Each of {', '.join(TABLES)} is updated from those before it, but the store has {stored_tables}."
        )
    check_store_matches_job(job, store)
    records = read_records(store).drop("pk")
    check_columns(records, [updated_at_col])
    check_columns(changes, [*records.columns, *job.key, "change_id", "deleted"])
