"""Linkage job: build and store records, buckets, links and entities from a source."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from linkframe.errors import JobError, StoreError
from linkframe.operators import blocking, matching
from linkframe.operators.entities import cluster_connected_components
from linkframe.operators.index import RecordIndex, build_standardized_values
from linkframe.plans.blocking_job import BlockingRun, run_blocking
from linkframe.plans.description import Job
from linkframe.runtime.scratch import scratch_scope
from linkframe.stores.buckets import read_index, write_values
from linkframe.stores.records import read_records, write_quarantine, write_records
from linkframe.stores.store import Store

TABLES = ("records", "values", "buckets", "linkage", "entities", "members")


def run_linkage(
    job: Job,
    store: Store,
    tables: Collection[str] = TABLES,
    stop_after: str | None = None,
) -> None:
    """Overwrite ``store`` with the job's results. ``tables`` selects which of ``TABLES`` to write.

    Progress is checkpointed after each table. After a failure or an early exit via ``stop_after``, rerunning with the
    same configuration resumes from the checkpoint; a different configuration starts over. Readers see the store's
    previous contents until the final commit.
    """
    if unknown_tables := {*tables, stop_after} - {*TABLES, None}:
        raise JobError(
            f"Unknown tables {sorted(unknown_tables)}; a linkage job writes {', '.join(TABLES)}."
        )
    if job.threshold is None and {"linkage", "entities"} & set(tables):
        raise JobError("Matching needs a threshold.")
    if "members" in tables and "entities" not in tables:
        raise JobError(
            "The table 'members' is an index of 'entities', which must be stored too."
        )
    if not job.key and "records" not in tables:
        raise JobError("Generated ids mean nothing unless the records are stored too.")
    checkpoint_label = f"{job.fingerprint()} {' '.join(sorted(tables))}"
    store.begin_rebuild(checkpoint_label)
    stages = _StageWriter(job, store)
    writers = (
        stages.records,
        stages.values,
        stages.buckets,
        stages.linkage,
        stages.entities,
        stages.members,
    )
    with scratch_scope(store.spark):
        for table_name, write_table in zip(TABLES, writers):
            if table_name in tables and table_name not in store:
                write_table()
                store.save_progress(checkpoint_label)
            if table_name == stop_after:
                return
    store.notes["job"] = job.outline()
    store.commit()


def check_store_matches_job(job: Job, store: Store) -> None:
    """Raise ``StoreError`` unless the store was built with the job's key, rules, cap and threshold."""
    if store.notes.get("job") != job.outline():
        raise StoreError(
            f"The store {store.folder} was made by another job, or by one that cannot be compared."
        )


@dataclass
class _StageWriter:
    """Writes each table, reusing stored upstream tables when available and recomputing from the source otherwise."""

    job: Job
    store: Store

    def records(self) -> None:
        write_records(self.store, self._loaded.records)
        if self._loaded.quarantine is not None:
            write_quarantine(self.store, self._loaded.quarantine)

    def values(self) -> None:
        run = self._run()
        values = (
            run.index().values
            if self.job.pools_rows
            else build_standardized_values(run.records, self.job.rules)
        )
        write_values(self.store, values)

    def buckets(self) -> None:
        self.store.write(
            "buckets",
            blocking.buckets(self._index.keys(), self.job.cap),
            blocking.BUCKET_COLUMNS,
        )

    def linkage(self) -> None:
        self.store.write("linkage", matching.linkage(self._matches()), ["pk"])

    def entities(self) -> None:
        record_ids = self._run().records.select("pk")
        entities = cluster_connected_components(
            record_ids.distinct() if self.job.pools_rows else record_ids,
            self._matches(),
        )
        self.store.write("entities", entities, ["pk"])

    def members(self) -> None:
        self.store.write("members", self.store.read("entities"), ["entity_id", "pk"])

    @cached_property
    def _loaded(self) -> BlockingRun:
        return run_blocking(self.store.spark, self.job)

    def _run(self) -> BlockingRun:
        return (
            BlockingRun(self.job, read_records(self.store))
            if "records" in self.store
            else self._loaded
        )

    @cached_property
    def _index(self) -> RecordIndex:
        if "values" in self.store:
            return read_index(self.store, self.job.rules, self.job.cap)
        return self._run().index()

    def _matches(self) -> DataFrame:
        if "linkage" in self.store:
            return matching.explode_linkage(self.store.read("linkage"))
        bucket_sizes = self.store.read("buckets") if "buckets" in self.store else None
        return matching.cross_match(self._index, self.job.threshold, bucket_sizes)
