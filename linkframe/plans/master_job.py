"""Master index job: resolve entities within and across multiple sources.

Writes each source's raw rows to ``records_<source>`` and its quarantined rows to ``quarantine_<source>``. The
``index`` table has one row per record, with its ``source``, its ``source_pk`` in the raw table, its key columns in the
``<source>_key`` struct, its global ``pk`` and its ``entity_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, monotonically_increasing_id

from linkframe.operators.entities import cluster_connected_components
from linkframe.operators.ids import check_ids
from linkframe.operators.index import RecordIndex
from linkframe.operators.matching import cross_match
from linkframe.plans.blocking_job import BlockingRun, run_blocking
from linkframe.plans.description import MasterJob
from linkframe.runtime.frames import union_all
from linkframe.runtime.scratch import scratch_scope
from linkframe.stores.records import write_quarantine
from linkframe.stores.store import Store


def run_master_index(job: MasterJob, store: Store) -> None:
    """Atomically overwrite ``store`` with the job's results. Fails on duplicate record ids.

    Records get generated surrogate keys across all sources, because hashes would collide at billions of records. As a
    result, ``pk`` and ``entity_id`` are valid for one run only; use the source and key to track a record across runs.
    """
    store.begin_rebuild("master index")
    with scratch_scope(store.spark):
        runs = {
            name: run_blocking(store.spark, job.of_source(name))
            for name in sorted(job.sources)
        }
        values = union_all(
            (_load_source(job, name, run, store) for name, run in runs.items()),
            fill_missing=True,
        )
        index = RecordIndex.write(_numbered(values), job.rules, job.cap)
        check_ids(index.values, ["source", "source_pk"])
        records = index.values.drop("width", *index.value_columns)
        store.write(
            "index",
            cluster_connected_components(records, cross_match(index, job.threshold)),
            ["source_pk", "source"],
        )
    store.commit()


def _load_source(
    job: MasterJob, name: str, run: BlockingRun, store: Store
) -> DataFrame:
    """Store a source's rows and return their standardized values, with empty arrays for missing attribute types."""
    store.write(f"records_{name}", run.records, ["pk"], split_buckets=True)
    if run.quarantine is not None:
        write_quarantine(store, run.quarantine, f"quarantine_{name}")
    stored_run = BlockingRun(run.job, store.read(f"records_{name}"))
    values = stored_run.with_source_key(stored_run.index().values)
    missing_cols = {
        rule.output: array().cast("array<string>")
        for rule in job.rules
        if rule.output not in values.columns
    }
    renamed_df = values.withColumnsRenamed(
        {"pk": "source_pk", "source_key": f"{name}_key"}
    )
    return renamed_df.withColumns({"source": lit(name), **missing_cols})


def _numbered(values: DataFrame) -> DataFrame:
    return values.withColumn("pk", monotonically_increasing_id())
