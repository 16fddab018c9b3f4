"""Blocking job: read a source and find candidate records for comparison."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from linkframe.operators import blocking, ids
from linkframe.operators.index import RecordIndex
from linkframe.operators.keys import with_block_key
from linkframe.operators.standardize import check_columns, standardize
from linkframe.plans.description import Job
from linkframe.runtime.frames import quoted, repartition_if_small
from linkframe.runtime.scratch import materialize
from linkframe.sources.tables import read_source


@dataclass
class BlockingRun:
    """The lazily built stages of a blocking job. Record ids are consistent across all stages.

    ``records`` is the raw view: ``pk`` and every source column, unchanged. ``quarantine`` holds the rows with a null
    in any key column, and is None unless the job enables quarantining.
    """

    job: Job
    records: DataFrame
    quarantine: DataFrame | None = None

    @cached_property
    def standardized(self) -> DataFrame:
        """The standardized view: ``pk`` and each rule's output column, in its standardizer's return type."""
        output_cols = [rule.output for rule in self.job.rules]
        return standardize(
            repartition_if_small(self.records, "pk"), self.job.rules
        ).select("pk", *output_cols)

    def index(self, *keep: str) -> RecordIndex:
        """Materialize the standardized values for matching, retaining the ``keep`` columns of unpooled records."""
        index = RecordIndex.build(self.records, self.job.rules, self.job.cap, keep)
        return index.pooled() if self.job.pools_rows else index

    def with_source_key(self, df: DataFrame) -> DataFrame:
        """Add a ``source_key`` struct with the key columns for each ``pk``, or ``pk`` itself if the job has no key."""
        key_cols = self.job.key
        if not ids.is_hashed(self.records, key_cols):
            return df.withColumn(
                "source_key", struct(col("pk").alias(key_cols[0] if key_cols else "pk"))
            )
        return df.join(
            self.records.select(
                "pk", struct(*map(quoted, key_cols)).alias("source_key")
            ).distinct(),
            "pk",
        )

    @cached_property
    def keys(self) -> DataFrame:
        """The blocking keys: one row per ``pk``, ``attr_type`` and distinct ``std_value``.

        Hashed ids are not human-readable, so they come with a ``source_key`` struct of the original key columns.
        """
        records, passthrough_cols = self.records, []
        if ids.is_hashed(records, self.job.key):
            records = records.withColumn(
                "source_key", struct(*map(quoted, self.job.key))
            )
            passthrough_cols = ["source_key"]
        keys = RecordIndex.build(
            records, self.job.rules, self.job.cap, passthrough_cols
        ).keys(*passthrough_cols)
        return materialize(keys.distinct()) if self.job.pools_rows else keys

    @cached_property
    def hashed_keys(self) -> DataFrame:
        """The blocking keys with their 64-bit ``block_key``."""
        return with_block_key(self.keys, self.job.rules, self.standardized.schema)

    @cached_property
    def buckets(self) -> DataFrame:
        """Each bucket with its size and, if it does not exceed the cap, its members."""
        return blocking.buckets(self.keys, self.job.cap)

    @cached_property
    def related(self) -> DataFrame:
        """Each blocking key row with the full list of smaller ids in the same bucket."""
        return blocking.with_related_records(self.keys, self.job.cap)

    @cached_property
    def related_summary(self) -> DataFrame:
        """Each blocking key row with the count, minimum and maximum of the smaller ids in the same bucket."""
        return blocking.related_summary(self.keys, self.job.cap)


def run_blocking(
    spark: SparkSession,
    job: Job,
    *,
    check_ids: bool = True,
    quarantine_to: str | None = None,
) -> BlockingRun:
    """Read the job's source, assign record ids and return the blocking stages.

    Unknown columns are rejected before any data is read. ``check_ids`` costs one scan of the key columns; disable it
    only if the source key is known to be valid. If ``quarantine_to`` is set, quarantined rows are also written to that
    directory, which must not already exist.
    """
    source_df = read_source(spark, job.source)
    check_columns(source_df, [*job.key, *(rule.column for rule in job.rules)])
    quarantine_df = None
    if job.null_keys == "quarantine":
        source_df, quarantine_df = ids.split_null_keys(source_df, job.key)
        if quarantine_to:
            quarantine_df.write.parquet(quarantine_to)
    records = ids.with_ids(source_df, job.key)
    if check_ids:
        ids.check_ids(records, job.key, allow_repeats=job.pools_rows)
    return BlockingRun(job, records, quarantine_df)
