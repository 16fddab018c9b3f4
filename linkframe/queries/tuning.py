"""Reports and estimates for tuning rules and the bucket size cap before a large run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkframe.operators import diagnostics, estimates
from linkframe.operators.index import build_standardized_values
from linkframe.operators.keys import explode_values
from linkframe.queries.inputs import (
    CAPS,
    build_register_index,
    load_register_job,
    create_unchecked_run,
)
from linkframe.runtime.frames import repartition_if_small


def attribute_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the completeness and selectivity of each register attribute."""
    return diagnostics.attribute_profile(build_register_index(spark, folder))


def cap_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report the comparison count and client coverage for each bucket size cap."""
    return diagnostics.cap_sweep(build_register_index(spark, folder), CAPS)


def bucket_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize oversized buckets, which retain only a count, and the impact of capping each one."""
    return diagnostics.summarize_oversized_buckets(build_register_index(spark, folder))


def uncompared_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clients for which blocking generates no candidate pairs, with the reason."""
    return diagnostics.uncompared_records(build_register_index(spark, folder))


def rule_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Report each rule's candidate pair count and the matches found only by that rule."""
    job = load_register_job(spark, folder)
    return diagnostics.compute_rule_contribution(
        create_unchecked_run(spark, job).index(), job.threshold
    )


def approx_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of each attribute type, per source system and across the whole register."""
    keys = _get_unmaterialized_keys(spark, folder, "source_system").fillna(
        {"source_system": ""}
    )
    return estimates.estimate_distinct_values(keys, "source_system").selectExpr(
        "attr_type",
        "source_system IS NULL AS all_systems",
        "coalesce(source_system, '') AS source_system",
        "key_count",
        "distinct_estimate",
    )


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which values make up at least 0.5% of their attribute type's keys, without counting every value."""
    return estimates.estimate_frequent_values(
        _get_unmaterialized_keys(spark, folder), share=0.005, tolerance=0.001
    )


def approx_candidate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct candidate pairs for each cap without generating the pairs."""
    return estimates.estimate_candidate_count(
        build_register_index(spark, folder), [100, 1_000, 10_000, 100_000]
    )


def _get_unmaterialized_keys(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    """Return the register's blocking keys without materializing them, since a sketch reads them only once."""
    job = load_register_job(spark, folder)
    records = repartition_if_small(create_unchecked_run(spark, job).records, "pk")
    return explode_values(
        build_standardized_values(records, job.rules, keep), job.rules, keep
    )
