"""Queries for blocking and candidate pair generation."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_min, col

from linkframe.jobs import firms
from linkframe.operators import blocking, oversized, similarity
from linkframe.operators.compound import generate_compound_pairs
from linkframe.operators.pruning import prune_candidates
from linkframe.operators.rules import Rule
from linkframe.plans.blocking_job import BlockingRun
from linkframe.queries.inputs import (
    GIVEN_NAME,
    IDENTIFIER,
    SURNAME,
    bind_job,
    build_register_index,
    load_register_job,
    create_unchecked_run,
)


def bucket_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the register's blocking index: the clients sharing each value, or only their count if over the cap."""
    return create_unchecked_run(
        spark, bind_job(spark, folder, "person_blocking")
    ).buckets


def related_records(spark: SparkSession, folder: str) -> DataFrame:
    """For each client and each of its buckets, return the other members with smaller ids."""
    return create_unchecked_run(spark, load_register_job(spark, folder)).related.select(
        "pk", "attr_type", "bucket_size", "related"
    )


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct pairs of clients that share a bucket within the size cap."""
    index = build_register_index(spark, folder)
    return blocking.generate_candidate_pairs(index.keys(), index.cap)


def candidate_pruning(spark: SparkSession, folder: str) -> DataFrame:
    """Return the candidate pairs that rank in the top three for either client."""
    index = build_register_index(spark, folder)
    return prune_candidates(index.keys(), index.cap, choices=3)


def compound_key_blocking(spark: SparkSession, folder: str) -> DataFrame:
    """Pair clients that share a phonetic surname code and either a given name or a birth date."""
    job = load_register_job(spark, folder)
    given_name_rule = job.rules[GIVEN_NAME]
    surname_rule = job.rules[SURNAME]
    birth_date_rule = Rule(len(job.rules), "birth_date")
    index = create_unchecked_run(
        spark, replace(job, rules=[given_name_rule, surname_rule, birth_date_rule])
    ).index()
    compound_keys = {
        "by_name": [given_name_rule.output, surname_rule.output],
        "by_birth": [surname_rule.output, birth_date_rule.output],
    }
    return generate_compound_pairs(index.values, compound_keys, index.cap)


def oversized_bucket_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split oversized buckets into sub-blocks of clients that share several frequent values and fit a cap of 20."""
    return oversized.split_oversized_buckets(
        replace(build_register_index(spark, folder), cap=20)
    )


def oversized_bucket_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Score each client in an oversized bucket against the previous three, sorted by birth date and surname."""
    sort_cols = [col("birth_date"), array_min(f"std_{SURNAME}")]
    return oversized.score_sorted_neighbours(
        build_register_index(spark, folder, "birth_date"), sort_cols, reach=3
    )


def token_blocking(spark: SparkSession, folder: str) -> DataFrame:
    """Pair firms that share a rare name token, to catch reordered and partial names."""
    return similarity.token_pairs(
        _build_firm_name_run(spark, folder, firms.name_tokens).index()
    )


def ngram_blocking(spark: SparkSession, folder: str) -> DataFrame:
    """Pair firms whose names share at least three rare character 5-grams, to tolerate typos."""
    run = _build_firm_name_run(spark, folder, firms.name_grams)
    pairs = blocking.generate_candidate_pairs(run.keys, run.job.cap)
    return pairs.selectExpr("pk", "other_pk", "shared_buckets AS shared_grams").filter(
        "shared_grams >= 3"
    )


def approx_similar_names(spark: SparkSession, folder: str) -> DataFrame:
    """Pair distinct firm names with trigram similarity of at least 0.7. The approximate search may miss a few."""
    names = (
        _build_firm_name_run(spark, folder, firms.name_key)
        .keys.selectExpr("std_value AS value")
        .distinct()
    )
    return similarity.find_similar_texts(names, threshold=0.7).toDF(
        "name_a", "name_b", "similarity"
    )


def identifier_typo_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pairs of document numbers that differ by a single edit, with the client count for each number."""
    job = load_register_job(spark, folder)
    keys = create_unchecked_run(spark, replace(job, rules=[job.rules[IDENTIFIER]])).keys
    identifier_counts = blocking.bucket_sizes(keys).selectExpr(
        "std_value AS value", "bucket_size AS records"
    )
    return similarity.find_typo_pairs(identifier_counts).selectExpr(
        "value AS value_a",
        "other_value AS value_b",
        "edit_kind",
        "records AS records_a",
        "other_records AS records_b",
    )


def _build_firm_name_run(
    spark: SparkSession, folder: str, standardizer: Callable[..., Column]
) -> BlockingRun:
    """Build a blocking run with only the firm name rule, overriding its standardizer but keeping its stop words."""
    job = bind_job(spark, folder, "organizations")
    return create_unchecked_run(
        spark, replace(job, rules=[replace(job.rules[0], standardizer=standardizer)])
    )
