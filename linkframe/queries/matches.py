"""Queries that match records within the register and link other sources to it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from linkframe.functions.comparisons import WithinEdits
from linkframe.operators import matching, probing
from linkframe.operators.rarity import rarity_weights
from linkframe.plans.blocking_job import run_blocking
from linkframe.queries import inputs
from linkframe.queries.inputs import (
    ACCOUNT_KEY,
    bind_job,
    build_register_index,
    load_register_job,
    create_unchecked_run,
)

# Maximum edit distance allowed per attribute type in fuzzy matching.
_FUZZY_COMPARATORS = {
    inputs.GIVEN_NAME: WithinEdits(1),
    inputs.IDENTIFIER: WithinEdits(1),
    inputs.ADDRESS: WithinEdits(2),
}


def cross_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return matching client pairs with their score and the attribute types they agree on."""
    job = load_register_job(spark, folder)
    return matching.cross_match(
        create_unchecked_run(spark, job).index(), job.threshold
    ).drop("exact_score")


def cross_match_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    """Match clients with edit distance tolerance, returning both the fuzzy and exact scores."""
    job = load_register_job(spark, folder)
    rules = [
        replace(rule, comparison=_FUZZY_COMPARATORS.get(rule.attr_type))
        for rule in job.rules
    ]
    index = create_unchecked_run(spark, replace(job, rules=rules)).index()
    return matching.cross_match(index, job.threshold).drop("agreed_types")


def cross_match_by_rarity(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each candidate pair by the rarity of its shared values."""
    return rarity_weights(build_register_index(spark, folder))


def linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client's direct matches among clients with lower IDs, with their scores."""
    return matching.linkage(cross_match(spark, folder))


def two_source_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account with its best-matching client and its match count."""
    best_matches = probing.select_best_match(*_match_accounts(spark, folder))
    return best_matches.selectExpr(
        *ACCOUNT_KEY, "other_pk AS clientid", "score", "match_count"
    )


def one_to_one_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Match accounts to clients one-to-one, taking the highest-scoring matches first."""
    accepted_matches = probing.match_one_to_one(
        *_match_accounts(spark, folder), ties=ACCOUNT_KEY
    )
    return accepted_matches.selectExpr(*ACCOUNT_KEY, "other_pk AS clientid", "score")


def search_top_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five matching clients for each search request."""
    request_index = create_unchecked_run(
        spark, bind_job(spark, folder, "search_requests")
    ).index()
    top_matches = probing.select_top_matches(
        matching.match_against(request_index, build_register_index(spark, folder)), 5
    )
    return top_matches.selectExpr(
        "pk AS request_id", "place", "other_pk AS clientid", "score"
    )


def _match_accounts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    job = load_register_job(spark, folder)
    accounts_run = run_blocking(spark, bind_job(spark, folder, "accounts"))
    matches = matching.match_against(
        accounts_run.index(), create_unchecked_run(spark, job).index(), job.threshold
    )
    return accounts_run.records.select("pk", *ACCOUNT_KEY).distinct(), matches
