"""Queries for value standardization and blocking key generation."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from linkframe.functions.text import phone_number
from linkframe.jobs import firms
from linkframe.operators.blocking import with_bucket_size
from linkframe.operators.rules import Rule
from linkframe.plans.blocking_job import run_blocking
from linkframe.queries import inputs
from linkframe.queries.inputs import bind_job, load_register_job, create_unchecked_run
from linkframe.runtime.frames import build_stack_sql


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the register by applying each of the job's rules to its column."""
    return create_unchecked_run(spark, load_register_job(spark, folder)).standardized


def std_given_name(spark: SparkSession, folder: str) -> DataFrame:
    """Canonicalize each client's given names using the dictionary of nicknames and spelling variants."""
    return _standardize_attribute(spark, folder, inputs.GIVEN_NAME).toDF(
        "clientid", "std_names"
    )


def std_phonetic(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each client's surnames with Double Metaphone."""
    return _standardize_attribute(spark, folder, inputs.SURNAME).toDF(
        "clientid", "codes"
    )


def std_identifier(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize each client's document numbers, removing separators and all-zero placeholders."""
    return _standardize_attribute(spark, folder, inputs.IDENTIFIER).toDF(
        "clientid", "std_ids"
    )


def std_address(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize each client's address to abbreviated upper-case words."""
    return _standardize_attribute(spark, folder, inputs.ADDRESS).toDF(
        "clientid", "std_address"
    )


def std_phonetic_encoders(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each client's surnames with Double Metaphone and Soundex, selected by each rule's argument."""
    rules = [
        Rule(0, "lastnames", "phonetic", "double_metaphone_both"),
        Rule(1, "lastnames", "phonetic", "soundex"),
    ]
    standardized = create_unchecked_run(
        spark, load_register_job(spark, folder, rules=rules)
    ).standardized
    unpivot_expr = build_stack_sql(
        ["encoder", "codes"], ((f"'{rule.argument}'", rule.output) for rule in rules)
    )
    return standardized.selectExpr("pk", unpivot_expr).selectExpr(
        "pk AS clientid", "encoder", "explode(codes) AS code"
    )


def std_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Apply two custom standardizers to firm names, one returning an array and the other a string."""
    job = bind_job(spark, folder, "organizations")
    name_rule = job.rules[0]
    rules = [replace(name_rule, attr_type=1, standardizer=firms.name_tokens), name_rule]
    return create_unchecked_run(spark, replace(job, rules=rules)).standardized.toDF(
        "org_id", "tokens", "name_key"
    )


def keys_scalar(spark: SparkSession, folder: str) -> DataFrame:
    """Return 64-bit keys and bucket sizes for each firm's string, numeric, date, struct and binary columns."""
    columns = [
        "org_name",
        "registry_no",
        "sector_code",
        "founded",
        "capital",
        "site",
        "logo_digest",
    ]
    return _build_raw_firm_keys(spark, folder, columns).select(
        "pk", "attr_type", "block_key", "bucket_size"
    )


def keys_multivalued(spark: SparkSession, folder: str) -> DataFrame:
    """Return a blocking key and its bucket size for each distinct trade name and each contact entry of a firm."""
    keys = _build_raw_firm_keys(spark, folder, ["trade_names", "contacts"])
    return keys.selectExpr(
        "pk", "attr_type", "std_value AS element", "block_key", "bucket_size"
    )


def keys_custom_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's phone numbers as unhashed blocking keys, using a standardizer that returns a bigint."""
    run = run_blocking(
        spark,
        bind_job(spark, folder, "accounts", rules=[Rule(0, "phone", phone_number)]),
    )
    return with_bucket_size(run.hashed_keys).select(
        "source_key.*", "block_key", "bucket_size"
    )


def _standardize_attribute(
    spark: SparkSession, folder: str, attr_type: int
) -> DataFrame:
    job = load_register_job(spark, folder)
    return create_unchecked_run(
        spark, replace(job, rules=[job.rules[attr_type]])
    ).standardized


def _build_raw_firm_keys(
    spark: SparkSession, folder: str, columns: list[str]
) -> DataFrame:
    rules = [Rule(attr_type, column) for attr_type, column in enumerate(columns)]
    job = bind_job(
        spark,
        folder,
        "organizations",
        source="SELECT * FROM organizations",
        rules=rules,
    )
    return with_bucket_size(create_unchecked_run(spark, job).hashed_keys)
