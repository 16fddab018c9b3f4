"""Schemas and readers for the input tables of a client register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkframe.runtime.folders import Folder

_SUFFIX = ".parquet"
_PERSON_FIELDS = """firstnames array<string>, lastnames array<string>, identifications array<string>, address string,
    birth_date date, source_system string, notes string"""
_DESCRIPTION_FIELDS = (
    "firstname string, lastname string, identification string, address string"
)

SCHEMAS = {
    "person": f"clientid bigint, {_PERSON_FIELDS}, updated_at timestamp",
    "person_attributes": "clientid bigint, attr_name string, attr_value string, recorded_at timestamp",
    "person_changes": f"""change_id bigint, clientid bigint, change_type string, {_PERSON_FIELDS},
        changed_at timestamp, received_at timestamp""",
    "person_feed": "line_id bigint, file_name string, raw_line string",
    "account_holders": f"""branch_code string, account_no string, {_DESCRIPTION_FIELDS}, birth_date date, phone string,
        email string""",
    "contact_forms": f"{_DESCRIPTION_FIELDS}, email string, submitted_at timestamp",
    "search_requests": f"request_id bigint, clientid bigint, {_DESCRIPTION_FIELDS}, requested_at timestamp",
    "pair_reviews": "review_id bigint, left_id bigint, right_id bigint, is_match boolean, reviewed_at timestamp",
    "organizations": """org_id bigint, org_name string, trade_names array<string>, registry_no bigint, sector_code int,
        founded date, capital decimal(14, 2), site struct<street: string, postcode: string>,
        contacts map<string, string>, logo_digest binary""",
    "given_names": "variant_name string, canonical_name string",
    "address_terms": "long_form string, short_form string",
}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table declared in ``SCHEMAS`` from ``<folder>/<table_name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}{_SUFFIX}"
    )


def read_source(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Return a job's input records, by running a SQL query over catalog tables or passing a DataFrame through."""
    return spark.sql(source) if isinstance(source, str) else source


def register_tables(spark: SparkSession, folder: str, *table_names: str) -> None:
    """Register the given tables from ``SCHEMAS`` as temp views of the same name."""
    for table_name in table_names:
        read_table(spark, folder, table_name).createOrReplaceTempView(table_name)


def register_folder(spark: SparkSession, folder: str) -> None:
    """Register each ``<name>.parquet`` in a folder as the temp view ``<name>``, inferring its schema."""
    for entry in Folder(spark, folder).names():
        if entry.endswith(_SUFFIX):
            spark.read.parquet(f"{folder}/{entry}").createOrReplaceTempView(
                f"`{entry.removesuffix(_SUFFIX)}`"
            )
