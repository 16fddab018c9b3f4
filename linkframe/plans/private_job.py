"""Privacy-preserving record linkage (PPRL): match two parties' records without exchanging plaintext values.

1. Each party runs ``write_exchange`` on its own source, with a shared secret known only to the two of them.
2. A third party runs ``write_links`` on the two exchange tables. It needs neither the sources nor the secret, and must
   not be given the secret, which would enable a dictionary attack.
3. Each party reads the links and maps them back to its own records using ``with_source_keys``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkframe.errors import JobError
from linkframe.operators.encodings import (
    EXCHANGE_COLUMNS,
    derive_key,
    encode_records,
    estimate_encoding_tasks,
    link_encoded,
    compute_opaque_ids,
)
from linkframe.plans.blocking_job import BlockingRun
from linkframe.runtime.layout import read_bucketed, write_bucketed
from linkframe.runtime.scratch import scratch_scope
from linkframe.runtime.skew import salted_join

ROLES = ("probe", "register")


def write_exchange(
    run: BlockingRun,
    role: str,
    secret: str,
    exchange_path: str,
    id_mapping_path: str,
    id_secret: str | None = None,
) -> None:
    """Encode a source, then write the shareable exchange table and a private mapping of opaque ids to source keys.

    Both output directories must be new. The two parties must use the same standardization and attribute type numbers.
    Setting a private ``id_secret`` makes a party's ids opaque to the other party as well.
    """
    if role not in ROLES:
        raise JobError(f"The role must be one of {', '.join(ROLES)}, not {role!r}.")
    if not run.job.key:
        raise JobError(
            "The source needs a key, or its links could not be traced back to its records."
        )
    value_key = derive_key(secret, "values")
    id_key = derive_key(id_secret or secret, f"ids of the {role}")
    with scratch_scope(run.records.sparkSession):
        index = run.index()
        id_mapping = run.with_source_key(compute_opaque_ids(index, id_key))
        id_mapping.select("opaque_id", "source_key.*").write.parquet(
            id_mapping_path, compression="zstd"
        )
        # Bucket by opaque id, because preserving the source row order would leak the source keys.
        num_buckets = estimate_encoding_tasks(index)
        encoded_df = encode_records(index, value_key, id_key, num_buckets)
        write_bucketed(
            encoded_df.select(*EXCHANGE_COLUMNS),
            ["opaque_id"],
            num_buckets,
            exchange_path,
        )


def write_links(
    spark: SparkSession,
    probes: str,
    register: str,
    links_to: str,
    cap: int,
    min_similarity: float,
) -> None:
    """Read two exchange tables, match them with ``link_encoded`` and write the links to a new directory."""
    with scratch_scope(spark):
        links = link_encoded(
            read_bucketed(spark, probes),
            read_bucketed(spark, register),
            cap,
            min_similarity,
        )
        links.write.parquet(links_to)


def with_source_keys(links: DataFrame, role: str, ids: str) -> DataFrame:
    """Join one party's key columns to the links, using the id mapping that ``write_exchange`` saved at ``ids``."""
    id_mapping = links.sparkSession.read.parquet(ids).withColumnRenamed(
        "opaque_id", f"{role}_id"
    )
    return salted_join(
        links, id_mapping, [f"{role}_id"], [f"{role_name}_id" for role_name in ROLES]
    )
