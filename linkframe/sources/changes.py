"""The register's change log, in which each change contains the full updated record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def to_record_changes(change_log: DataFrame) -> DataFrame:
    """Convert a batch or streaming change log to the register's schema, plus ``change_id`` and a ``deleted`` flag."""
    flagged_df = change_log.withColumn("deleted", col("change_type") == "delete")
    return flagged_df.withColumnRenamed("changed_at", "updated_at").drop(
        "change_type", "received_at"
    )
