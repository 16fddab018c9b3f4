"""The ``records`` table: raw records keyed by ``pk``.

A deleted record leaves a tombstone with its deletion time, so that an older change cannot restore it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, monotonically_increasing_id, struct

from linkframe.operators.changes import latest_changes
from linkframe.runtime.scratch import materialize
from linkframe.runtime.skew import salted_join
from linkframe.stores.store import Store


def write_records(store: Store, records: DataFrame) -> None:
    """Overwrite the stored records. A pooled record may have any number of rows."""
    with_metadata = records.selectExpr(
        "*", "CAST(NULL AS BIGINT) AS _change_id", "false AS _deleted"
    )
    store.write("records", with_metadata, ["pk"], split_buckets=True)


def write_quarantine(
    store: Store, rejected: DataFrame, table_name: str = "quarantine"
) -> None:
    """Overwrite a quarantine table with rejected source rows, keyed by a generated ID."""
    with_ids = materialize(
        rejected.withColumn("quarantine_id", monotonically_increasing_id())
    )
    store.write(table_name, with_ids, ["quarantine_id"])


def read_records(store: Store) -> DataFrame:
    """Read all records that are not deleted."""
    return filter_active_records(store.read("records"))


def filter_active_records(stored: DataFrame) -> DataFrame:
    """Drop tombstones and change-tracking columns from rows of the ``records`` table."""
    return stored.filter("NOT _deleted").drop("_change_id", "_deleted")


def fetch_records(
    store: Store, requests: DataFrame, salt_columns: Sequence[str]
) -> DataFrame:
    """Left-join requests to records on ``pk`` and add a ``found`` flag. ``salt_columns`` distinguish the requests."""
    records = filter_active_records(store.fetch("records", requests)).selectExpr(
        "true AS found", "*"
    )
    return salted_join(requests, records, ["pk"], salt_columns, "left").fillna(
        {"found": False}
    )


def merge_records(
    store: Store, changes: DataFrame, timestamp_column: str = "updated_at"
) -> DataFrame:
    """Upsert changes following the rules in ``operators.changes``, and return the upserted rows."""
    version_columns = [timestamp_column, "_change_id"]
    renamed = changes.withColumnsRenamed(
        {"change_id": "_change_id", "deleted": "_deleted"}
    )
    latest = store.with_stored(
        "records", latest_changes(renamed, "pk", version_columns), *version_columns
    )
    return store.upsert(
        "records",
        latest.filter(isnull("_stored") | (struct(*version_columns) > col("_stored"))),
    )
