"""Change data capture (CDC) for records. A change has the record's columns, a ``change_id`` and a ``deleted`` flag.

Conflicts are resolved by last-write-wins, ordered by edit time and then by ``change_id``. Applying changes is
therefore idempotent and independent of arrival order and batching.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct

from linkframe.operators.index import RecordIndex, build_standardized_values
from linkframe.runtime.frames import quoted, repartition_if_small
from linkframe.runtime.scratch import materialize


def latest_changes(
    changes: DataFrame, key: str, order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, plus ``aggregates`` over all its rows. Pre-aggregates map-side."""
    payload = struct(*(quoted(name) for name in changes.columns if name != key))
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    latest = changes.groupBy(key).agg(
        max_by(payload, struct(*order_by)).alias("_latest"), *agg_exprs
    )
    return latest.select(key, "_latest.*", *aggregates)


def apply_changes_to_index(
    index: RecordIndex, changes: DataFrame, edited_at: str = "updated_at"
) -> RecordIndex:
    """Apply upserts and deletes to an index, which must include ``edited_at``. Standardizes only changed records."""
    stored = index.values.selectExpr("pk", f"{edited_at} AS _stored_at")
    latest = latest_changes(changes, "pk", [edited_at, "change_id"]).join(
        stored, "pk", "left"
    )
    applicable = repartition_if_small(
        latest.filter(f"_stored_at IS NULL OR _stored_at <= {edited_at}"), "pk"
    )
    changed = materialize(
        build_standardized_values(applicable, index.rules, [edited_at, "deleted"])
    )
    upserts = changed.filter("NOT deleted").drop("deleted")
    unchanged = index.values.join(changed, "pk", "left_anti").select(*upserts.columns)
    return RecordIndex.write(unchanged.unionByName(upserts), index.rules, index.cap)
