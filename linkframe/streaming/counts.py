"""Streaming counts of standardized values: bucket sizes and weekly hot values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    isnull,
    struct,
    unix_micros,
    weekday,
)

from linkframe.operators.blocking import BUCKET_COLUMNS
from linkframe.operators.changes import latest_changes
from linkframe.operators.index import build_standardized_values
from linkframe.operators.keys import explode_values
from linkframe.operators.rules import Rule
from linkframe.runtime.frames import build_stack_sql
from linkframe.runtime.scratch import materialize
from linkframe.runtime.skew import salted_join
from linkframe.stores.store import Store

_ORDER_COLUMNS = ["updated_at", "change_id"]
_MICROS_PER_DAY = 86_400_000_000

# Sentinel ``attr_type`` for a week's total record count. No rule can use it.
_WEEK_TOTAL_SENTINEL = -1


def update_bucket_sizes(
    store: Store, changes: DataFrame, rules: Sequence[Rule]
) -> None:
    """Update bucket sizes from a batch of changes with ``pk``, ``change_id``, ``updated_at`` and a ``deleted`` flag.

    The ``current_values`` table tracks each record's contribution, so that a later change can retract it.
    """
    latest = store.with_stored(
        "current_values", latest_changes(changes, "pk", _ORDER_COLUMNS), *_ORDER_COLUMNS
    )
    newer_changes = latest.filter(
        isnull("_stored") | (struct(*_ORDER_COLUMNS) > col("_stored"))
    )
    values = build_standardized_values(
        newer_changes, rules, [*_ORDER_COLUMNS, "deleted"]
    )
    old_values = (
        store.read_near("current_values", changes)
        if "current_values" in store
        else values.limit(0)
    )
    upserted = store.put("current_values", values, ["pk"])
    replaced = old_values.join(upserted, "pk", "left_semi")
    signed_values = upserted.selectExpr("*", "1L AS bucket_size").unionByName(
        replaced.selectExpr("*", "-1L AS bucket_size")
    )
    deltas = explode_values(signed_values.filter("NOT deleted"), rules, ["bucket_size"])
    _apply_count_deltas(store, "bucket_sizes", deltas, BUCKET_COLUMNS, "bucket_size")
    store.commit()


def read_live_bucket_sizes(store: Store, cap: int) -> DataFrame:
    """Return each bucket's current size and whether it exceeds the cap."""
    sizes = store.read("bucket_sizes")
    return sizes.selectExpr(
        "attr_type", "std_value", "bucket_size", f"bucket_size > {cap} AS oversized"
    )


def update_weekly_counts(
    store: Store, changes: DataFrame, rules: Sequence[Rule]
) -> None:
    """Count the distinct records updated in each week of ``updated_at``, in total and per value. Deletes are ignored.

    The ``sightings`` table tracks which records have been counted for each week and value. It is sorted by week, so a
    batch reads only the weeks it affects.
    """
    updates = changes.filter("NOT deleted").withColumn(
        "week_start", week_start(col("updated_at"))
    )
    values = build_standardized_values(updates, rules, ["week_start"])
    stack_rows = [
        (_WEEK_TOTAL_SENTINEL, "array('')"),
        *((rule.attr_type, rule.output) for rule in rules),
    ]
    occurrences = materialize(
        values.selectExpr(
            "pk", "week_start", build_stack_sql(["attr_type", "_values"], stack_rows)
        )
        .selectExpr("week_start", "pk", "attr_type", "explode(_values) AS std_value")
        .distinct()
    )
    new_occurrences = store.put(
        "sightings", store.unknown("sightings", occurrences), occurrences.columns
    )
    group_columns = [*BUCKET_COLUMNS, "week_start"]
    _apply_count_deltas(
        store,
        "weekly_counts",
        new_occurrences.selectExpr(*group_columns, "1L AS records"),
        group_columns,
        "records",
    )
    store.commit()


def find_weekly_hot_values(
    store: Store, min_records: int, min_percent: int
) -> DataFrame:
    """Return values whose weekly ``records`` count reaches both ``min_records`` and ``min_percent`` of ``week_records``."""
    counts = store.read("weekly_counts")
    weekly_totals = counts.filter(f"attr_type = {_WEEK_TOTAL_SENTINEL}").selectExpr(
        "week_start", "records AS week_records"
    )
    frequent = counts.filter(
        f"attr_type != {_WEEK_TOTAL_SENTINEL} AND records >= {min_records}"
    )
    return salted_join(frequent, weekly_totals, ["week_start"], BUCKET_COLUMNS).filter(
        f"100 * records >= {min_percent} * week_records"
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's calendar week in UTC, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    day = date_from_unix_date(
        floor(micros.cast("decimal(19, 0)") / _MICROS_PER_DAY).cast("int")
    )
    return date_sub(day, weekday(day))


def _apply_count_deltas(
    store: Store, table_name: str, deltas: DataFrame, key: list[str], count: str
) -> None:
    """Add signed deltas to the stored count for each key, deleting rows whose count drops to zero."""
    net_deltas = (
        deltas.groupBy(*key).agg(F.sum(count).alias(count)).filter(f"{count} != 0")
    )
    totals = store.with_stored(table_name, net_deltas, count).withColumn(
        count, expr(f"{count} + coalesce(_stored.{count}, 0)")
    )
    store.put(table_name, totals.drop("_stored"), key, removed=f"{count} = 0")
