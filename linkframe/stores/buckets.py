"""The ``values`` table (standardized values by ``pk``) and the ``buckets`` table (blocking index by type and value)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr, sort_array, when

from linkframe.operators.blocking import BUCKET_COLUMNS
from linkframe.operators.index import RecordIndex, build_standardized_values
from linkframe.operators.keys import explode_values
from linkframe.operators.rules import Rule
from linkframe.runtime.frames import repartition_if_small
from linkframe.runtime.scratch import materialize, materialize_measured
from linkframe.runtime.skew import broadcast_if_few, salted_join, with_group_size
from linkframe.stores.store import Store


def probe_buckets(store: Store, keys: DataFrame) -> DataFrame:
    """Look up each key's ``bucket_size`` and ``members``: 0 and empty if not found, null members if oversized."""
    joined_df = salted_join(
        keys,
        store.fetch("buckets", keys).drop("oversized"),
        BUCKET_COLUMNS,
        ["pk"],
        "left",
    )
    return joined_df.withColumn(
        "members", expr("IF(bucket_size IS NULL, array(), members)")
    ).fillna({"bucket_size": 0})


def write_values(store: Store, values: DataFrame) -> None:
    """Overwrite the ``values`` table."""
    store.write("values", values, ["pk"])
    _update_max_width(store, store.read("values"))


def read_index(store: Store, rules: Sequence[Rule], cap: int) -> RecordIndex:
    """Read the ``values`` table as a ``RecordIndex``."""
    return RecordIndex(store.read("values"), rules, cap, store.notes["max_width"])


def fetch_members(store: Store, index: RecordIndex, keys: DataFrame) -> DataFrame:
    """Fetch the members of the non-oversized buckets matching ``keys``, as rows of the index's ``keys_with_values``."""
    return fetch_members_with_values(
        store, index, store.fetch("buckets", keys), [*BUCKET_COLUMNS, "bucket_size"]
    )


def fetch_members_with_values(
    store: Store, index: RecordIndex, buckets: DataFrame, bucket_cols: Sequence[str]
) -> DataFrame:
    """Return one row per bucket member, with its ``carried_values`` and the bucket's ``bucket_cols``."""
    members = buckets.selectExpr(*bucket_cols, "explode(members) AS pk")
    members_with_values = store.with_stored(
        "values", members, "width", *index.value_columns
    )
    return replace(
        index, values=members_with_values.select(*members.columns, "_stored.*")
    ).carried_values(*bucket_cols)


def merge_values(
    store: Store, changed_records: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Standardize and upsert the rows changed by ``merge_records``. Return keys added (``step`` 1) and removed (-1)."""
    old_values = store.fetch("values", changed_records, unique=True)
    new_values = store.upsert(
        "values",
        build_standardized_values(
            repartition_if_small(changed_records, "pk"), rules, ["_deleted"]
        ),
        removed="_deleted",
    )
    _update_max_width(store, new_values)
    versions = old_values.selectExpr("*", "-1 AS step").unionByName(
        new_values.selectExpr("*", "1 AS step")
    )
    keys = explode_values(versions, rules, ["pk", "step"])
    return materialize(
        keys.groupBy(*BUCKET_COLUMNS, "pk")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )


def merge_buckets(
    store: Store, key_changes: DataFrame, rules: Sequence[Rule], cap: int
) -> DataFrame:
    """Apply the key changes from ``merge_values``. Return each changed bucket's old members, or its new ones if null.

    An id is flagged ``crossed`` if its pairs changed because such a bucket crossed the size cap.

    Only a bucket that shrinks back within the cap needs more than its stored row: its members are rebuilt from ``values``.
    """
    # A bucket that stays within the cap has at most 2 * cap changes, so skip collecting ids for buckets with more.
    collect_ids_sql = (
        f"collect_list(pk) FILTER (WHERE moves <= {2 * cap} AND step = {{}})".format
    )
    bucket_deltas = (
        with_group_size(key_changes, BUCKET_COLUMNS, "moves", ["pk"])
        .groupBy(*BUCKET_COLUMNS)
        .agg(
            F.sum("step").alias("growth"),
            expr(f"{collect_ids_sql(1)} AS joined"),
            expr(f"{collect_ids_sql(-1)} AS gone"),
        )
    )
    needs_rebuild = f"old_size > {cap} AND bucket_size BETWEEN 1 AND {cap}"
    changed_buckets, metrics = materialize_measured(
        store.with_stored(
            "buckets", bucket_deltas, "bucket_size", "members"
        ).selectExpr(
            *BUCKET_COLUMNS,
            "coalesce(_stored.bucket_size, 0) AS old_size",
            "_stored.members AS old_members",
            "coalesce(_stored.bucket_size, 0) + growth AS bucket_size",
            "array_union(array_except(coalesce(_stored.members, array()), gone), joined) AS members",
        ),
        shrunken=expr(f"count_if({needs_rebuild})"),
        longest=expr(f"max(IF({needs_rebuild}, octet_length(std_value), 0))"),
        **{
            rule.output: expr(
                f"count_if({needs_rebuild} AND attr_type = {rule.attr_type})"
            )
            for rule in rules
        },
    )
    if metrics["shrunken"]:
        rebuild_keys = broadcast_if_few(
            changed_buckets.filter(needs_rebuild).select(*BUCKET_COLUMNS),
            metrics["shrunken"],
            metrics["longest"],
        )
        affected_rules = [rule for rule in rules if metrics[rule.output]]
        matching_values = explode_values(store.read("values"), affected_rules).join(
            rebuild_keys, BUCKET_COLUMNS, "left_semi"
        )
        rebuilt_members = materialize(
            matching_values.groupBy(*BUCKET_COLUMNS).agg(
                collect_list("pk").alias("found")
            )
        )
        changed_buckets = changed_buckets.join(
            rebuilt_members, BUCKET_COLUMNS, "left"
        ).withColumn("members", coalesce("found", "members"))
    is_oversized = col("bucket_size") > cap
    changed_buckets = changed_buckets.withColumns(
        {
            "oversized": is_oversized,
            "members": when(~is_oversized, sort_array("members")),
        }
    )
    store.upsert("buckets", changed_buckets, removed="bucket_size = 0")
    crossed_cap_sql = f"oversized != (old_size > {cap}) AS crossed"
    return changed_buckets.selectExpr(
        "explode(coalesce(old_members, members)) AS pk", crossed_cap_sql
    )


def _update_max_width(store: Store, written_values: DataFrame) -> None:
    """Track an upper bound on record width, so that matching can check for wide records without a table scan."""
    store.notes["max_width"] = max(
        store.notes.get("max_width", 0),
        written_values.agg(F.max("width")).first()[0] or 0,
    )
