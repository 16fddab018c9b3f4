"""Record ids: every record gets a signed 64-bit ``pk``, taken from its key, hashed from it, or generated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    map_entries,
    monotonically_increasing_id,
    sort_array,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, MapType

from linkframe.errors import JobError, RecordIdError
from linkframe.functions.values import value_to_string
from linkframe.runtime.frames import column
from linkframe.runtime.scratch import materialize


def with_ids(source: DataFrame, key_columns: Sequence[str] = ()) -> DataFrame:
    """Prepend a ``pk`` column to the source.

    A single bigint key is used as is. Any other key is hashed, so the id depends only on the key values and their
    order, and is null if any of them is null. Without a key, surrogate ids are generated and the rows are materialized,
    which keeps the ids stable across repeated reads and executor failures.
    """
    needs_hash = is_hashed(source, key_columns)
    if "pk" in map(str.lower, source.columns):
        if list(key_columns) == ["pk"] and not needs_hash:
            return source
        raise JobError(
            "The column name 'pk' is needed for the record id; rename it in the source."
        )
    if not key_columns:
        return materialize(
            source.select(monotonically_increasing_id().alias("pk"), "*")
        )
    record_id = _hash_key(source, key_columns) if needs_hash else column(key_columns[0])
    return source.select(record_id.alias("pk"), "*")


def is_hashed(source: DataFrame, key_columns: Sequence[str]) -> bool:
    """Return whether the key needs hashing: it is non-empty and is not a single bigint column."""
    return bool(key_columns) and [
        source.schema[name].dataType for name in key_columns
    ] != [LongType()]


def split_null_keys(
    source: DataFrame, key_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a complete key and the rest, whose ``null_column`` names the first null key column."""
    null_column = _first_null_column(key_columns)
    return source.filter(null_column.isNull()), source.filter(
        null_column.isNotNull()
    ).withColumn("null_column", null_column)


def check_ids(
    records: DataFrame, key_columns: Sequence[str], allow_repeats: bool = False
) -> None:
    """Raise ``RecordIdError`` on null keys, hash collisions and, unless ``allow_repeats`` is set, duplicate keys."""
    if not key_columns:
        return
    # Detect collisions with a second hash, so that only numbers are shuffled rather than the full keys.
    second_hash = (
        xxhash64(lit("second"), _key_to_json(records, key_columns))
        if is_hashed(records, key_columns)
        else lit(0)
    )
    has_collision = F.min(second_hash) != F.max(second_hash)
    id_stats = records.groupBy("pk").agg(
        count("*").alias("row_count"), has_collision.alias("collides")
    )
    violation = (
        id_stats.filter(
            f"pk IS NULL OR collides OR row_count > 1 AND NOT {allow_repeats}"
        )
        .orderBy("pk")
        .first()
    )
    if violation is None:
        return
    invalid_records = records.filter(col("pk").eqNullSafe(violation.pk))
    if violation.pk is None:
        null_column = invalid_records.select(_first_null_column(key_columns)).first()[0]
        raise RecordIdError(
            f"{violation.row_count} rows have a null in the key, for example in column {null_column!r}."
        )
    min_key, max_key = invalid_records.agg(
        F.min(_key_to_json(records, key_columns)),
        F.max(_key_to_json(records, key_columns)),
    ).first()
    if violation.collides:
        raise RecordIdError(
            f"The keys {min_key} and {max_key} both get the id {violation.pk}."
        )
    raise RecordIdError(f"The key {min_key} is repeated on {violation.row_count} rows.")


def audit_key(source: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row per null or duplicate key, with ``problem``, ``row_count`` and ``distinct_rows``.

    ``problem`` is ``null_<column>``, ``conflicting`` if the key's rows differ, or ``repeated`` for exact duplicates.
    """
    groupable_columns = [
        (
            sort_array(map_entries(column(field.name)))
            if isinstance(field.dataType, MapType)
            else column(field.name)
        )
        for field in source.schema
    ]
    key_exprs = [column(name) for name in key_columns]
    key_counts = (
        source.groupBy(*groupable_columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*key_exprs)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
    )
    problem = coalesce(
        concat(lit("null_"), _first_null_column(key_columns)),
        expr(
            "CASE WHEN distinct_rows > 1 THEN 'conflicting' WHEN row_count > 1 THEN 'repeated' END"
        ),
    )
    return key_counts.select(
        *key_exprs, problem.alias("problem"), "row_count", "distinct_rows"
    ).dropna(subset="problem")


def _key_to_json(source: DataFrame, key_columns: Sequence[str]) -> Column:
    """Serialize the key as a JSON array, so the boundaries between its values are unambiguous."""
    return to_json(
        array(
            *(
                value_to_string(column(name), source.schema[name].dataType)
                for name in key_columns
            )
        )
    )


def _hash_key(source: DataFrame, key_columns: Sequence[str]) -> Column:
    return when(
        _first_null_column(key_columns).isNull(),
        xxhash64(_key_to_json(source, key_columns)),
    )


def _first_null_column(key_columns: Sequence[str]) -> Column:
    return coalesce(
        *(when(column(name).isNull(), name) for name in key_columns),
        lit(None).cast("string"),
    )
