"""Indexes of standardized record values, computed once and reused for blocking and matching."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from linkframe.operators.keys import explode_values, build_value_sets
from linkframe.operators.rules import Rule
from linkframe.operators.standardize import standardize
from linkframe.runtime.frames import (
    quoted,
    small_table,
    repartition_if_small,
    union_all,
)
from linkframe.runtime.scratch import materialize, materialize_measured
from linkframe.runtime.skew import with_group_size

# A record with more values than this is wide: copying them all to each of its blocking keys would be too expensive.
MAX_CARRIED_VALUES = 1_000


def is_wide(width: str) -> Column:
    """Return a predicate for records whose value count in the ``width`` column exceeds ``MAX_CARRIED_VALUES``."""
    return col(width) > MAX_CARRIED_VALUES


def build_standardized_values(
    records: DataFrame, rules: Sequence[Rule], keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``pk``, the ``keep`` columns, a standardized value set per rule, and the total value count as ``width``."""
    values = build_value_sets(standardize(records, rules), rules, ["pk", *keep])
    return values.withColumn(
        "width",
        expr(" + ".join(f"size({rule.output})" for rule in rules)).cast("bigint"),
    )


@dataclass(frozen=True)
class RecordIndex:
    """A materialized table of standardized values, with the rules that produced it and its bucket size cap.

    ``values`` has the output schema of ``build_standardized_values`` and exactly one row per record, even a wide one.
    """

    values: DataFrame
    rules: Sequence[Rule]
    cap: int
    max_width: int

    @classmethod
    def build(
        cls,
        records: DataFrame,
        rules: Sequence[Rule],
        cap: int,
        keep: Sequence[str] = (),
    ) -> RecordIndex:
        """Standardize and index records that have a ``pk``. The ``keep`` columns are stored alongside the values."""
        required_columns = dict.fromkeys(
            ["pk", *keep, *(rule.column for rule in rules)]
        )
        return cls.write(
            build_standardized_values(
                repartition_if_small(records.select(*map(quoted, required_columns))),
                rules,
                keep,
            ),
            rules,
            cap,
        )

    @classmethod
    def write(cls, values: DataFrame, rules: Sequence[Rule], cap: int) -> RecordIndex:
        """Materialize an index from values that are already standardized."""
        table, metrics = materialize_measured(values, max_width=F.max("width"))
        return cls(table, rules, cap, metrics["max_width"] or 0)

    def pooled(self) -> RecordIndex:
        """Merge rows with the same ``pk`` into one record. Values are deduplicated before they are aggregated."""
        keys = union_all(
            [self.keys(), self.values.filter("width = 0").select("pk")],
            fill_missing=True,
        ).distinct()
        values = keys.groupBy("pk").agg(
            *_value_set_columns(self.rules), count("std_value").alias("width")
        )
        return self.write(values, self.rules, self.cap)

    @property
    def value_columns(self) -> list[str]:
        """The names of the columns that hold the value sets."""
        return [rule.output for rule in self.rules]

    @property
    def has_wide_records(self) -> bool:
        """Whether any record has more than ``MAX_CARRIED_VALUES`` values."""
        return self.max_width > MAX_CARRIED_VALUES

    def attr_types(self) -> DataFrame:
        """Return one row per attribute type, for reports that list a type even if it has no values."""
        return small_table(
            self.values.sparkSession,
            [(rule.attr_type,) for rule in self.rules],
            "attr_type int",
        )

    def keys(self, *keep: str) -> DataFrame:
        """Return one row per ``pk``, ``attr_type`` and ``std_value``, with the record's ``keep`` columns."""
        return explode_values(self.values, self.rules, ["pk", *keep])

    def keys_with_values(self, *keep: str) -> DataFrame:
        """Return each key with its record's ``keep`` columns, ``width`` and value sets (null for wide records)."""
        if not self.has_wide_records:
            return self.keys(*keep, "width", *self.value_columns)
        keys = explode_values(
            self._with_carried(), self.rules, ["pk", *keep, "width", "_carried"]
        )
        return keys.select("pk", *keep, "width", "_carried.*", "attr_type", "std_value")

    def carried_values(self, *keep: str) -> DataFrame:
        """Return ``pk``, the ``keep`` columns, ``width`` and the value sets (null for wide records)."""
        if not self.has_wide_records:
            return self.values.select("pk", *keep, "width", *self.value_columns)
        return self._with_carried().select("pk", *keep, "width", "_carried.*")

    def _with_carried(self) -> DataFrame:
        value_struct = when(~is_wide("width"), struct(*self.value_columns))
        return self.values.withColumn("_carried", value_struct)


class KeyIndex:
    """An index of keys for scoring pairs of groups whose values may not fit in a single row.

    Can replace a ``RecordIndex`` in ``matching.score_pairs``, but never aggregates a wide group's values into arrays.
    """

    def __init__(self, keys: DataFrame, rules: Sequence[Rule]):
        self.rules = rules
        self._keys = materialize(keys.select("pk", "attr_type", "std_value").distinct())
        keys_with_width = with_group_size(self._keys, ["pk"], "width", ["std_value"])
        masked_keys = keys_with_width.withColumn(
            "std_value", when(~is_wide("width"), col("std_value"))
        )
        value_sets = {
            rule.output: when(~is_wide("width"), col(rule.output)) for rule in rules
        }
        values = (
            masked_keys.groupBy("pk", "width")
            .agg(*_value_set_columns(rules))
            .withColumns(value_sets)
        )
        self._carried, metrics = materialize_measured(
            values, wide=count_if(is_wide("width"))
        )
        self.has_wide_records = metrics["wide"] > 0

    def keys(self) -> DataFrame:
        """Return one row per ``pk``, ``attr_type`` and ``std_value``."""
        return self._keys

    def carried_values(self) -> DataFrame:
        """Return one row per ``pk`` with its ``width`` and value sets (null for wide groups)."""
        return self._carried


def _value_set_columns(rules: Sequence[Rule]) -> list[Column]:
    sql_template = "sort_array(collect_list(std_value) FILTER (WHERE attr_type = {0.attr_type})) AS {0.output}"
    return [expr(sql_template.format(rule)) for rule in rules]
