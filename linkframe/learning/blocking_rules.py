"""Learn a blocking scheme by greedy set cover (Bilenko, Kamath and Mooney, "Adaptive Blocking", 2006)."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkframe.operators.blocking import (
    BUCKET_COLUMNS,
    PAIR_COLUMNS,
    BUCKET_PAIR_COUNT_SQL,
    bucket_sizes,
)
from linkframe.operators.compound import build_compound_keys
from linkframe.operators.index import RecordIndex
from linkframe.operators.matching import compute_shared_values, join_pair_records
from linkframe.runtime.frames import small_table, estimate_source_bytes
from linkframe.runtime.layout import estimate_task_count
from linkframe.runtime.scratch import materialize, materialize_measured
from linkframe.runtime.skew import select_hot_keys, salted_join

_SELECTED_RULE_SCHEMA = "step int, rule_name string, newly_covered bigint, total_covered bigint, comparisons bigint"

# Approximate in-memory bytes of one rule's blocking keys per stored byte of records.
_KEY_EXPANSION_FACTOR = 2

# Sample one in this many records to detect hot keys.
_HOT_KEY_SAMPLE_ONE_IN = 100


def choose_blocking_rules(
    index: RecordIndex, duplicates: DataFrame, max_rules: int
) -> DataFrame:
    """Greedily select the rules that cover the most known ``duplicates`` not covered by an earlier rule.

    A rule blocks on one attribute type (named like ``2``) or two (``0+4``), subject to the index's bucket size cap.
    Ties are broken by fewest ``comparisons``, then by name. Selection stops when no rule adds coverage.
    """
    attr_types = sorted(rule.attr_type for rule in index.rules)
    candidates = [*combinations(attr_types, 1), *combinations(attr_types, 2)]
    rule_names = ["+".join(map(str, candidate)) for candidate in candidates]
    key_column_groups = [
        [f"std_{attr_type}" for attr_type in candidate] for candidate in candidates
    ]
    cost_exprs = {
        f"cost_{n}": expr(f"sum(IF(attr_type = {n}, {BUCKET_PAIR_COUNT_SQL}, 0))")
        for n in range(len(candidates))
    }
    tasks = estimate_task_count(
        duplicates.sparkSession,
        _KEY_EXPANSION_FACTOR * len(candidates) * estimate_source_bytes(index.values),
    )
    sizes = _bucket_sizes_without_hot_keys(index, key_column_groups, tasks)
    eligible_buckets, costs = materialize_measured(
        sizes.filter(f"bucket_size BETWEEN 2 AND {index.cap}"), **cost_exprs
    )

    shared_values = materialize(
        compute_shared_values(
            join_pair_records(duplicates.select(*PAIR_COLUMNS), index.values),
            index.rules,
        )
    )
    uncovered = materialize(
        salted_join(
            build_compound_keys(shared_values, key_column_groups, PAIR_COLUMNS),
            eligible_buckets,
            BUCKET_COLUMNS,
            PAIR_COLUMNS,
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(expr("sort_array(collect_set(attr_type)) AS covered_by"))
        .groupBy("covered_by")
        .count()
    )
    selected_rules, total_covered = [], 0
    for step in range(1, max_rules + 1):
        gains = (
            uncovered.selectExpr("explode(covered_by) AS option", "count")
            .groupBy("option")
            .sum("count")
            .collect()
        )
        if not gains:
            break
        best, gain = min(
            gains,
            key=lambda row: (
                -row[1],
                costs[f"cost_{row.option}"],
                rule_names[row.option],
            ),
        )
        total_covered += gain
        selected_rules.append(
            (step, rule_names[best], gain, total_covered, costs[f"cost_{best}"])
        )
        uncovered = uncovered.filter(f"NOT array_contains(covered_by, {best})")
    return small_table(duplicates.sparkSession, selected_rules, _SELECTED_RULE_SCHEMA)


def _bucket_sizes_without_hot_keys(
    index: RecordIndex, key_column_groups: list[list[str]], tasks: int
) -> DataFrame:
    """Compute exact bucket sizes over all records, excluding hot keys.

    Most compound keys are unique, so map-side aggregation would only use up memory in the scan tasks. Without it, hot
    keys must be filtered out before the shuffle to avoid skew. A key is hot if it already exceeds the cap in a sample
    of the records, so other oversized buckets may remain.
    """
    sample = index.values.filter(f"pmod(xxhash64(pk), {_HOT_KEY_SAMPLE_ONE_IN}) = 0")
    hot_keys = select_hot_keys(
        bucket_sizes(build_compound_keys(sample, key_column_groups)),
        BUCKET_COLUMNS,
        "bucket_size",
        index.cap,
    )
    keys = build_compound_keys(index.values, key_column_groups, keep=()).join(
        hot_keys, BUCKET_COLUMNS, "left_anti"
    )
    return bucket_sizes(keys.repartition(tasks, *BUCKET_COLUMNS))
