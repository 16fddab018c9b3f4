"""Features for learned matchers: a discrete comparison level for each attribute type of a record pair."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from enum import IntEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when

from linkframe.operators.blocking import PAIR_COLUMNS
from linkframe.operators.index import RecordIndex
from linkframe.operators.matching import join_pair_records, any_values_match
from linkframe.operators.rarity import (
    generate_candidates_with_frequencies,
    compute_value_frequencies,
    with_rarest_shared,
)

_RARE_MAX_RECORDS = 10

# A value is ubiquitous (e.g. a default) if its count exceeds both this fraction of records and this multiple of the cap.
_UBIQUITOUS_FRACTION = 0.005
_UBIQUITOUS_CAP_MULTIPLIER = 5


@dataclass(frozen=True)
class FrequencyThresholds:
    """Maximum record counts for rare, within-cap and common values. A model is valid only for its own thresholds."""

    rare: int
    cap: int
    common: int

    @classmethod
    def suiting(cls, index: RecordIndex) -> FrequencyThresholds:
        """Derive training thresholds from an index so that its record count does not make any level unreachable."""
        common_threshold = max(
            _UBIQUITOUS_CAP_MULTIPLIER * index.cap,
            int(index.values.count() * _UBIQUITOUS_FRACTION),
        )
        return cls(min(_RARE_MAX_RECORDS, index.cap), index.cap, common_threshold)


class ComparisonLevel(IntEnum):
    """Agreement level on one attribute type. ``CLOSE`` means the values match only under the rule's comparison."""

    MISSING = 0
    DIFFERENT = 1
    CLOSE = 2
    SAME_RARE = 3
    SAME_WITHIN_CAP = 4
    SAME_COMMON = 5
    SAME_EVERYWHERE = 6


class PairComparator:
    """Compares records in an index. The levels depend on attribute values and their frequencies, never on ids."""

    def __init__(
        self, index: RecordIndex, thresholds: FrequencyThresholds | None = None
    ):
        self._index = index
        self._frequencies = compute_value_frequencies(index)
        self.limits = thresholds or FrequencyThresholds.suiting(index)
        self.columns = [f"level_{rule.attr_type}" for rule in index.rules]

    def of_pairs(self, pairs: DataFrame) -> DataFrame:
        """Add comparison levels to ``pairs``, dropping pairs that reference a record missing from the index."""
        return self._with_levels(join_pair_records(pairs, self._frequencies)).select(
            *pairs.columns, *self.columns
        )

    def of_candidates(self, blocking_types: Collection[int]) -> DataFrame:
        """Return candidate pairs and their levels, blocking on any of ``blocking_types`` within the bucket size cap."""
        blocking_rules = [
            rule for rule in self._index.rules if rule.attr_type in blocking_types
        ]
        pairs = generate_candidates_with_frequencies(
            self._frequencies, replace(self._index, rules=blocking_rules)
        )
        return self._with_levels(pairs).select(*PAIR_COLUMNS, *self.columns)

    def _with_levels(self, pairs: DataFrame) -> DataFrame:
        levels = {}
        for name, rule in zip(self.columns, self._index.rules):
            value_col = rule.output
            frequency_col = f"rarest_{rule.attr_type}"
            exact_match_sql = f"""CASE WHEN size({value_col}) = 0 OR size(other_{value_col}) = 0 THEN {ComparisonLevel.MISSING}
                             WHEN {frequency_col} <= {self.limits.rare} THEN {ComparisonLevel.SAME_RARE}
                             WHEN {frequency_col} <= {self.limits.cap} THEN {ComparisonLevel.SAME_WITHIN_CAP}
                             WHEN {frequency_col} <= {self.limits.common} THEN {ComparisonLevel.SAME_COMMON}
                             WHEN {frequency_col} IS NOT NULL THEN {ComparisonLevel.SAME_EVERYWHERE} END"""
            fuzzy_match_exprs = (
                [when(any_values_match(rule), ComparisonLevel.CLOSE.value)]
                if rule.comparison
                else []
            )
            levels[name] = coalesce(
                expr(exact_match_sql),
                *fuzzy_match_exprs,
                lit(ComparisonLevel.DIFFERENT.value),
            )
        return with_rarest_shared(pairs, self._index.rules).withColumns(levels)
