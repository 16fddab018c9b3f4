"""Comparison functions for values and sets of values."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_intersect, array_union, levenshtein, size


@dataclass(frozen=True)
class WithinEdits:
    """Rule comparator that matches two values if their Levenshtein distance is at most ``edits``."""

    edits: int

    def __call__(self, left: Column, right: Column) -> Column:
        # With a threshold, Spark computes only a band of the distance matrix, so long strings take linear time.
        return levenshtein(left, right, self.edits) >= 0


def sets_overlap_sql(left: str, right: str) -> str:
    """Build a SQL predicate for set overlap. Most sets have a single value and are compared without hashing."""
    return f"IF(size({left}) = 1, array_contains({right}, get({left}, 0)), arrays_overlap({left}, {right}))"


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two sets. At least one must be non-empty."""
    return size(array_intersect(left, right)) / size(array_union(left, right))
