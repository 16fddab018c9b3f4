"""Helpers for collecting, sorting and comparing the rows of small tables."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return arrow_to_sorted_rows(df.toArrow())


def arrow_to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Return an Arrow table's rows as a sorted list of tuples."""
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as sorted tuples, nulls first. The sort ignores floats because their last digits may differ."""
    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    """Assert that two multisets of rows are equal, with a relative tolerance of 1e-9 for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"
    assert len(actual) == len(expected)


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (2, [_sort_key(element) for element in value])
    return (0, 0) if value is None or isinstance(value, float) else (1, value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
