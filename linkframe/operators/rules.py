"""Matching rules: the source column, standardizer and match weight for each attribute type."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column


@dataclass(frozen=True)
class Rule:
    """Configuration for one attribute type of a job. Values are only compared within the same type.

    ``standardizer`` is the name of a built-in standardizer or a custom function. The function receives the source
    column as is, followed by ``argument`` if provided, and returns a column of scalars, arrays or maps.
    ``weight`` is added to the score of two records that agree on the type. They agree if they share a value or, when
    ``comparison`` is given, if it holds for any pair of values, one from each record.
    """

    attr_type: int
    column: str
    standardizer: str | Callable[..., Column] = "identity"
    argument: Any = None
    weight: int = 1
    comparison: Callable[[Column, Column], Column] | None = None

    @property
    def output(self) -> str:
        """The name of the column with this rule's standardized values."""
        return f"std_{self.attr_type}"
