"""A pair classifier: logistic regression on the comparison levels from ``levels.PairComparator``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from linkframe.errors import ConvergenceError, JobError
from linkframe.learning.levels import ComparisonLevel, FrequencyThresholds
from linkframe.runtime.frames import small_table
from linkframe.stores.store import Store

MAX_PATTERNS = 1_000_000
_MAX_NEWTON_STEPS = 500
_INTERCEPT = "intercept"

# L2 regularization keeps weights near zero for levels that are rare in the training data.
RIDGE_PENALTY = 0.5


@dataclass(frozen=True)
class ComparisonPatterns:
    """Distinct combinations of comparison levels, in deterministic order, with their pair and match counts."""

    levels: np.ndarray
    pairs: np.ndarray
    matches: np.ndarray

    @classmethod
    def count(
        cls, pairs: DataFrame, features: Sequence[str], label: str = "false"
    ) -> ComparisonPatterns:
        """Count pairs per pattern in Spark, raising ``JobError`` if there are more than ``MAX_PATTERNS`` patterns.

        At most ``len(ComparisonLevel) ** len(features)`` patterns are possible.
        """
        pattern_counts = pairs.groupBy(*features).agg(
            F.count("*"), expr(f"count_if({label})")
        )
        rows = pattern_counts.limit(MAX_PATTERNS + 1).collect()
        if len(rows) > MAX_PATTERNS:
            raise JobError(
                f"The pairs show more than {MAX_PATTERNS} patterns; use fewer attribute types."
            )
        table = np.array(sorted(rows), dtype=np.int64).reshape(
            len(rows), len(features) + 2
        )
        return cls(table[:, :-2], table[:, -2], table[:, -1])

    def design(self) -> np.ndarray:
        """Build the design matrix: one row per pattern, with an intercept and one-hot encoded feature levels."""
        num_patterns, num_features = self.levels.shape
        indicators = np.eye(len(ComparisonLevel))[self.levels].reshape(
            num_patterns, num_features * len(ComparisonLevel)
        )
        return np.column_stack([np.ones(num_patterns), indicators])

    def chances(self, weights: np.ndarray) -> np.ndarray:
        """Return each pattern's match probability."""
        return 0.5 + 0.5 * np.tanh(self.design() @ weights / 2)

    def information(self, weights: np.ndarray) -> np.ndarray:
        """Return the regularized Fisher information matrix, i.e. the Hessian of the penalized loss."""
        design = self.design()
        probabilities = self.chances(weights)
        return design.T * (
            self.pairs * probabilities * (1 - probabilities)
        ) @ design + RIDGE_PENALTY * np.eye(len(weights))


@dataclass(frozen=True)
class PairClassifier:
    """A logistic regression model. ``weights`` holds the intercept, then one weight per level of each feature.

    ``limits`` are the training frequency thresholds. Pass them to ``PairComparator`` to score pairs from another table.
    """

    features: Sequence[str]
    weights: np.ndarray
    limits: FrequencyThresholds | None = None

    @classmethod
    def fit(
        cls,
        training: ComparisonPatterns,
        features: Sequence[str],
        thresholds: FrequencyThresholds | None = None,
    ) -> PairClassifier:
        """Fit using Newton's method. The result is independent of the order and partitioning of the labelled pairs."""
        design = training.design()
        weights = np.zeros(design.shape[1])
        for _ in range(_MAX_NEWTON_STEPS):
            gradient = (
                design.T
                @ (training.matches - training.pairs * training.chances(weights))
                - RIDGE_PENALTY * weights
            )
            step = np.linalg.solve(training.information(weights), gradient)
            step_norm = np.abs(step).max()
            weights = weights + step / max(step_norm, 1)
            if step_norm < 1e-6:
                return cls(list(features), weights, thresholds)
        raise ConvergenceError(
            f"The classifier did not settle in {_MAX_NEWTON_STEPS} steps."
        )

    def probability(self) -> Column:
        """Return the match probability as a native Spark expression over the ``features`` columns."""
        terms = (
            f"array({', '.join(f'{weight:.17e}' for weight in weights)})[{feature}]"
            for feature, weights in zip(
                self.features, self.weights[1:].reshape(-1, len(ComparisonLevel))
            )
        )
        return expr(f"1 / (1 + exp(-({self.weights[0]:.17e} + {' + '.join(terms)})))")

    def save(self, store: Store) -> None:
        """Stage the model as the human-readable table ``model`` for the store's next commit."""
        terms = [
            (_INTERCEPT, None),
            *(
                (feature, level.name)
                for feature in self.features
                for level in ComparisonLevel
            ),
        ]
        rows = [
            (position, *term, weight)
            for position, (term, weight) in enumerate(zip(terms, self.weights.tolist()))
        ]
        schema = "position int, feature string, level string, weight double"
        store.write("model", small_table(store.spark, rows, schema), ["position"])
        store.notes["limits"] = self.limits and asdict(self.limits)

    @classmethod
    def load(cls, store: Store) -> PairClassifier:
        """Load a model written by ``save``."""
        rows = sorted(store.read("model").collect())
        features = dict.fromkeys(
            row.feature for row in rows if row.feature != _INTERCEPT
        )
        thresholds = store.notes.get("limits")
        return cls(
            list(features),
            np.array([row.weight for row in rows]),
            thresholds and FrequencyThresholds(**thresholds),
        )
