"""Quality filtering by weak supervision, without labels.

Each rule is a labeling function that votes good or bad, or abstains. Expectation-maximization (Dawid and Skene, 1979)
estimates each rule's class-conditional vote probabilities from the rules' agreement across the corpus, and documents
are filtered on their posterior probability of being good. A single unreliable rule therefore cannot reject a
document, as it could if every rule had to pass.

The model cannot distinguish documents with identical votes, so it is fitted on the count of each vote pattern.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, exp, expr, lit, size, when

BAD, ABSTAIN, GOOD = range(3)
MAX_PATTERNS = 3**12

# Documents that are too short or too repetitive are rejected regardless of the votes.
BASE_FAILURE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7

# Prior pseudo-counts for a rule's BAD, ABSTAIN and GOOD votes, equivalent to two bad and two good documents.
# They prevent label switching, and keep a corpus with no bad documents from being split into two classes.
_PRIOR_VOTES = np.array([[1.0, 0.6, 0.4], [0.04, 0.76, 1.2]])


@dataclass(frozen=True)
class LabelingFunction:
    """A rule that votes bad if the SQL predicate ``bad`` is true, else good if ``good`` is true, else abstains."""

    name: str
    bad: str
    good: str = "false"


RULES = (
    LabelingFunction("symbols", "n_symbols > 0.1 * n_words"),
    LabelingFunction(
        "letters",
        "n_letters + n_digits < 0.8 * word_chars",
        "n_letters > 0.9 * word_chars",
    ),
    LabelingFunction("capitals", "n_capitals > 0.3 * n_letters"),
    LabelingFunction("digits", "n_digits > 0.5 * word_chars"),
    LabelingFunction("exclamations", "n_exclamations > 0.2 * n_words"),
    LabelingFunction("real_words", "n_letter_words < 0.7 * n_words"),
    LabelingFunction(
        "function_words",
        "n_short_words < 0.15 * n_words",
        "n_short_words > 0.25 * n_words",
    ),
    LabelingFunction(
        "word_length", "word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words"
    ),
    LabelingFunction(
        "vocabulary",
        "n_distinct_words < 0.6 * pow(n_words, 0.8)",
        "n_distinct_words > pow(n_words, 0.85)",
    ),
    LabelingFunction("doubled_words", "n_doubled_words > 0.25 * n_words"),
    LabelingFunction("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    LabelingFunction(
        "sentences", "n_ended_lines < 0.2 * n_lines", "n_ended_lines > 0.8 * n_lines"
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """A fitted Dawid-Skene model over the classes bad (0) and good (1).

    ``shares[c]`` is the prior of class ``c``, and ``chances[r, c]`` is the vote distribution of rule ``r`` given ``c``.
    """

    rules: Sequence[LabelingFunction]
    shares: np.ndarray
    chances: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint = self.chances * self.shares[:, None]
        correct = joint[:, 0, BAD] + joint[:, 1, GOOD]
        incorrect = joint[:, 1, BAD] + joint[:, 0, GOOD]
        return {
            rule.name: float(accuracy)
            for rule, accuracy in zip(self.rules, correct / (correct + incorrect))
        }

    def probability(self) -> Column:
        """Return a column expression for the posterior probability that a row is good."""
        log_odds = lit(float(np.log(self.shares[1] / self.shares[0])))
        for rule, (probs_given_bad, probs_given_good) in zip(self.rules, self.chances):
            log_odds += lit(np.log(probs_given_good / probs_given_bad).tolist())[
                _vote_expr(rule)
            ]
        return 1 / (1 + exp(-log_odds))


def fit_label_model(
    signals: DataFrame, rules: Sequence[LabelingFunction] = RULES
) -> LabelModel:
    """Estimate each rule's reliability from all rows of ``signals``, which must have the columns the rules use."""
    votes = array(*map(_vote_expr, rules)).alias("votes")
    pattern_counts = sorted(
        signals.groupBy(votes).count().limit(MAX_PATTERNS + 1).collect()
    )
    if len(pattern_counts) > MAX_PATTERNS:
        raise ValueError(
            f"The rules vote in more than {MAX_PATTERNS} different patterns. Use fewer rules."
        )
    patterns = np.array([row[0] for row in pattern_counts], np.int64).reshape(
        -1, len(rules)
    )
    counts = np.array([row[1] for row in pattern_counts], np.float64)

    num_bad_votes = (patterns == BAD).sum(axis=1)
    p_good = 0.5 ** (num_bad_votes**2)
    for _ in range(_MAX_ITERATIONS):
        weights = np.stack([1 - p_good, p_good]) * counts
        class_priors = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        vote_counts = (
            np.array(
                [
                    [np.bincount(votes, weight, 3) for weight in weights]
                    for votes in patterns.T
                ]
            )
            + _PRIOR_VOTES
        )
        vote_probs = vote_counts / vote_counts.sum(axis=2, keepdims=True)
        joint = class_priors * vote_probs[np.arange(len(rules)), :, patterns].prod(
            axis=1
        )
        # The bad class requires at least one bad vote. Otherwise EM could converge to an unrelated split of the corpus.
        prev_p_good = p_good
        p_good = np.where(num_bad_votes > 0, joint[:, 1] / joint.sum(axis=1), 1)
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            break
    return LabelModel(rules, class_priors, vote_probs)


def with_quality_verdict(
    signals: DataFrame, model: LabelModel, min_probability: float = 0.5
) -> DataFrame:
    """Add ``base_failed``, ``objections`` (the rules that vote bad), ``quality_probability`` and ``kept``.

    Rows that match ``BASE_FAILURE``, including texts with no words, are always rejected. Any other row is kept if no
    rule votes bad or its probability is at least ``min_probability``. A rule abstains when its predicates are null.
    Ids are not used, so duplicate rows get the same result.
    """
    failed_rules = array_compact(
        array(*(when(expr(rule.bad), rule.name) for rule in model.rules))
    )
    columns = {
        "base_failed": expr(BASE_FAILURE),
        "objections": failed_rules,
        "quality_probability": model.probability(),
    }
    is_likely_good = (size("objections") == 0) | (
        col("quality_probability") >= min_probability
    )
    return signals.withColumns(columns).withColumn(
        "kept", ~col("base_failed") & is_likely_good
    )


def _vote_expr(rule: LabelingFunction) -> Column:
    return expr(
        f"CASE WHEN {rule.bad} THEN {BAD} WHEN {rule.good} THEN {GOOD} ELSE {ABSTAIN} END"
    )
