"""Decision lists of threshold rules, learned by sequential covering with reduced-error pruning.

See Fürnkranz and Widmer, "Incremental Reduced Error Pruning" (1994), and Cohen, "Fast Effective
Rule Induction" (1995).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one feature: `>` if `above` is set, otherwise `<=`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a mapping of Spark columns or a pandas DataFrame."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of one or more conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features):
        """Evaluate the rule on a mapping of Spark columns or a pandas DataFrame."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a single CASE expression that returns the first matching rule as a string, or null."""
    if not rules:
        return F.lit(None).cast("string")
    case_expr = F.when(rules[0].holds(features), str(rules[0]))
    for rule in rules[1:]:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: pd.DataFrame,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> list[Rule]:
    """Learn rules that cover the positive rows. The rows must be in effectively random order.

    Each rule is grown on two thirds of the rows not covered by earlier rules and pruned on the
    held-out third. Learning stops at, and excludes, the first rule that covers fewer than
    `min_support` positive rows or whose holdout precision is below `min_precision`.
    """
    rules = []
    while labels.sum() >= min_support:
        is_holdout = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 0
        conditions = _grow_rule(features[~is_holdout], labels[~is_holdout])
        if not conditions:
            break
        rule = _prune_rule(conditions, features[is_holdout], labels[is_holdout])
        covered = rule.holds(features).to_numpy()
        holdout_labels = labels[covered & is_holdout]
        if (
            labels[covered].sum() < min_support
            or not holdout_labels.size
            or holdout_labels.mean() < min_precision
        ):
            break
        rules.append(rule)
        features = features[~covered]
        labels = labels[~covered]
    return rules


def _grow_rule(features: pd.DataFrame, labels: np.ndarray) -> list[Condition]:
    """Greedily add conditions by information gain until only positive rows remain."""
    conditions = []
    while labels.any() and not labels.all():
        splits = [
            split
            for feature in features
            for above in (True, False)
            if (
                split := _find_best_split(
                    feature, above, features[feature].to_numpy(), labels
                )
            )
        ]
        if not splits:
            break
        condition = max(splits, key=lambda split: split[0])[1]
        conditions.append(condition)
        covered = condition.holds(features).to_numpy()
        features, labels = features[covered], labels[covered]
    return conditions


def _find_best_split(
    feature: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[tuple[float, float], Condition] | None:
    """Return the score and condition of the best midpoint split, or None if no gain is positive.

    The score is the FOIL gain, with the margin around the threshold as a tie-breaker.
    """
    order = np.argsort(-values if above else values)
    values = values[order]
    covered_counts = np.flatnonzero(np.diff(values)) + 1
    true_positives = np.cumsum(labels[order])[covered_counts - 1]
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / covered_counts / labels.mean()
    )
    if not (gains > 0).any():
        return None
    split_idx = covered_counts[gains.argmax()]
    last_covered = values[split_idx - 1]
    first_uncovered = values[split_idx]
    score = (gains.max(), abs(last_covered - first_uncovered) / values.std())
    return score, Condition(feature, above, float(last_covered + first_uncovered) / 2)


def _prune_rule(
    conditions: list[Condition], features: pd.DataFrame, labels: np.ndarray
) -> Rule:
    """Return the shortest prefix of `conditions` that minimizes errors on the given rows."""
    prefixes = [
        Rule(tuple(conditions[:size])) for size in range(1, len(conditions) + 1)
    ]
    return min(
        prefixes, key=lambda rule: (rule.holds(features).to_numpy() != labels).sum()
    )
