"""Ordered rejection rules, learned by sequential covering (Fürnkranz and Widmer, 1994).

A rule is a conjunction of threshold conditions. It is grown on two thirds of the examples until it
covers only positives (examples to reject), then pruned against the held-out third. The examples it
covers are removed, and the next rule is learned from the rest.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """The predicate ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a mapping of feature names to numpy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction that covers the examples satisfying all of its ``conditions``."""

    conditions: tuple[Condition, ...]

    def covers(self, features):
        """Evaluate the rule on a mapping of feature names to numpy arrays or Spark columns."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(features), str(rule))
    return case_expr


def learn_rules(
    examples: Examples,
    labels: np.ndarray,
    min_precision: float = 0.75,
    min_support: float = 0.001,
) -> list[Rule]:
    """Learn rules that cover the positive examples, where a true label means reject.

    Examples must be in random order. Learning stops at the first rule whose precision is below
    ``min_precision``, or that covers too few positives: fewer than two, or than the fraction
    ``min_support`` of all examples. No rules are returned unless both classes are present.
    """
    rules = []
    min_positives = max(2, min_support * len(labels))
    while labels.sum() >= min_positives:
        is_holdout = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 0
        conditions = _grow_rule(
            _select_examples(examples, ~is_holdout), labels[~is_holdout]
        )
        if not conditions:
            break
        rule = _prune_rule(
            conditions, _select_examples(examples, is_holdout), labels[is_holdout]
        )
        covered = rule.covers(examples)
        if labels[covered].sum() < max(min_positives, min_precision * covered.sum()):
            break
        rules.append(rule)
        examples = _select_examples(examples, ~covered)
        labels = labels[~covered]
    return rules


def _select_examples(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}


def _grow_rule(examples: Examples, labels: np.ndarray) -> list[Condition]:
    """Greedily add the highest-gain condition until only positives remain or there is no gain."""
    conditions = []
    while labels.any() and not labels.all():
        candidates = (
            _find_best_threshold(name, above, values, labels)
            for name, values in examples.items()
            for above in (True, False)
        )
        (gain, _), condition = max(candidates, key=operator.itemgetter(0))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(examples)
        examples, labels = _select_examples(examples, covered), labels[covered]
    return conditions


def _find_best_threshold(
    feature: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[tuple[float, float], Condition | None]:
    """Return the highest FOIL gain, its normalized margin as a tiebreaker, and its condition."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return (0.0, 0.0), None
    coverage = np.cumsum(np.bincount(inverse))[:-1]
    true_positives = np.cumsum(np.bincount(inverse, weights=labels))[:-1]
    if above:
        coverage = len(labels) - coverage
        true_positives = labels.sum() - true_positives
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / coverage / labels.mean()
    )
    split = int(gains.argmax())
    low, high = unique_values[split : split + 2]
    threshold = min((low + high) / 2, np.nextafter(high, low))
    return (gains[split], (high - low) / values.std()), Condition(
        feature, above, float(threshold)
    )


def _prune_rule(
    conditions: Sequence[Condition], examples: Examples, labels: np.ndarray
) -> Rule:
    """Return the shortest prefix of ``conditions`` with the best score on the holdout examples.

    If the first condition covers no holdout positives, there is no evidence for pruning and the
    full rule is returned.
    """
    prefixes = [
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    ]
    if not labels[prefixes[0].covers(examples)].any():
        return prefixes[-1]
    return max(
        prefixes, key=lambda rule: np.where(labels, 1, -1)[rule.covers(examples)].sum()
    )
