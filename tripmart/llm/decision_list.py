"""Learn an ordered list of threshold rules by sequential covering.

Each rule is grown on two thirds of the uncovered examples, one condition at a time by information gain,
and pruned to the prefix that performs best on the held-out third (Cohen, "Fast effective rule induction",
1995). The examples it covers are then removed, and the next rule is learned from the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# A struct column of statistics, or a NumPy structured array of examples with the same fields.
Statistics = TypeVar("Statistics", Column, np.ndarray)


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``statistic > threshold`` or ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Statistics) -> Statistics:
        """Return a boolean mask of the rows that satisfy the condition."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rejection rule that matches rows satisfying all of its conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, statistics: Statistics) -> Statistics:
        """Return a boolean mask of the rows that match the rule."""
        return reduce(
            and_, (condition.holds(statistics) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule], statistics: Column) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(statistics), str(rule))
    return case_expr


def learn_rules(
    examples: np.ndarray,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> list[Rule]:
    """Learn rules that cover the positive examples, which the boolean ``labels`` mark for rejection.

    ``examples`` should be in random order. Learning stops at the first rule that covers fewer than
    ``min_support`` positives, or whose precision is below ``min_precision`` overall or on the held-out third.
    """
    rules: list[Rule] = []
    while labels.any():
        held_out = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 0
        conditions = _grow_rule(examples[~held_out], labels[~held_out])
        if not conditions:
            break
        rule = _prune_rule(conditions, examples[held_out], labels[held_out])
        covered = rule.covers(examples)
        low_precision = any(
            y.sum() < min_precision * len(y)
            for y in (labels[covered], labels[covered & held_out])
        )
        if low_precision or labels[covered].sum() < min_support:
            break
        rules.append(rule)
        examples, labels = examples[~covered], labels[~covered]
    return rules


def _grow_rule(examples: np.ndarray, labels: np.ndarray) -> list[Condition]:
    conditions: list[Condition] = []
    while not labels.all():
        splits = [
            split
            for name in examples.dtype.names
            for split in _find_best_splits(name, examples[name], labels)
        ]
        if not splits:
            break
        conditions.append(max(splits, key=lambda split: split[:2])[2])
        covered = conditions[-1].holds(examples)
        examples, labels = examples[covered], labels[covered]
    return conditions


def _find_best_splits(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return ``(gain, margin, condition)`` for the best threshold in each direction; the margin breaks ties."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    pos_below = np.cumsum(np.bincount(inverse, labels))[:-1]
    n_below = np.cumsum(np.bincount(inverse))[:-1]
    splits = []
    for above, n_pos, n_covered in (
        (False, pos_below, n_below),
        (True, labels.sum() - pos_below, len(labels) - n_below),
    ):
        gains = n_pos * np.log2(np.maximum(n_pos, 1) / n_covered / labels.mean())
        best = gains.argmax()
        if gains[best] > 0:
            low, high = unique_values[best : best + 2]
            splits.append(
                (
                    gains[best],
                    (high - low) / values.std(),
                    Condition(name, above, float(low + high) / 2),
                )
            )
    return splits


def _prune_rule(
    conditions: list[Condition], examples: np.ndarray, labels: np.ndarray
) -> Rule:
    """Prune ``conditions`` to the shortest prefix with the highest Laplace-smoothed precision on ``examples``."""
    prefixes = (
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    )

    def smoothed_precision(rule: Rule) -> float:
        covered_labels = labels[rule.covers(examples)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    # Keep only the last bound per statistic and direction: it is the tightest, so earlier ones are redundant.
    bounds = {
        (cond.statistic, cond.above): cond
        for cond in max(prefixes, key=smoothed_precision).conditions
    }
    return Rule(tuple(bounds.values()))
