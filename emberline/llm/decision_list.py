"""Ordered threshold rules, learned by sequential covering and evaluated as one Spark conditional expression.

Each rule is grown one threshold at a time by FOIL gain on two thirds of the examples, then pruned on the remaining
third. Covered examples are removed before the next rule is grown (Cohen, "Fast effective rule induction", 1995).
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]
Values = TypeVar("Values", np.ndarray, Column)

_NUM_SPLITS = 5


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, values: Values) -> Values:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


class Rule(NamedTuple):
    """A conjunction of conditions. Its string representation is a valid SQL predicate."""

    conditions: tuple[Condition, ...]

    def covers(self, examples: Mapping[str, Values]) -> Values:
        return reduce(
            operator.and_,
            (
                condition.holds(examples[condition.statistic])
                for condition in self.conditions
            ),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], statistics: Mapping[str, Column]
) -> Column:
    """Build a ``CASE`` expression that returns the text of the first matching rule, or null if none matches."""
    case = when(lit(False), "")
    for rule in rules:
        case = case.when(rule.covers(statistics), str(rule))
    return case


def _choose_round_threshold(low: float, high: float) -> float:
    """Choose the threshold with the fewest significant digits in the middle third between two adjacent values."""
    rounded = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if abs(2 * value - low - high) <= (high - low) / 3 and value < high
        ),
        low,
    )


def _find_best_condition(
    examples: Examples, labels: np.ndarray, mask: np.ndarray
) -> Condition | None:
    """Find the threshold condition with the highest FOIL gain, breaking ties by the widest gap between values."""
    best, best_score = None, (1e-9, 0.0)
    log_prior = np.log2(labels[mask].mean())
    for statistic, column in examples.items():
        values, inverse = np.unique(column[mask], return_inverse=True)
        if len(values) < 2:
            continue
        cum_counts, cum_positives = np.cumsum(np.bincount(inverse)), np.cumsum(
            np.bincount(inverse, labels[mask])
        )
        gaps = np.diff(values) / (values[-1] - values[0])
        for above in (False, True):
            count, positives = (
                totals[-1] - totals[:-1] if above else totals[:-1]
                for totals in (cum_counts, cum_positives)
            )
            gain = positives * (np.log2(np.maximum(positives, 1) / count) - log_prior)
            split = np.lexsort((gaps, gain))[-1]
            if (gain[split], gaps[split]) > best_score:
                best_score = gain[split], gaps[split]
                best = Condition(
                    statistic,
                    above,
                    _choose_round_threshold(
                        float(values[split]), float(values[split + 1])
                    ),
                )
    return best


def _grow_and_prune(
    examples: Examples,
    labels: np.ndarray,
    grow_mask: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule | None:
    conditions: tuple[Condition, ...] = ()
    while labels[grow_mask].any() and (
        condition := _find_best_condition(examples, labels, grow_mask)
    ):
        conditions += (condition,)
        grow_mask = grow_mask & condition.holds(examples[condition.statistic])

    def smoothed_precision(rule: Rule) -> float:
        covered = labels[prune_mask & rule.covers(examples)]
        return (covered.sum() + 1) / (len(covered) + 2)

    return max(
        (Rule(conditions[:length]) for length in range(1, len(conditions) + 1)),
        key=smoothed_precision,
        default=None,
    )


def learn_rules(
    examples: Examples,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
    seed: int = 0,
) -> list[Rule]:
    """Learn an ordered list of rules that match the positive examples in ``labels``.

    Each rule is the best candidate from several random grow/prune splits. Learning stops when no candidate reaches
    ``min_precision`` while covering enough remaining positives: at least ``min_support`` and 1% of all positives.
    """
    rng, rules, remaining = np.random.default_rng(seed), [], np.ones(len(labels), bool)
    min_positives = max(min_support, labels.sum() / 100)

    def score_rule(rule: Rule) -> int:
        covered = labels[remaining & rule.covers(examples)]
        return (
            int(2 * covered.sum() - len(covered))
            if covered.sum() >= max(min_positives, min_precision * len(covered))
            else 0
        )

    while labels[remaining].sum() >= min_positives:
        splits = rng.random((_NUM_SPLITS, len(labels))) < 2 / 3
        candidates = (
            _grow_and_prune(
                examples, labels, remaining & grow_mask, remaining & ~grow_mask
            )
            for grow_mask in splits
        )
        best = max(
            filter(None, candidates),
            key=lambda rule: (score_rule(rule), -len(rule.conditions)),
            default=None,
        )
        if best is None or score_rule(best) <= 0:
            break
        rules.append(best)
        remaining &= ~best.covers(examples)
    return rules
