"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, ICML 1995)."""

import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.names import column

_COMPARISONS = {"<": operator.lt, ">": operator.gt}

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A predicate that compares a statistic to a threshold using ``<`` or ``>``."""

    statistic: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold}"

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        return _COMPARISONS[self.comparison](values, self.threshold)


Conjunction = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """A list of rules in evaluation order. A rule matches when all of its conditions are true."""

    rules: tuple[Conjunction, ...] = ()

    def __str__(self) -> str:
        return "\n".join(map(_format_rule, self.rules))

    def first_match(self) -> Column:
        """Build a ``CASE`` expression that returns the first matching rule as a string, or null if none matches."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            predicate = reduce(
                operator.and_,
                (condition.holds(column(condition.statistic)) for condition in rule),
            )
            case_expr = case_expr.when(predicate, _format_rule(rule))
        return case_expr


def learn_decision_list(
    examples: Examples,
    targets: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules that match the positive examples flagged in ``targets``. The examples should be shuffled.

    Each rule is grown on two thirds of the examples not covered by earlier rules and pruned on the remaining third.
    Learning stops at the first rule that covers fewer than ``min_support`` positives, or whose precision is below
    ``min_precision`` either overall or on the pruning set. Ties are broken by the order of statistics in ``examples``.
    """
    rules = []
    while targets.sum() >= min_support and not targets.all():
        prune_mask = np.where(targets, targets.cumsum(), (~targets).cumsum()) % 3 == 0
        unpruned_rule = _grow_rule(_rows(examples, ~prune_mask), targets[~prune_mask])
        if not unpruned_rule:
            break
        rule = _prune_rule(
            unpruned_rule,
            _rows(examples, prune_mask),
            targets[prune_mask],
            min_precision,
        )
        covered = _coverage_mask(rule, examples)
        precision = min(
            targets[mask].sum() / max(mask.sum(), 1)
            for mask in (covered, covered & prune_mask)
        )
        if targets[covered].sum() < min_support or precision < min_precision:
            break
        rules.append(rule)
        examples, targets = _rows(examples, ~covered), targets[~covered]
    return DecisionList(tuple(rules))


def _grow_rule(examples: Examples, targets: np.ndarray) -> Conjunction:
    """Greedily add conditions by information gain until only positives are covered or no condition has any gain."""
    rule = []
    while not targets.all():
        splits = [
            split
            for name, values in examples.items()
            for split in _find_best_splits(name, values, targets)
        ]
        gain, condition = max(splits, key=operator.itemgetter(0), default=(0, None))
        if gain <= 1e-9:
            break
        rule.append(condition)
        covered = _coverage_mask([condition], examples)
        examples, targets = _rows(examples, covered), targets[covered]
    return tuple(rule)


def _find_best_splits(
    name: str, values: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[float, Condition]]:
    """Yield (FOIL gain, condition) for the best lower bound and the best upper bound on one statistic."""
    uniques, inverse = np.unique(values, return_inverse=True)
    if len(uniques) < 2:
        return
    n_below = np.bincount(inverse).cumsum()[:-1]
    n_pos_below = np.bincount(inverse, targets).cumsum()[:-1]
    split_counts = {
        ">": (len(targets) - n_below, targets.sum() - n_pos_below),
        "<": (n_below, n_pos_below),
    }
    for comparison, (n_covered, n_pos) in split_counts.items():
        gains = n_pos * np.log2(np.maximum(n_pos, 1) / n_covered / targets.mean())
        best_idx = gains.argmax()
        yield gains[best_idx], Condition(
            name, comparison, _round_midpoint(uniques[best_idx], uniques[best_idx + 1])
        )


def _round_midpoint(low: float, high: float) -> float:
    midpoint = float(low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        candidate
        for candidate in candidates
        if abs(candidate - midpoint) <= (high - low) / 4
    )


def _prune_rule(
    rule: Conjunction, examples: Examples, targets: np.ndarray, min_precision: float
) -> Conjunction:
    """Return the shortest highest-scoring prefix of the rule. A prefix with precision ``min_precision`` scores zero."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return max(
        prefixes,
        key=lambda prefix: (
            targets[_coverage_mask(prefix, examples)] - min_precision
        ).sum(),
    )


def _coverage_mask(rule: Sequence[Condition], examples: Examples) -> np.ndarray:
    return np.logical_and.reduce(
        [condition.holds(examples[condition.statistic]) for condition in rule]
    )


def _rows(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}


def _format_rule(rule: Conjunction) -> str:
    return " AND ".join(map(str, rule))
