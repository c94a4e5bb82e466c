"""Learn an ordered list of threshold rules by sequential covering.

Each rule is grown with FOIL information gain on two thirds of the examples not covered by earlier
rules, and pruned on the other third (Cohen, "Fast effective rule induction", 1995).
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Table = Mapping[str, np.ndarray]

_COMPARISONS = {">": operator.gt, "<=": operator.le}
_GROW_SET_FRACTION = 2 / 3
_MAX_CONSECUTIVE_FAILURES = 3


@dataclass(frozen=True)
class Condition:
    feature: str
    comparison: str
    threshold: float

    def holds(self, value: np.ndarray | Column) -> np.ndarray | Column:
        return _COMPARISONS[self.comparison](value, self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Its string representation is a valid SQL predicate."""

    conditions: tuple[Condition, ...]

    def covers(self, table: Table) -> np.ndarray:
        return reduce(
            operator.and_, (cond.holds(table[cond.feature]) for cond in self.conditions)
        )

    def as_column(self) -> Column:
        return reduce(
            operator.and_, (cond.holds(F.col(cond.feature)) for cond in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule]) -> Column:
    """Build a ``CASE`` expression that returns the text of the first matching rule, or null."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.as_column(), str(rule))
    return case_expr


def learn_rules(
    table: Table,
    target: np.ndarray,
    min_coverage: int,
    min_precision: float,
    seed: int = 0,
) -> list[Rule]:
    """Learn rules that predict the rows where ``target`` is true, strongest first.

    A rule must cover at least ``min_coverage`` remaining rows and reach ``min_precision`` on the
    pruning set. Learning stops after several consecutive attempts fail to produce such a rule.
    """
    rng = np.random.default_rng(seed)
    rules = []
    failures = 0
    while target.any() and failures < _MAX_CONSECUTIVE_FAILURES:
        grow_mask = rng.random(len(target)) < _GROW_SET_FRACTION
        conditions = _grow_rule(_select_rows(table, grow_mask), target[grow_mask])
        rule, precision = _prune_rule(
            conditions, _select_rows(table, ~grow_mask), target[~grow_mask]
        )
        if (
            rule is None
            or precision < min_precision
            or rule.covers(table).sum() < min_coverage
        ):
            failures += 1
            continue
        uncovered = ~rule.covers(table)
        table = _select_rows(table, uncovered)
        target = target[uncovered]
        failures = 0
        rules.append(rule)
    return rules


def _select_rows(table: Table, mask: np.ndarray) -> Table:
    return {name: values[mask] for name, values in table.items()}


def _grow_rule(table: Table, target: np.ndarray) -> list[Condition]:
    conditions = []
    while target.any() and not target.all():
        candidates = [
            split
            for name in table
            for split in _find_best_splits(name, table[name], target)
        ]
        gain, condition = max(candidates, key=operator.itemgetter(0), default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(table[condition.feature])
        table, target = _select_rows(table, covered), target[covered]
    return conditions


def _find_best_splits(
    feature: str, values: np.ndarray, target: np.ndarray
) -> list[tuple[float, Condition]]:
    """Return the gain and condition of the best threshold for each comparison operator."""
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(target[order])
    split_indices = np.flatnonzero(values[1:] > values[:-1]) + 1
    if not len(split_indices):
        return []
    split_counts = {
        "<=": (cum_positives[split_indices - 1], split_indices),
        ">": (
            cum_positives[-1] - cum_positives[split_indices - 1],
            len(values) - split_indices,
        ),
    }
    best_splits = []
    for comparison, (true_positives, n_covered) in split_counts.items():
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / n_covered / target.mean()
        )
        best_index = split_indices[gains.argmax()]
        threshold = _round_between(
            float(values[best_index - 1]), float(values[best_index])
        )
        best_splits.append((gains.max(), Condition(feature, comparison, threshold)))
    return best_splits


def _round_between(low: float, high: float) -> float:
    """Return a value near the midpoint with few decimal places, to keep rules readable."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    rounded = (round(midpoint, digits) for digits in range(16))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= tolerance and value < high
        ),
        low,
    )


def _prune_rule(
    conditions: list[Condition], table: Table, target: np.ndarray
) -> tuple[Rule | None, float]:
    """Return the shortest prefix of ``conditions`` maximising TP - FP, and its smoothed precision."""
    best_rule, best_score, precision = None, 0, 0.0
    for length in range(1, len(conditions) + 1):
        rule = Rule(tuple(conditions[:length]))
        covered_labels = target[rule.covers(table)]
        true_positives = int(covered_labels.sum())
        if (score := 2 * true_positives - len(covered_labels)) > best_score:
            best_rule = rule
            best_score = score
            precision = (true_positives + 1) / (len(covered_labels) + 2)
    return best_rule, precision
