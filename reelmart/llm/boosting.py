"""Gradient-boosted trees over binary features, compiled into a single SQL expression.

Each row's features are packed into an integer bitmask. Spark aggregates the labelled rows into
positive and negative counts per bitmask, and the trees are fitted to that small table.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

L2_REGULARIZATION = 1.0
NEWTON_STEPS = 50


class FeatureGroup(NamedTuple):
    """Label counts for the rows that share a feature bitmask."""

    bits: int
    positives: int
    negatives: int


class Split(NamedTuple):
    """An internal tree node that splits on one feature bit. Leaves are plain floats."""

    bit: int
    unset: "Split | float"
    set: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble with a linear calibration that maps its raw margin to log odds."""

    trees: Sequence[Split | float]
    slope: float = 1.0
    intercept: float = 0.0

    def margin(self, bits: int) -> float:
        """Return the raw margin, the sum of all tree predictions."""
        return sum(_predict_tree(tree, bits) for tree in self.trees)

    def probability(self, bits: int) -> float:
        """Return the predicted probability of the positive class."""
        return _sigmoid(self.slope * self.margin(bits) + self.intercept)

    def probability_sql(self, bits_expr: str) -> str:
        """Return SQL that computes `probability` for the integer SQL expression `bits_expr`."""
        terms = [_tree_to_sql(tree, bits_expr) for tree in self.trees] or ["0d"]
        while len(terms) > 1:
            terms = [
                f"({' + '.join(terms[i : i + 2])})" for i in range(0, len(terms), 2)
            ]
        return f"1 / (1 + exp(-({self.slope!r}d * {terms[0]} + {self.intercept!r}d)))"


def fit_boosted_trees(
    groups: Sequence[FeatureGroup], trees: int, depth: int, rate: float
) -> BoostedTrees:
    """Fit a tree ensemble by Newton boosting on the logistic loss."""
    margins, fitted_trees = [0.0] * len(groups), []
    for _ in range(trees):
        grad_stats = []
        for (bits, positives, negatives), margin in zip(groups, margins):
            prob = _sigmoid(margin)
            n_rows = positives + negatives
            grad_stats.append(
                (bits, positives - n_rows * prob, n_rows * prob * (1 - prob))
            )
        fitted_trees.append(tree := _grow_tree(grad_stats, depth, rate))
        margins = [
            margin + _predict_tree(tree, group.bits)
            for margin, group in zip(margins, groups)
        ]
    return BoostedTrees(fitted_trees)


def calibrate(model: BoostedTrees, held_out: Sequence[FeatureGroup]) -> BoostedTrees:
    """Fit Platt scaling on held-out rows, L2-regularized towards slope 1 and intercept 0."""
    points = [
        (model.margin(bits), n_pos, n_pos + n_neg) for bits, n_pos, n_neg in held_out
    ]
    slope, intercept = 0.0, 0.0
    for _ in range(NEWTON_STEPS):
        grad_slope = L2_REGULARIZATION * (1 - slope)
        grad_intercept = -L2_REGULARIZATION * intercept
        hess_slope = L2_REGULARIZATION
        hess_cross = 0.0
        hess_intercept = L2_REGULARIZATION
        for margin, positives, n_rows in points:
            prob = _sigmoid(slope * margin + intercept)
            residual = positives - n_rows * prob
            weight = n_rows * prob * (1 - prob)
            grad_slope = grad_slope + residual * margin
            grad_intercept = grad_intercept + residual
            hess_slope = hess_slope + weight * margin**2
            hess_cross = hess_cross + weight * margin
            hess_intercept = hess_intercept + weight
        determinant = hess_slope * hess_intercept - hess_cross**2
        slope += (
            hess_intercept * grad_slope - hess_cross * grad_intercept
        ) / determinant
        intercept += (
            hess_slope * grad_intercept - hess_cross * grad_slope
        ) / determinant
    return BoostedTrees(model.trees, slope, intercept)


def find_precision_threshold(
    model: BoostedTrees, held_out: Sequence[FeatureGroup], precision: float
) -> float:
    """Return the lowest threshold, at least 0.5, above which held-out rows reach `precision`.

    If no threshold qualifies, return 1.0 so that no row is classified as positive.
    """
    scored = sorted(
        ((model.probability(group.bits), group) for group in held_out), reverse=True
    )
    levels = [
        (p, [group for _, group in tied])
        for p, tied in groupby(scored, lambda pair: pair[0])
    ]
    threshold, positives, n_rows = 1.0, 0, 0
    for (probability, tied), (next_probability, _) in zip(
        levels, [*levels[1:], (0.0, [])]
    ):
        positives += sum(group.positives for group in tied)
        n_rows += sum(group.positives + group.negatives for group in tied)
        if probability > 0.5 and positives >= precision * n_rows:
            threshold = max(0.5, (probability + next_probability) / 2)
    return threshold


def _grow_tree(
    grad_stats: list[tuple[int, float, float]], depth: int, rate: float
) -> Split | float:
    """Greedily fit a regression tree to (bits, negative gradient, Hessian) rows."""
    grad_sum = sum(row[1] for row in grad_stats)
    hess_sum = sum(row[2] for row in grad_stats)
    best_gain, best_bit = grad_sum**2 / (hess_sum + L2_REGULARIZATION) + 1e-6, None
    for bit in range(
        max((row[0] for row in grad_stats), default=0).bit_length() if depth else 0
    ):
        rows_with_bit = [row for row in grad_stats if row[0] >> bit & 1]
        g = sum(row[1] for row in rows_with_bit)
        h = sum(row[2] for row in rows_with_bit)
        gain = g**2 / (h + L2_REGULARIZATION) + (grad_sum - g) ** 2 / (
            hess_sum - h + L2_REGULARIZATION
        )
        if gain > best_gain:
            best_gain, best_bit = gain, bit
    if best_bit is None:
        return rate * grad_sum / (hess_sum + L2_REGULARIZATION)
    branches = (
        [row for row in grad_stats if row[0] >> best_bit & 1 == value]
        for value in (0, 1)
    )
    return Split(
        best_bit, *(_grow_tree(branch, depth - 1, rate) for branch in branches)
    )


def _predict_tree(tree: Split | float, bits: int) -> float:
    while isinstance(tree, Split):
        tree = tree.set if bits >> tree.bit & 1 else tree.unset
    return tree


def _tree_to_sql(tree: Split | float, bits_expr: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}d"
    unset_sql = _tree_to_sql(tree.unset, bits_expr)
    set_sql = _tree_to_sql(tree.set, bits_expr)
    return f"if({bits_expr} & {1 << tree.bit}L = 0L, {unset_sql}, {set_sql})"


def _sigmoid(value: float) -> float:
    return 0.5 + 0.5 * math.tanh(value / 2)
