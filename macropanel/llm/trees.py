"""Small tree ensembles, fitted on a bounded sample and applied either as SQL or to NumPy batches."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    feature: int
    threshold: float
    low: Split | float
    high: Split | float


Tree = Split | float


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
    learning_rate: float = 0.4,
) -> list[Tree]:
    """Fit gradient-boosted trees with logistic loss. The trees' predictions sum to log odds."""
    ensemble, margins = [], np.zeros(len(labels))
    for _ in range(num_trees):
        probs = sigmoid(margins)
        ensemble.append(
            _grow_tree(
                features,
                learning_rate * (labels - probs),
                probs * (1 - probs),
                max_depth,
                ridge=1.0,
            )
        )
        margins += predict(ensemble[-1:], features)
    return ensemble


def fit_random_forest(
    features: np.ndarray, labels: np.ndarray, num_trees: int, max_depth: int, seed: int
) -> list[Tree]:
    """Fit a random forest with bootstrapping and feature subsampling. The trees' predictions sum to a probability."""
    rng = np.random.default_rng(seed)
    samples = (
        rng.integers(max(len(labels), 1), size=len(labels)) for _ in range(num_trees)
    )
    return [
        _grow_tree(
            features[rows],
            labels[rows] / num_trees,
            np.ones(len(rows)),
            max_depth,
            1e-9,
            rng,
        )
        for rows in samples
    ]


def predict(ensemble: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return the sum of the trees' predictions for each row of ``features``."""
    predictions = np.zeros(len(features))
    stack = [(tree, np.arange(len(features))) for tree in ensemble]
    while stack:
        node, rows = stack.pop()
        if isinstance(node, float):
            predictions[rows] += node
        elif len(rows):
            is_low = features[rows, node.feature] <= node.threshold
            stack += [(node.low, rows[is_low]), (node.high, rows[~is_low])]
    return predictions


def as_sql(ensemble: Sequence[Tree], features_col: str) -> str:
    """Return a SQL expression equivalent to ``predict`` over the array column ``features_col``."""

    def render_node(node: Tree) -> str:
        if isinstance(node, float):
            return f"{node!r}D"
        return f"if({features_col}[{node.feature}] <= {node.threshold!r}D, {render_node(node.low)}, {render_node(node.high)})"

    return " + ".join(map(render_node, ensemble))


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to probabilities by Platt scaling (Platt, 1999)."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(coef: np.ndarray) -> float:
        return (np.logaddexp(0, design @ coef) - targets * (design @ coef)).sum()

    coef = np.zeros(2)
    while True:
        probs = sigmoid(design @ coef)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - probs))
        next_coef = min(
            (coef + step / 2**halvings for halvings in range(12)), key=log_loss
        )
        if log_loss(next_coef) > log_loss(coef) - 1e-9:
            return float(coef[0]), float(coef[1])
        coef = next_coef


def _grow_tree(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    max_depth: int,
    ridge: float,
    rng: np.random.Generator | None = None,
) -> Tree:
    """Grow a tree with leaf values ``sum(targets) / (sum(weights) + ridge)``.

    If ``rng`` is given, each split considers a random subset of the features.
    """
    leaf_value = float(targets.sum() / (weights.sum() + ridge))
    candidates = np.flatnonzero((features != features[:1]).any(axis=0))
    if max_depth == 0 or not len(candidates):
        return leaf_value
    if rng:
        candidates = rng.permutation(candidates)[: math.isqrt(features.shape[1])]
    order = np.argsort(features[:, candidates], axis=0, kind="stable")
    values = np.take_along_axis(features[:, candidates], order, axis=0)
    low_sum, low_weight = (
        np.cumsum(arr[order], axis=0)[:-1] for arr in (targets, weights)
    )
    scores = low_sum**2 / (low_weight + ridge) + (targets.sum() - low_sum) ** 2 / (
        weights.sum() - low_weight + ridge
    )
    scores[values[1:] == values[:-1]] = 0
    row, column = np.unravel_index(scores.argmax(), scores.shape)
    if scores[row, column] <= leaf_value * targets.sum() * (1 + 1e-6):
        return leaf_value
    feature = int(candidates[column])
    threshold = float(values[row : row + 2, column].mean())
    is_low = features[:, feature] <= threshold
    children = (
        _grow_tree(
            features[mask], targets[mask], weights[mask], max_depth - 1, ridge, rng
        )
        for mask in (is_low, ~is_low)
    )
    return Split(feature, threshold, *children)
