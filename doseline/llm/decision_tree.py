"""A binary decision tree classifier with greedy splitting, pruning and vectorised prediction."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """An internal node. Rows with ``feature`` <= ``threshold`` go to ``low``, others to ``high``. Leaves are bools."""

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def fit_tree(
    features: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    split_cost: float,
    forced_splits: Sequence[tuple[int, float]] = (),
) -> Tree:
    """Fit a tree to boolean labels, pruning subtrees unless they fix more than ``split_cost`` errors per split.

    ``forced_splits`` are (feature, threshold) pairs applied first, from the root down the low branches.
    Returns False for empty input.
    """
    majority = bool(2 * labels.sum() > len(labels))
    if (
        max_depth == 0
        or labels.all()
        or not labels.any()
        or (features == features[0]).all()
    ):
        return majority
    (feature, threshold), *remaining_splits = forced_splits or [
        _find_best_split(features, labels)
    ]
    is_low = features[:, feature] <= threshold
    low = fit_tree(
        features[is_low], labels[is_low], max_depth - 1, split_cost, remaining_splits
    )
    tree = Split(
        feature,
        threshold,
        low,
        fit_tree(features[~is_low], labels[~is_low], max_depth - 1, split_cost),
    )
    error_reduction = np.sum(labels != majority) - np.sum(
        labels != predict(tree, features)
    )
    return tree if error_reduction > split_cost * _count_splits(tree) else majority


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.threshold
    preds = np.empty(len(features), bool)
    preds[is_low], preds[~is_low] = predict(tree.low, features[is_low]), predict(
        tree.high, features[~is_low]
    )
    return preds


def format_tree(tree: Tree, feature_names: Sequence[str], indent: str = "") -> str:
    """Format the tree as human-readable, indented if/else rules."""
    if isinstance(tree, bool):
        return f"{indent}{tree}"
    low, high = (
        format_tree(branch, feature_names, indent + "  ")
        for branch in (tree.low, tree.high)
    )
    return f"{indent}if {feature_names[tree.feature]} <= {tree.threshold:.3g}\n{low}\n{indent}else\n{high}"


def _find_best_split(features: np.ndarray, labels: np.ndarray) -> tuple[int, float]:
    """Select each feature's threshold by information gain, then the best feature by gain ratio, as in C4.5."""
    order = np.argsort(features, axis=0, kind="stable")
    values = np.take_along_axis(features, order, axis=0)
    n_low_true = np.cumsum(labels[order], axis=0)[:-1]
    n_total = len(labels)
    n_true = labels.sum()
    n_low = np.arange(1, len(labels))[:, None]
    gains = (
        _bits(n_true, n_total)
        - _bits(n_low_true, n_low)
        - _bits(n_true - n_low_true, n_total - n_low)
    )
    gains[values[1:] == values[:-1]] = -np.inf
    split_indices = gains.argmax(axis=0)
    feature = int(np.argmax(gains.max(axis=0) / _bits(split_indices + 1, n_total)))
    return feature, float(
        values[split_indices[feature] : split_indices[feature] + 2, feature].mean()
    )


def _bits(n_subset: np.ndarray, n_total: np.ndarray) -> np.ndarray:
    """Return the binary entropy of ``n_subset / n_total`` in bits, weighted by ``n_total``."""
    return sum(
        count * np.log2(n_total / np.maximum(count, 1))
        for count in (n_subset, n_total - n_subset)
    )


def _count_splits(tree: Tree) -> int:
    return (
        0
        if isinstance(tree, bool)
        else 1 + _count_splits(tree.low) + _count_splits(tree.high)
    )
