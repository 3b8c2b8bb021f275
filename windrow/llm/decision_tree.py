"""A decision tree classifier, trained on a small table and applied as a column expression."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    """Rows whose ``feature`` is at most ``threshold`` go to ``low``, the others to ``high``."""

    feature: str
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def fit_tree(
    features: pd.DataFrame, labels: np.ndarray, max_depth: int, min_leaf_size: int
) -> Tree:
    """Fit a tree greedily by Gini impurity. Leaves predict the majority class, or true on a tie.

    Ties between splits go to the earlier column, so the result does not depend on row order.
    """
    majority_class = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_class
    splits = {
        name: _find_best_split(features[name].to_numpy(float), labels, min_leaf_size)
        for name in features
    }
    feature = min(splits, key=lambda name: splits[name][0])
    impurity, threshold = splits[feature]
    if impurity == np.inf:
        return majority_class
    is_low = features[feature].to_numpy(float) <= threshold
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf_size)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(feature, threshold, low, high)


def predict_with_tree(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Return the tree's prediction as nested ``CASE`` expressions."""
    if isinstance(tree, bool):
        return F.lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return F.when(is_low, predict_with_tree(tree.low, features)).otherwise(
        predict_with_tree(tree.high, features)
    )


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf_size: int
) -> tuple[float, float]:
    """Return the best split's ``(impurity, threshold)``, or ``(inf, nan)`` if no split is valid."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    n_low = np.cumsum(np.bincount(value_indices))[:-1]
    n_pos_low = np.cumsum(np.bincount(value_indices, labels))[:-1]
    n_high = len(labels) - n_low
    n_pos_high = labels.sum() - n_pos_low
    valid_splits = np.flatnonzero(np.minimum(n_low, n_high) >= min_leaf_size)
    if not len(valid_splits):
        return np.inf, np.nan
    impurity = n_pos_low * (1 - n_pos_low / n_low) + n_pos_high * (
        1 - n_pos_high / n_high
    )
    best = valid_splits[impurity[valid_splits].argmin()]
    return float(impurity[best]), float(unique_values[best : best + 2].mean())
