"""Tests comparing ensemble scoring with per-tree traversal on synthetic trees and rows."""

import numpy as np
import pytest

from riskframe.functions import tree_math


def random_tree(rng, depth, thresholds):
    nodes = np.arange(2 ** (depth + 1) - 1)
    is_split = (nodes < 2**depth - 1) & (nodes % 11 != 5)
    return {
        "feature": rng.integers(0, 3, len(nodes)),
        "threshold": np.where(is_split, rng.choice(thresholds, len(nodes)), 0.0),
        "left": np.where(is_split, 2 * nodes + 1, nodes),
        "right": np.where(is_split, 2 * nodes + 2, nodes),
        "value": rng.random(len(nodes)),
        "depth": depth,
    }


def traverse_tree(tree, features):
    node = 0
    while tree["left"][node] != node:
        node = tree[
            (
                "left"
                if features[tree["feature"][node]] <= tree["threshold"][node]
                else "right"
            )
        ][node]
    return tree["value"][node]


@pytest.mark.parametrize("n_thresholds", [5, 5001])
@pytest.mark.parametrize("n_rows", [0, 1, 203])
def test_ensemble_leaf_values_match_per_tree_traversal(n_thresholds, n_rows):
    rng = np.random.default_rng(1)
    thresholds = np.linspace(0, 4, n_thresholds)
    trees = [random_tree(rng, depth, thresholds) for depth in (0, 1, 3, 8, 8, 11)]
    batch = rng.choice([0, 1, 2, 3, 4, 5, np.nan, np.inf, -np.inf], (3, n_rows))
    actual = tree_math.leaf_values_by_tree(tree_math.build_ensemble(trees), batch)
    for tree, values in zip(trees, actual, strict=True):
        expected = [traverse_tree(tree, row) for row in batch.T]
        assert (
            values.tolist() == tree_math.leaf_values(tree, batch).tolist() == expected
        )


def test_shallow_trees_deduplicate_splits_and_skip_traversal(monkeypatch):
    rng = np.random.default_rng(2)
    model = tree_math.build_ensemble(
        [random_tree(rng, 6, np.arange(10.0)) for _ in range(200)]
    )
    monkeypatch.delattr(tree_math, "_walk")
    assert len(model["splits"]) == 3 * 10
    assert (
        len(list(tree_math.leaf_values_by_tree(model, rng.random((3, 50)) * 10))) == 200
    )
