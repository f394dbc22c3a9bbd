"""Test boosting pass aggregates against directly computed values, using synthetic rows."""

import numpy as np
import pytest

from riskframe.models import boosting
from riskframe.models.binning import Bins, Block
from riskframe.models.splitting import GrowingTree, Splits, TopSplits

N_BINS = np.array([32, 9, 2, 3, 17, 32, 32, 32, 20])
BINS = Bins.of_borders([np.arange(n - 1) + 0.5 for n in N_BINS])


def random_tree(depth, n_rows):
    """Return a random tree, feature-major bin values, labels, and the leaf node of each row."""
    rng = np.random.default_rng(depth)
    values = rng.integers(0, N_BINS, (n_rows, len(N_BINS))).T
    tree = GrowingTree()
    rows = np.arange(n_rows)
    node = np.zeros(n_rows, int)
    for _ in range(depth):
        n_open = len(tree.left) - tree.first_open
        features = rng.integers(len(N_BINS), size=n_open)
        totals = np.zeros((3, n_open))
        tree.add_level(
            Splits(
                features,
                N_BINS[features] // 2 - 1,
                np.arange(n_open) % 8 < 7,
                totals,
                totals,
            )
        )
        node = tree.left[node] + (
            (values[tree.feature[node], rows] > tree.last_left_bin[node])
            & (tree.gain[node] > 0)
        )
    return tree, values, rng.integers(0, 2, n_rows, np.uint8), node


@pytest.mark.parametrize("depth", [0, 2, 6, 9])
def test_selects_only_sampled_rows_in_target_nodes(depth):
    tree, values, labels, node_ids = random_tree(depth, 5003)
    block = Block(0, BINS.pack(values), labels)
    routes = tree.routes(BINS, boosting._TOP_LEVELS)
    is_target = np.zeros(len(tree.left), bool)
    is_sampled = np.arange(5003) % 5 > 0
    is_target[tree.first_open :: 2] = True
    top = TopSplits([routes])
    rows, actual_node_ids = routes.rows_in(
        is_target, block, np.packbits(is_sampled), top.sides(block)[top.places[0]]
    )
    assert (
        rows.tolist() == np.flatnonzero(is_sampled & is_target[node_ids]).tolist() != []
    )
    assert actual_node_ids.tolist() == node_ids[rows].tolist()


@pytest.mark.parametrize(
    ("label", "margin", "residual"), [(1, -50.0, 4), (0, 50.0, -4)]
)
def test_sums_a_million_max_residuals_in_one_bin_exactly(label, margin, residual):
    bins = Bins.of_borders([np.array([0.5])])
    n_rows = 32_768
    n_blocks = 40
    block = Block(0, bins.pack(np.ones((1, n_rows))), np.full(n_rows, label, np.uint8))
    states = [
        boosting._RoundState(
            block, np.full(n_rows, margin), np.packbits(np.ones(n_rows, bool))
        )
    ] * n_blocks
    [sums] = boosting._sum_residuals(
        [[2]], GrowingTree().routes(bins, 0), np.array([0]), False, states
    )
    expected = np.zeros((2, 2), complex)
    expected[1, label] = (
        n_rows * n_blocks * (1 + 1j * residual / boosting._RESIDUAL_UNIT)
    )
    np.testing.assert_array_equal(sums, expected)
