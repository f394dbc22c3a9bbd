"""Level-wise training of gradient-boosted trees: each partition aggregates its residuals into histograms.

As in MLlib, labels are mapped to -1 and 1, the first tree fits them with weight 1, and a margin is half the log-odds.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from math import ceil, log
from operator import add
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
from pyspark import RDD

from riskframe.models.binning import (
    BLOCK_STORAGE,
    GROUP_BITS,
    GROUPS_PER_WORD,
    MAX_BINS,
    BinnedDataset,
    Bins,
    Block,
    settle_worker,
)
from riskframe.models.splitting import GrowingTree, Routes, SplitRules, TopSplits

if TYPE_CHECKING:
    from pyspark.ml.classification import GBTClassifier

# Residuals are quantized to multiples of this unit so that their sums are exact in any order.
_RESIDUAL_UNIT = 2.0**-22

# Each round's margins derive from the previous round's. Recomputing them at this interval truncates the RDD lineage.
_ROUNDS_PER_LINEAGE = 40

# Maximum number of histograms merged by a single reducer.
_FAN_IN = 64

# A single tree has no shared splits, so it only pays to evaluate a few levels on all rows.
_TOP_LEVELS = 6

# A histogram cell packs the row count into these low bits and the residual sum above them, so one addition updates
# both. A residual is at most 2**24 units, so neither field overflows as long as the row count fits.
_COUNT_BITS = 19


class _RoundState(NamedTuple):
    """A block, its current margins, and a bitmap of the rows sampled for the next tree.

    This is sent to the Python worker at every level, so residuals are cheaper to recompute there than to store.
    """

    block: Block
    margins: np.ndarray
    sampled: np.ndarray

    def residuals(self, rows: np.ndarray, is_first: bool) -> np.ndarray:
        signs = 2.0 * self.block.labels.take(rows) - 1
        return np.rint(
            (signs if is_first else 2 * (signs - np.tanh(self.margins.take(rows))))
            / _RESIDUAL_UNIT
        )


class _TreeUpdate(NamedTuple):
    """A fitted tree and each node's contribution to the margin."""

    routes: Routes
    top: TopSplits
    values: np.ndarray


def _route_rows(
    routes: Routes, top_splits: TopSplits, block: Block, rows: np.ndarray
) -> np.ndarray:
    return routes.reached(block, rows, top_splits.sides(block)[top_splits.places[0]])


def _start_round(
    number: int,
    votes: Sequence[_TreeUpdate],
    row_share: float,
    seed: int,
    before: Block | _RoundState,
) -> _RoundState:
    settle_worker()
    block, margins = (
        (before, np.zeros(len(before.labels)))
        if isinstance(before, Block)
        else before[:2]
    )
    rows = np.arange(len(margins))
    for routes, top_splits, values in votes:
        margins = margins + values.take(_route_rows(routes, top_splits, block, rows))
    is_sampled = block.random(seed, number).random(len(rows), np.float32) < row_share
    return _RoundState(block, margins, np.packbits(is_sampled))


def _build_group_histograms(
    n_groups: int,
    routes: Routes,
    wanted: np.ndarray,
    is_first: bool,
    parts: Iterable[_RoundState],
) -> Iterator[np.ndarray]:
    """Yield packed histograms by group, ``wanted`` node, label and group value, flushing before they can overflow."""
    top_splits = TopSplits([routes])
    offsets = np.full(len(routes.left), -1, np.int32)
    offsets[wanted] = 2 * np.arange(len(wanted)) << GROUP_BITS
    histograms = np.zeros((n_groups, 2 * len(wanted) << GROUP_BITS), np.int64)
    n_rows = 0
    for state in parts:
        block = state.block
        rows, nodes = routes.rows_in(
            offsets >= 0,
            block,
            state.sampled,
            top_splits.sides(block)[top_splits.places[0]],
        )
        if (n_rows + len(rows)) >> _COUNT_BITS:
            yield histograms
            histograms, n_rows = np.zeros_like(histograms), 0
        n_rows += len(rows)
        cells = offsets.take(nodes, mode="clip").view(np.uint32)
        cells += block.labels.take(rows, mode="clip") * np.uint32(2**GROUP_BITS)
        increments = (
            state.residuals(rows, is_first).astype(np.int64) << _COUNT_BITS
        ) + 1
        words = block.words.take(rows, axis=1, mode="clip")
        for group, histogram in enumerate(histograms):
            word, slot = divmod(group, GROUPS_PER_WORD)
            indices = words[word] >> slot * GROUP_BITS
            indices &= 2**GROUP_BITS - 1
            indices += cells
            np.add.at(histogram, indices.astype(np.intp), increments)
    yield histograms


def _unpack_feature_histograms(
    sizes_by_group: Sequence[Sequence[int]], group_histograms: np.ndarray
) -> np.ndarray:
    feature_histograms = []
    n_cells = group_histograms.shape[1] >> GROUP_BITS
    for histogram, sizes in zip(group_histograms, sizes_by_group):
        remaining = histogram.reshape(n_cells, -1).T.copy()
        for size in sizes:
            remaining = remaining.reshape(-1, size, n_cells)
            feature_histograms.append(remaining.sum(axis=0))
            remaining = remaining.sum(axis=1)
    residuals, n_rows = np.divmod(np.concatenate(feature_histograms), 2**_COUNT_BITS)
    return n_rows + 1j * residuals


def _sum_residuals(
    sizes_by_group: Sequence[Sequence[int]],
    routes: Routes,
    wanted: np.ndarray,
    is_first: bool,
    parts: Iterable[_RoundState],
) -> Iterator[np.ndarray]:
    """Yield row counts (real part) and residual sums (imaginary part) by bin, ``wanted`` node and label."""
    settle_worker()
    group_histograms = _build_group_histograms(
        len(sizes_by_group), routes, wanted, is_first, parts
    )
    yield sum(
        _unpack_feature_histograms(sizes_by_group, histograms)
        for histograms in group_histograms
    )


def _grow_tree(
    parts: RDD, bins: Bins, rules: SplitRules, number: int, max_depth: int
) -> GrowingTree:
    """Grow one tree using histogram subtraction: scan the smaller child and derive its sibling from the parent."""
    order = np.lexsort((bins.mask, bins.word))
    sizes = bins.sizes
    sizes_by_group = [
        sizes[order[bins.group[order] == group]].tolist()
        for group in range(bins.group.max() + 1)
    ]
    bin_indices = np.concatenate(
        [feature * MAX_BINS + np.arange(sizes[feature]) for feature in order]
    )
    reduce_depth = max(ceil(log(parts.getNumPartitions(), _FAN_IN)), 1)

    def aggregate_histograms(routes: Routes, nodes: np.ndarray) -> np.ndarray:
        partial_sums = parts.mapPartitions(
            partial(_sum_residuals, sizes_by_group, routes, nodes, number == 0)
        )
        totals = (
            partial_sums.treeReduce(add, reduce_depth)
            if reduce_depth > 1
            else sum(partial_sums.collect())
        )
        padded = np.zeros((2 * len(nodes), rules.n_features * MAX_BINS), complex)
        padded[:, bin_indices] = totals.T
        return padded.reshape(len(nodes), 2, rules.n_features, MAX_BINS)

    tree, parent_sums = GrowingTree(), None
    while tree.is_growing and len(tree.splits_by_level) < max_depth:
        routes = tree.routes(bins, _TOP_LEVELS)
        if parent_sums is None:
            sums = aggregate_histograms(routes, np.array([0]))
        else:
            n_rows = tree.totals[:2, tree.first_open :].sum(axis=0)
            smaller_children = np.arange(0, routes.n_open, 2) + (
                n_rows[1::2] < n_rows[::2]
            )
            sums = parent_sums.repeat(2, axis=0)
            sums[smaller_children] = aggregate_histograms(
                routes, tree.first_open + smaller_children
            )
            sums[smaller_children ^ 1] -= sums[smaller_children]
        candidates = rules.candidates(number, routes)
        by_label = sums.swapaxes(0, 1)[:, np.arange(routes.n_open)[:, None], candidates]
        splits = rules.best_splits(
            np.array([*by_label.real, rules.weight(by_label.imag) * _RESIDUAL_UNIT]),
            candidates,
        )
        tree.add_level(splits)
        parent_sums = sums[splits.gain > 0]
    return tree


def tree_weights(settings: "GBTClassifier") -> list[float]:
    return [1.0] + [settings.getStepSize()] * (settings.getMaxIter() - 1)


def grow_boosted(
    binned: BinnedDataset, settings: "GBTClassifier", class_weights: tuple[float, float]
) -> tuple[list[GrowingTree], SplitRules]:
    """Fit trees sequentially, each to the logistic loss pseudo-residuals of the preceding trees."""
    bins, blocks = binned
    n_features = len(bins.borders)
    seed = settings.getSeed() % 2**64
    n_candidates = ceil(float(settings.getFeatureSubsetStrategy()) * n_features)
    rules = SplitRules(
        class_weights, settings.getMinInstancesPerNode(), n_features, n_candidates, seed
    )
    trees, updates, cached_rdds = [], [], []
    try:
        for tree_id, weight in enumerate(tree_weights(settings)):
            source, pending = (
                (cached_rdds[-1], updates[-1:])
                if tree_id % _ROUNDS_PER_LINEAGE
                else (blocks, updates[:])
            )
            start_round = partial(
                _start_round, tree_id, pending, settings.getSubsamplingRate(), seed
            )
            cached_rdds.append(source.map(start_round).persist(BLOCK_STORAGE))
            tree = _grow_tree(
                cached_rdds[-1], bins, rules, tree_id, settings.getMaxDepth()
            )
            trees.append(tree)
            routes = tree.routes(bins, _TOP_LEVELS)
            updates.append(
                _TreeUpdate(
                    routes, TopSplits([routes]), weight * rules.mean(tree.totals)
                )
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees, rules
