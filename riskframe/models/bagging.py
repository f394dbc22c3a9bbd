"""Level-wise random forest training: each partition builds histograms, which are aggregated by tree."""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import batched
from math import ceil, exp, factorial, sqrt
from typing import TYPE_CHECKING

import numpy as np

from riskframe.models.binning import MAX_BINS, BinnedDataset, Bins, Block, settle_worker
from riskframe.models.splitting import (
    GrowingTree,
    Routes,
    SplitRules,
    Splits,
    TopSplits,
)

if TYPE_CHECKING:
    from pyspark.ml.classification import RandomForestClassifier

# Inverse CDF of Poisson(1): maps a 16-bit random draw to a row's bootstrap count.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([exp(-1) / factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)
_MIN_SAMPLED_DRAW = int(np.argmax(_POISSON_LOOKUP > 0))

# Trees in a forest share most of their top splits, so it pays to evaluate this many levels on all rows.
_TOP_LEVELS = 6

# Trees are processed in batches of about this many nodes so that their histograms fit in the CPU cache.
_NODES_PER_BATCH = 256


def _generate_draws(block: Block, seed: int, tree_id: int) -> np.ndarray:
    n_rows = len(block.labels)
    return (
        block.random(seed, tree_id)
        .bit_generator.random_raw(ceil(n_rows / 4))
        .view(np.uint16)[:n_rows]
    )


def get_bootstrap_counts(block: Block, seed: int, tree_id: int) -> np.ndarray:
    """Return the number of times each row appears in the tree's bootstrap sample."""
    return _POISSON_LOOKUP.take(_generate_draws(block, seed, tree_id))


class _HistogramAccumulator:
    """Count one tree's sampled rows by candidate feature, open node, label and bin.

    Rows in closed nodes are counted in a dummy slot that is excluded from the result.
    """

    def __init__(self, rules: SplitRules, tree_id: int, routes: Routes) -> None:
        self._seed = rules.seed
        self._tree = tree_id
        self._routes = routes
        self._candidates = np.pad(
            rules.candidates(tree_id, routes), ((routes.first_open, 0), (0, 0))
        ).T.copy()
        self._cells = (
            np.maximum(np.arange(len(routes.left)) - routes.first_open + 1, 0)
            * 2
            * MAX_BINS
        )
        self._counts = np.zeros(
            (rules.n_candidates, (routes.n_open + 1) * 2 * MAX_BINS), np.int32
        )

    def add(self, block: Block, sides: np.ndarray) -> None:
        draws = _generate_draws(block, self._seed, self._tree)
        rows = np.flatnonzero(draws >= _MIN_SAMPLED_DRAW)
        weights = _POISSON_LOOKUP.take(draws.take(rows)).astype(np.int32)
        node_ids = self._routes.reached(block, rows, sides)
        cells = self._cells.take(node_ids)
        indices = np.empty_like(node_ids)
        cells += block.labels.take(rows) * MAX_BINS
        for histogram, feature_offsets in zip(
            self._counts, self._candidates * len(block.labels)
        ):
            feature_offsets.take(node_ids, mode="clip", out=indices)
            indices += rows
            np.add.at(
                histogram,
                np.add(cells, block.words.take(indices, mode="clip"), out=indices),
                weights,
            )

    def counts(self) -> np.ndarray:
        counts = self._counts[:, 2 * MAX_BINS :]
        return counts.astype(np.min_scalar_type(counts.max()))


def _build_histograms(
    bins: Bins,
    rules: SplitRules,
    growing: Mapping[int, Routes],
    blocks: Iterable[Block],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree's sampled row counts by candidate feature, open node, label and bin."""
    settle_worker()
    top_splits = TopSplits(list(growing.values()))
    unpacked = [block._replace(words=bins.unpack(block.words)) for block in blocks]
    sides = [top_splits.sides(block) for block in unpacked]
    split_indices = dict(zip(growing, top_splits.places))
    for tree_ids in batched(
        growing,
        ceil(_NODES_PER_BATCH / max(routes.n_open for routes in growing.values())),
    ):
        accumulators = {
            tree_id: _HistogramAccumulator(rules, tree_id, growing[tree_id])
            for tree_id in tree_ids
        }
        for block, block_sides in zip(unpacked, sides):
            for tree_id, accumulator in accumulators.items():
                accumulator.add(block, block_sides[split_indices[tree_id]])
        for tree_id, accumulator in accumulators.items():
            yield tree_id, accumulator.counts()


def _find_best_splits(
    rules: SplitRules,
    growing: Mapping[int, Routes],
    parts: Iterable[tuple[int, np.ndarray]],
) -> Iterator[tuple[int, Splits]]:
    counts_by_tree: dict[int, np.ndarray] = {}
    for tree_id, counts in parts:
        if tree_id not in counts_by_tree:
            counts_by_tree[tree_id] = np.zeros(counts.shape)
        counts_by_tree[tree_id] += counts
    for tree_id, counts in counts_by_tree.items():
        paid, defaults = counts.reshape(rules.n_candidates, -1, 2, MAX_BINS).transpose(
            2, 1, 0, 3
        )
        histograms = np.array([paid, defaults, defaults * rules.class_weights[1]])
        yield tree_id, rules.best_splits(
            histograms, rules.candidates(tree_id, growing[tree_id])
        )


def grow_forest(
    binned: BinnedDataset,
    settings: "RandomForestClassifier",
    class_weights: tuple[float, float],
) -> tuple[list[GrowingTree], SplitRules]:
    """Grow all trees together in one pass over the data per level, collecting only the splits to the driver."""
    bins, blocks = binned
    n_features = len(bins.borders)
    seed = settings.getSeed() % 2**64
    rules = SplitRules(
        class_weights,
        settings.getMinInstancesPerNode(),
        n_features,
        ceil(sqrt(n_features)),
        seed,
    )
    trees = [GrowingTree() for _ in range(settings.getNumTrees())]
    for _ in range(settings.getMaxDepth()):
        growing = {
            i: tree.routes(bins.unpacked, _TOP_LEVELS)
            for i, tree in enumerate(trees)
            if tree.is_growing
        }
        if not growing:
            break
        histograms = blocks.mapPartitions(
            partial(_build_histograms, bins, rules, growing)
        )
        histograms_by_tree = histograms.partitionBy(
            min(len(growing), blocks.getNumPartitions()), int
        )
        for tree_id, splits in histograms_by_tree.mapPartitions(
            partial(_find_best_splits, rules, growing)
        ).collect():
            trees[tree_id].add_level(splits)
    return trees, rules
