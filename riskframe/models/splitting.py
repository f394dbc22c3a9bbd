"""Level-wise tree growth and split finding from aggregated histograms.

The *totals* of a set of rows are three statistics: paid loan count, default count and weighted target sum.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np

from riskframe.functions.tree_math import follow_paths
from riskframe.models.binning import MAX_BINS, Bins, Block

# Gains at or below this threshold are treated as floating-point noise.
_MIN_GAIN = 1e-20


class Splits(NamedTuple):
    """The best split per open node, with totals for the node and its left child. Zero gain means no split."""

    feature: np.ndarray
    last_left_bin: np.ndarray
    gain: np.ndarray
    totals: np.ndarray
    left_totals: np.ndarray


@dataclass(frozen=True)
class Routes:
    """Lookup arrays that tasks use to route rows to nodes. Nodes from ``first_open`` onward may still be split.

    The first ``top_levels`` levels (at most eight) have so few nodes that it is cheapest to evaluate every split
    on every row as a bitmap. At deeper levels, each row evaluates only the split of its current node.
    """

    word: np.ndarray
    mask: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    depth: int
    top_levels: int
    first_open: int

    @property
    def n_open(self) -> int:
        return len(self.left) - self.first_open

    @cached_property
    def _by_path(self) -> list[np.ndarray]:
        """Path-to-node lookups for depths 0 to ``top_levels``. Bit n of a path is the branch taken at level n."""
        levels = [np.zeros(1, np.intp)]
        for _ in range(self.top_levels):
            left = self.left[levels[-1]]
            levels.append(np.concatenate([left, left + (left != levels[-1])]))
        return levels

    @property
    def top_splits(self) -> np.ndarray:
        """One (word, mask, limit) row for each path to a node in the top levels."""
        nodes = np.concatenate(self._by_path)[: 2**self.top_levels - 1]
        return np.column_stack([self.word[nodes], self.mask[nodes], self.limit[nodes]])

    def reached(
        self, block: Block, row_indices: np.ndarray, split_bitmaps: np.ndarray
    ) -> np.ndarray:
        """Return the node reached by each selected row of the block, given the bitmaps of the top splits."""
        return self._below_top(
            block, row_indices, follow_paths(split_bitmaps, len(block.labels))[0]
        )

    def _below_top(
        self, block: Block, row_indices: np.ndarray, paths: np.ndarray
    ) -> np.ndarray:
        nodes = self._by_path[-1].take(
            paths.take(row_indices, mode="clip"), mode="clip"
        )
        offsets = self.word * len(paths)
        for _ in range(self.top_levels, self.depth):
            flat_indices = offsets.take(nodes, mode="clip")
            flat_indices += row_indices
            bits = block.words.take(flat_indices, mode="clip") & self.mask.take(
                nodes, mode="clip"
            )
            goes_right = bits > self.limit.take(nodes, mode="clip")
            nodes = self.left.take(nodes, mode="clip")
            nodes += goes_right
        return nodes

    def rows_in(
        self,
        node_mask: np.ndarray,
        block: Block,
        sample_bitmap: np.ndarray,
        split_bitmaps: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row and node indices for the rows in ``sample_bitmap`` that reach a node in ``node_mask``."""
        paths, path_bitmaps = follow_paths(split_bitmaps, len(block.labels))
        only_top_levels = self.depth == self.top_levels
        if only_top_levels:
            sample_bitmap = sample_bitmap & np.bitwise_or.reduce(
                path_bitmaps[node_mask[self._by_path[-1]]]
            )
        row_indices = np.flatnonzero(np.unpackbits(sample_bitmap).view(bool))
        nodes = self._below_top(block, row_indices, paths)
        selected = (
            slice(None) if only_top_levels else np.flatnonzero(node_mask.take(nodes))
        )
        return row_indices[selected], nodes[selected]


class TopSplits:
    """The splits in the top levels of several trees, deduplicated so that each is evaluated once."""

    def __init__(self, trees: Sequence[Routes]) -> None:
        splits = [routes.top_splits for routes in trees]
        unique_splits, inverse = np.unique(
            np.concatenate(splits), axis=0, return_inverse=True
        )
        self.places = np.split(
            inverse.ravel(), np.cumsum([len(arr) for arr in splits[:-1]], dtype=np.intp)
        )
        self._limits: dict[tuple[int, int], list[int]] = {}
        for word, mask, limit in unique_splits.tolist():
            self._limits.setdefault((word, mask), []).append(limit)

    def sides(self, block: Block) -> np.ndarray:
        """Return one bitmap per split, marking the rows that go right. ``places`` indexes each tree's bitmaps."""
        bitmaps = [np.empty((0, (len(block.labels) + 7) // 8), np.uint8)]
        for (word, mask), limits in self._limits.items():
            bitmaps.append(
                np.packbits(
                    block.words[word] & mask
                    > np.array(limits, block.words.dtype)[:, None],
                    axis=1,
                )
            )
        return np.concatenate(bitmaps)


@dataclass
class GrowingTree:
    """A tree stored in level order. Each right child follows its left sibling, and a leaf is its own left child."""

    feature: np.ndarray = field(default_factory=lambda: np.zeros(1, np.intp))
    last_left_bin: np.ndarray = field(default_factory=lambda: np.zeros(1, np.uint16))
    left: np.ndarray = field(default_factory=lambda: np.zeros(1, np.intp))
    gain: np.ndarray = field(default_factory=lambda: np.zeros(1))
    totals: np.ndarray = field(default_factory=lambda: np.zeros((3, 1)))
    splits_by_level: list[np.ndarray] = field(default_factory=list)
    first_open: int = 0

    @property
    def is_growing(self) -> bool:
        return self.first_open < len(self.left)

    def add_level(self, splits: Splits) -> None:
        """Finalise the open nodes, splitting those with positive gain. Their children become the new open nodes."""
        selected = np.flatnonzero(splits.gain)
        parents = self.first_open + selected
        children = len(self.left) + np.arange(2 * len(selected))
        self.totals[:, self.first_open :] = splits.totals
        self.feature[parents], self.last_left_bin[parents] = (
            splits.feature[selected],
            splits.last_left_bin[selected],
        )
        self.gain[parents], self.left[parents] = splits.gain[selected], children[::2]
        self.splits_by_level.append(parents)
        self.first_open = len(self.left)

        child_totals = np.stack(
            [splits.left_totals, splits.totals - splits.left_totals], axis=2
        )[:, selected]
        self.totals = np.hstack([self.totals, child_totals.reshape(3, len(children))])
        self.left = np.append(self.left, children)
        self.feature, self.last_left_bin, self.gain = (
            np.append(arr, np.zeros(len(children), arr.dtype))
            for arr in (self.feature, self.last_left_bin, self.gain)
        )

    def cut(self, max_depth: int) -> "GrowingTree":
        """Return the tree truncated to ``max_depth`` levels."""
        levels = self.splits_by_level[:max_depth]
        nodes = np.arange(1 + 2 * sum(map(len, levels)))
        first_open = len(nodes) - 2 * len(levels[-1]) if levels else 0
        is_closed = nodes < first_open
        feature, last_left_bin, gain = (
            arr[nodes] * is_closed
            for arr in (self.feature, self.last_left_bin, self.gain)
        )
        left = np.where(is_closed, self.left[nodes], nodes)
        return GrowingTree(
            feature,
            last_left_bin,
            left,
            gain,
            self.totals[:, nodes],
            levels,
            first_open,
        )

    def routes(self, bins: Bins, top_levels: int) -> Routes:
        mask = bins.mask[self.feature] * (self.gain > 0)
        limit = self.last_left_bin << bins.shift[self.feature]
        splits = (bins.word[self.feature], mask, limit.astype(mask.dtype))
        depth = len(self.splits_by_level)
        return Routes(
            *splits, self.left.copy(), depth, min(depth, top_levels), self.first_open
        )


@dataclass(frozen=True)
class SplitRules:
    """Split-finding parameters. Each node splits on the best of ``n_candidates`` randomly sampled features."""

    class_weights: tuple[float, float]
    min_leaf_rows: int
    n_features: int
    n_candidates: int
    seed: int

    def candidates(self, tree_id: int, routes: Routes) -> np.ndarray:
        """Sample candidate feature indices, one row per open node."""
        rng = np.random.default_rng([self.seed, tree_id, routes.depth, 2])
        return np.sort(
            rng.random((routes.n_open, self.n_features)).argsort()[
                :, : self.n_candidates
            ]
        )

    def weight(self, totals: np.ndarray) -> np.ndarray:
        return totals[0] * self.class_weights[0] + totals[1] * self.class_weights[1]

    def mean(self, totals: np.ndarray) -> np.ndarray:
        weight = self.weight(totals)
        return totals[2] / np.where(weight > 0, weight, 1)

    def best_splits(self, histograms: np.ndarray, candidates: np.ndarray) -> Splits:
        """Find the splits that maximise weighted variance reduction, given totals by node, candidate and bin.

        For a binary target, the variance is half the Gini impurity.
        """
        left = histograms.cumsum(axis=3).reshape(3, len(candidates), -1)
        totals = left[:, :, -1:]
        right = totals - left
        left_fraction = self.weight(left) / np.maximum(
            self.weight(totals), np.finfo(float).tiny
        )
        gains = (
            left_fraction
            * (1 - left_fraction)
            * (self.mean(left) - self.mean(right)) ** 2
        )
        gains *= (
            np.minimum(left[0] + left[1], right[0] + right[1]) >= self.min_leaf_rows
        ) & (gains > _MIN_GAIN)
        nodes = np.arange(len(candidates))
        best = gains.argmax(axis=1)
        feature = candidates[nodes, best // MAX_BINS]
        return Splits(
            feature,
            best % MAX_BINS,
            gains[nodes, best],
            totals[:, :, 0],
            left[:, nodes, best],
        )
