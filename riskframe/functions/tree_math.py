"""Vectorized decision tree predictions and Shapley values in NumPy.

A tree is a dict of arrays indexed by node, root first: ``feature`` (a row index into the batch),
``threshold``, ``left``, ``right``, ``cover`` and ``value``. A leaf's child indices point to itself.
A batch has shape (n_features, n_samples), with one sample per loan application and NaN for null.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np

# The features on a path must fit in a single integer bitmask.
MAX_PATH_FEATURES = 62

_GAUSS_LEGENDRE = [
    np.polynomial.legendre.leggauss(n + 1) for n in range(MAX_PATH_FEATURES // 2 + 1)
]

# Together these limits keep each task's lookup table cache under 64 MB.
_MAX_CACHED_TABLES = 8192
_MAX_CACHED_TABLE_SIZE = 1024

# A subtree lookup table is only worth building with at least this many samples per bit pattern.
_MIN_LOOKUPS_PER_PATTERN = 4
_MAX_SUBTREE_BITS = 16

# A path through the top levels uses one bit per branch and must fit in a byte.
_TOP_LEVELS = 8

# Evaluating this many splits on all samples costs as much as one level of per-sample node lookups.
_SPLITS_PER_LOOKUP = 12

# Each split result takes one bit, so this caps their memory at 1 KB per sample.
_MAX_TOP_SPLITS = 8192


def _walk(tree: dict, batch: np.ndarray, node: np.ndarray, n_levels: int) -> np.ndarray:
    """Advance each sample's ``node`` by ``n_levels`` levels in place and return the resulting node values."""
    sample_indices = np.arange(batch.shape[1])
    values = batch.ravel()
    feature_offsets = tree["feature"] * len(sample_indices)
    children = np.column_stack([tree["right"], tree["left"]])
    indices = np.empty_like(sample_indices)
    for _ in range(n_levels):
        feature_offsets.take(node, mode="clip", out=indices)
        indices += sample_indices
        goes_left = values.take(indices, mode="clip") <= tree["threshold"].take(
            node, mode="clip"
        )
        np.add(node, node, out=indices)
        indices += goes_left
        children.take(indices, mode="clip", out=node)
    return tree["value"].take(node)


def leaf_values(tree: dict, batch: np.ndarray) -> np.ndarray:
    """Return the leaf value for each sample. Nulls take the right branch."""
    if not tree["depth"]:
        return np.full(batch.shape[1], tree["value"][0])
    start_nodes = np.where(
        batch[tree["feature"][0]] <= tree["threshold"][0],
        tree["left"][0],
        tree["right"][0],
    )
    return _walk(tree, batch, start_nodes, tree["depth"] - 1)


def follow_paths(split_masks: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each sample's path through up to eight levels, and a bitmask of the samples on each path.

    Bit n of a path encodes the branch taken at level n. ``split_masks`` is ordered by level and path prefix,
    and each mask marks the samples that would take the right branch.
    """
    paths = np.zeros(n_rows, np.uint8)
    path_masks = np.empty((len(split_masks) + 1, split_masks.shape[1]), np.uint8)
    path_masks[0] = 0xFF
    for level in range(len(split_masks).bit_length()):
        width = 2**level
        right = np.bitwise_and(
            path_masks[:width],
            split_masks[width - 1 : 2 * width - 1],
            out=path_masks[width : 2 * width],
        )
        path_masks[:width] ^= right
        paths += np.unpackbits(np.bitwise_or.reduce(right), count=n_rows) * width
    return paths, path_masks


def _nodes_by_path(tree: dict) -> list[np.ndarray]:
    levels = [np.zeros(1, tree["left"].dtype)]
    for _ in range(min(tree["depth"], _TOP_LEVELS)):
        levels.append(
            np.concatenate([tree["left"][levels[-1]], tree["right"][levels[-1]]])
        )
    return levels


def build_ensemble(trees: Sequence[dict]) -> dict:
    """Build an ensemble from ``trees``, deduplicating the splits in their top levels.

    ``splits`` holds the distinct splits, ``places`` holds each tree's indices into them, and ``ends`` maps
    each path through the top levels to the node it reaches. Levels are included until one adds so many new
    splits that per-sample lookups are cheaper.
    """
    path_nodes = [_nodes_by_path(tree) for tree in trees]
    split_to_index = {}
    split_indices = [[] for _ in trees]
    for level in range(_TOP_LEVELS):
        splits = {
            i: list(
                zip(
                    *(
                        tree[key][path_nodes[i][level]].tolist()
                        for key in ("feature", "threshold")
                    )
                )
            )
            for i, tree in enumerate(trees)
            if tree["depth"] > level
        }
        n_new_splits = len(set().union(*splits.values()) - split_to_index.keys())
        if n_new_splits > min(
            _SPLITS_PER_LOOKUP * len(splits), _MAX_TOP_SPLITS - len(split_to_index)
        ):
            break
        for i, tree_splits in splits.items():
            split_indices[i] += [
                split_to_index.setdefault(split, len(split_to_index))
                for split in tree_splits
            ]
    return {
        "trees": trees,
        "splits": list(split_to_index),
        "places": [np.array(indices, np.intp) for indices in split_indices],
        "ends": [
            levels[len(indices).bit_length()]
            for levels, indices in zip(path_nodes, split_indices)
        ],
    }


def leaf_values_by_tree(model: dict, batch: np.ndarray) -> Iterator[np.ndarray]:
    """Yield ``leaf_values`` for each tree in a ``build_ensemble`` model, evaluating shared top splits once."""
    n_rows = batch.shape[1]
    split_masks = np.empty((len(model["splits"]), (n_rows + 7) // 8), np.uint8)
    for mask, (feature, threshold) in zip(split_masks, model["splits"]):
        np.invert(np.packbits(batch[feature] <= threshold), out=mask)
    for tree, split_indices, end_nodes in zip(
        model["trees"], model["places"], model["ends"]
    ):
        paths, _ = follow_paths(split_masks.take(split_indices, axis=0), n_rows)
        if remaining_levels := tree["depth"] - len(split_indices).bit_length():
            yield _walk(
                tree, batch, end_nodes.take(paths, mode="clip"), remaining_levels
            )
        else:
            yield tree["value"][end_nodes].take(paths, mode="clip")


def add_shapley_values(
    tree: dict, batch: np.ndarray, shap_values: np.ndarray, tables: dict
) -> None:
    """Add the exact Shapley values for ``tree`` to ``shap_values``, which has the same shape as the batch.

    A leaf's contribution depends only on which features of a sample fail the split conditions on its path.
    Each mismatch pattern is computed once and then looked up (Yang, "Fast TreeSHAP", 2021). ``tables`` is an
    initially empty cache that reuses the lookup tables of short paths across batches. For large batches, all
    leaves of a small subtree share one lookup, keyed by the mismatch pattern and the subtree's split results.
    """
    node_features, left, right = (
        tree[name].tolist() for name in ("feature", "left", "right")
    )
    cover = tree["cover"]

    def get_subtree_splits(node: int) -> list[int]:
        """Return the subtree's split nodes, stopping early once the count exceeds ``_MAX_SUBTREE_BITS``."""
        splits = [node]
        for split in splits:
            if len(splits) > _MAX_SUBTREE_BITS:
                break
            splits += [
                child for child in (left[split], right[split]) if left[child] != child
            ]
        return splits

    def visit(
        node: int,
        strays: np.ndarray,
        path: dict,
        goes_left: Callable,
        acc: np.ndarray | dict,
    ) -> None:
        """Accumulate the Shapley values of the subtree rooted at ``node`` into ``acc``.

        ``strays`` holds each sample's mismatch bitmask. ``path`` maps each feature to its bit in that mask
        and the fraction of cover that follows the path at its splits.
        """
        if left[node] == node:
            table, indices = _lookup_table(
                tuple(fraction for _, fraction in path.values()), strays, tables
            )
            for feature, values in zip(path, table * tree["value"][node]):
                acc[feature] += values.take(indices)
            return
        bits = {
            split: 1 << offset
            for offset, split in enumerate(get_subtree_splits(node), start=len(path))
        }
        n_patterns = 1 << len(path) + len(bits)
        if n_patterns <= min(
            len(strays) // _MIN_LOOKUPS_PER_PATTERN, 1 << _MAX_SUBTREE_BITS
        ):
            patterns = np.arange(n_patterns)
            table = defaultdict(float)
            visit(
                node,
                patterns & (bits[node] - 1),
                path,
                lambda split: patterns & bits[split] > 0,
                table,
            )
            indices = strays + sum(
                goes_left(split) * np.uint16(bit) for split, bit in bits.items()
            )
            for feature, values in table.items():
                acc[feature] += values.take(indices)
            return
        bit, fraction = path.get(node_features[node], (1 << len(path), 1.0))
        left_bits = goes_left(node) * bit
        for child, mismatch_bits in (
            (left[node], left_bits ^ bit),
            (right[node], left_bits),
        ):
            child_path = {
                **path,
                node_features[node]: (bit, fraction * cover[child] / cover[node]),
            }
            visit(child, strays | mismatch_bits, child_path, goes_left, acc)

    def batch_goes_left(split: int) -> np.ndarray:
        return batch[node_features[split]] <= tree["threshold"][split]

    visit(0, np.zeros(batch.shape[1], dtype=np.int64), {}, batch_goes_left, shap_values)


def _lookup_table(
    shares: tuple[float, ...], strays: np.ndarray, tables: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return a lookup table of ``_path_shapley_values`` and each sample's column index into it."""
    n_patterns = 1 << len(shares)
    if shares in tables:
        return tables[shares], strays
    if n_patterns > len(strays):
        patterns, indices = np.unique(strays, return_inverse=True)
        return _path_shapley_values(shares, patterns), indices
    table = _build_shapley_table(shares)
    if len(tables) < _MAX_CACHED_TABLES and table.size <= _MAX_CACHED_TABLE_SIZE:
        tables[shares] = table
    return table, strays


def _path_shapley_values(shares: tuple[float, ...], patterns: np.ndarray) -> np.ndarray:
    """Compute each path feature's Shapley value per mismatch pattern, assuming a leaf value of 1.

    The value is the feature's marginal effect averaged over t in [0, 1], where every other feature is known
    with probability t (Owen, "Multilinear Extensions of Games", 1972). The effect is a polynomial in t of
    degree less than the number of path features, so Gauss-Legendre quadrature integrates it exactly.
    """
    points, weights = _GAUSS_LEGENDRE[len(shares) // 2]
    return np.einsum(
        "t,ftp->fp", weights / 2, _marginal_effects(shares, patterns, points)[1]
    )


def _build_shapley_table(shares: tuple[float, ...]) -> np.ndarray:
    """Compute ``_path_shapley_values`` for every pattern.

    The computation factorizes over the two halves of the path, each of which has far fewer patterns.
    """
    points, weights = _GAUSS_LEGENDRE[len(shares) // 2]
    halves = shares[: len(shares) // 2], shares[len(shares) // 2 :]
    (low_prob, low_effects), (high_prob, high_effects) = (
        _marginal_effects(half, np.arange(1 << len(half)), points) for half in halves
    )
    parts = (high_prob.T * (weights / 2)) @ low_effects, high_effects.mT @ (
        low_prob.T * (weights / 2)
    ).T
    return np.concatenate(parts).reshape(len(shares), 1 << len(shares))


def _marginal_effects(
    shares: tuple[float, ...], patterns: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the path probability and each feature's marginal effect on it, per quadrature point and pattern."""
    t = (points[:, None] + 1) / 2
    cover_fraction = np.array(shares)[:, None, None]
    prob_delta = (
        1 - ((patterns >> np.arange(len(shares))[:, None, None]) & 1) - cover_fraction
    )
    feature_prob = cover_fraction + t * prob_delta
    path_prob = feature_prob.prod(axis=0)
    return path_prob, prob_delta * (path_prob / feature_prob)
