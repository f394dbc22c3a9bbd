"""Tree ensembles for serving, stored as a table with one row per tree."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

FOREST, BOOSTED = "forest", "boosted"

# Every task needs the whole model. This many nodes take about 250 MB.
MAX_NODES = 5_000_000


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble: a forest that averages probabilities, or boosted trees that sum log-odds.

    ``features`` holds the sorted names of all features used in a split.
    """

    name: str
    features: tuple[str, ...]
    trees: tuple[dict, ...]

    @property
    def is_boosted(self) -> bool:
        return self.name == BOOSTED

    @property
    def divisor(self) -> int:
        """The divisor that converts the sum of the tree outputs to the model output."""
        return 1 if self.is_boosted else len(self.trees)

    @property
    def base_value(self) -> float:
        """The expected model output when no feature values are known."""
        means = (
            tree["value"] @ tree["cover"] / tree["cover"][0] for tree in self.trees
        )
        return float(sum(means)) / self.divisor


def load_tree_models(model_trees: DataFrame, names: Sequence[str]) -> list[TreeModel]:
    """Load the named models after checking that they exist and are small enough to broadcast."""
    selected_trees = model_trees.where(col("model_name").isin(*names))
    node_counts = dict(
        selected_trees.groupBy("model_name").agg(F.sum(size("nodes"))).collect()
    )
    for name in names:
        if name not in node_counts:
            raise ValueError(f"No saved model is named {name!r}")
        if node_counts[name] > MAX_NODES:
            raise ValueError(f"Model {name!r} has more than {MAX_NODES:,} nodes")
    table = (
        selected_trees.select("model_name", "tree_id", "nodes")
        .toArrow()
        .sort_by("tree_id")
    )
    model_names = table["model_name"].to_pylist()
    return [
        pack_model(
            name,
            [
                tree.values
                for tree, model_name in zip(table["nodes"], model_names)
                if model_name == name
            ],
        )
        for name in names
    ]


def load_tree_model(model_trees: DataFrame, name: str = FOREST) -> TreeModel:
    return load_tree_models(model_trees, [name])[0]


def pack_model(name: str, trees: Sequence[pa.StructArray]) -> TreeModel:
    """Build a model from the stored nodes of its trees."""
    split_features = {
        feature
        for nodes in trees
        for feature in nodes.field("split_feature").unique().to_pylist()
    }
    features = tuple(sorted(split_features - {None}))
    feature_index = {feature: i for i, feature in enumerate(features)}
    return TreeModel(
        name, features, tuple(_pack_tree(nodes, feature_index) for nodes in trees)
    )


def _pack_tree(nodes: pa.StructArray, feature_index: dict[str, int]) -> dict:
    def fill_nulls(field: str, default: int) -> np.ndarray:
        return nodes.field(field).fill_null(default).to_numpy()

    left = fill_nulls("left_child", -1)
    right = fill_nulls("right_child", -1)
    is_split = left >= 0
    node_ids = np.arange(len(nodes))
    depth, level = 0, node_ids[:1]
    while (splits := level[is_split[level]]).size:
        depth = depth + 1
        level = np.concatenate([left[splits], right[splits]])
    return {
        "feature": np.array(
            [
                feature_index.get(name, 0)
                for name in nodes.field("split_feature").to_pylist()
            ]
        ),
        "threshold": fill_nulls("threshold", 0),
        "left": np.where(is_split, left, node_ids),
        "right": np.where(is_split, right, node_ids),
        "cover": fill_nulls("cover", 0),
        "value": np.where(is_split, 0.0, fill_nulls("leaf_value", 0)),
        "depth": depth,
    }
