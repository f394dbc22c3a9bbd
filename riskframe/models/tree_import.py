"""Convert fitted trees to MLlib models for scoring, stacking and saving, via MLlib's persistence format."""

import json
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession

from riskframe.models.binning import MAX_BINS, Bins
from riskframe.models.splitting import GrowingTree, SplitRules
from riskframe.runtime import temporary_folder, temporary_tables
from riskframe.sources.files import write_bytes


def _assign_node_ids(
    tree: GrowingTree, predictions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's depth-first ID and whether it is a split node.

    As in MLlib, sibling leaves with the same prediction are pruned. Pruned nodes get ID -1.
    """
    subtree_sizes = np.ones(len(tree.left), np.int32)
    for nodes in reversed(tree.splits_by_level):
        left = tree.left[nodes]
        n_descendants = subtree_sizes[left] + subtree_sizes[left + 1]
        subtree_sizes[nodes] += n_descendants * (
            (n_descendants > 2) | (predictions[left] != predictions[left + 1])
        )
    node_ids = np.full_like(subtree_sizes, -1)
    node_ids[0] = 0
    for nodes in tree.splits_by_level:
        nodes = nodes[subtree_sizes[nodes] > 1]
        left = tree.left[nodes]
        node_ids[left] = node_ids[nodes] + 1
        node_ids[left + 1] = node_ids[left] + subtree_sizes[left]
    return node_ids, subtree_sizes > 1


@dataclass(frozen=True)
class Grown:
    """A fitted tree ensemble with per-tree weights."""

    is_forest: bool
    trees: Sequence[GrowingTree]
    weights: Sequence[float]
    rules: SplitRules
    bins: Bins

    @property
    def borders(self) -> np.ndarray:
        return np.array(
            [np.pad(edges, (0, MAX_BINS - len(edges))) for edges in self.bins.borders]
        )

    def cut(self, n_trees: int, max_depth: int) -> "Grown":
        """Return the first ``n_trees`` trees truncated to ``max_depth``. For a forest, this matches a refit."""
        trees = [tree.cut(max_depth) for tree in self.trees[:n_trees]]
        return replace(self, trees=trees, weights=self.weights[:n_trees])

    def served(self) -> list[dict]:
        """Return the trees in ``TreeModel`` format, keeping the feature indices used in training."""
        serving_trees, bin_edges = [], self.borders
        for tree, weight in zip(self.trees, self.weights):
            cover = self.rules.weight(tree.totals)
            if self.is_forest:
                class_totals = tree.totals[:2].T * self.rules.class_weights
                predictions = class_totals.argmax(axis=1)
                values = class_totals[:, 1] / np.where(cover > 0, cover, 1)
            else:
                predictions = self.rules.mean(tree.totals)
                values = 2 * weight * predictions
            node_ids, is_split = _assign_node_ids(tree, predictions)
            left = np.where(is_split, tree.left, np.arange(len(is_split)))
            serving_trees.append(
                {
                    "feature": tree.feature,
                    "threshold": bin_edges[tree.feature, tree.last_left_bin],
                    "left": left,
                    "right": left + is_split,
                    "cover": cover,
                    "value": np.where(is_split | (node_ids < 0), 0.0, values),
                    "depth": len(tree.splits_by_level),
                }
            )
        return serving_trees


# Caches each imported model's source trees for its lifetime, since MLlib only exposes trees by saving them.
FITTED_TREE_CACHE: WeakKeyDictionary[Model, Grown] = WeakKeyDictionary()


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), values
    )


def _to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _build_node_table(
    tree_id: int,
    tree: GrowingTree,
    rules: SplitRules,
    bin_edges: np.ndarray,
    is_classifier: bool,
) -> pa.Table:
    mean = rules.mean(tree.totals)
    if is_classifier:
        impurity_stats = tree.totals[:2].T * rules.class_weights
        predictions = impurity_stats.argmax(axis=1).astype(float)
        impurity = 2 * mean * (1 - mean)
        gain = 2 * tree.gain
    else:
        # Sums of squares are not needed for predictions or gains, so they and the variances are stored as NaN.
        predictions = mean
        impurity = np.full_like(mean, np.nan)
        gain = tree.gain
        impurity_stats = np.column_stack(
            [rules.weight(tree.totals), tree.totals[2], impurity]
        )
    node_ids, is_split = _assign_node_ids(tree, predictions)
    thresholds = bin_edges[tree.feature[is_split], tree.last_left_bin[is_split]]
    nodes = _to_struct_array(
        id=node_ids,
        prediction=predictions,
        impurity=impurity,
        impurityStats=_to_list_array(
            impurity_stats.ravel(), np.full(*impurity_stats.shape)
        ),
        rawCount=tree.totals[:2].sum(axis=0).astype(np.int64),
        gain=np.where(is_split, gain, -1),
        leftChild=np.where(is_split, node_ids[tree.left], -1),
        rightChild=np.where(is_split, node_ids[tree.left + is_split], -1),
        split=_to_struct_array(
            featureIndex=np.where(is_split, tree.feature, -1).astype(np.int32),
            leftCategoriesOrThreshold=_to_list_array(thresholds, is_split),
            numCategories=np.full_like(node_ids, -1),
        ),
    )
    return pa.table(
        {"treeID": np.full_like(node_ids, tree_id), "nodeData": nodes}
    ).filter(node_ids >= 0)


def _build_metadata_json(
    spark: SparkSession, kind: str, uid: str, params: Mapping[str, object], **extra: int
) -> str:
    metadata = {
        "class": f"org.apache.spark.ml.{kind}",
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": uid,
    }
    return json.dumps({**metadata, "paramMap": params, "defaultParamMap": {}, **extra})


def _to_parquet_bytes(table: pa.Table) -> bytes:
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer)
    return buffer.getvalue().to_pybytes()


def import_trees(spark: SparkSession, estimator: Estimator, ensemble: Grown) -> Model:
    """Build an MLlib model from the trees in ``ensemble`` and the parameters of ``estimator``."""
    is_forest = ensemble.is_forest
    trees = ensemble.trees
    rules = ensemble.rules
    bin_edges = ensemble.borders
    model_class = (
        RandomForestClassificationModel if is_forest else GBTClassificationModel
    )
    tree_class_name = (
        "classification.DecisionTreeClassificationModel"
        if is_forest
        else "regression.DecisionTreeRegressionModel"
    )
    nodes = pa.concat_tables(
        _build_node_table(tree_id, tree, rules, bin_edges, is_forest)
        for tree_id, tree in enumerate(trees)
    )
    tree_ids = np.arange(len(trees), dtype=np.int32)
    tree_metadata = [
        _build_metadata_json(spark, tree_class_name, f"{estimator.uid}_{tree_id}", {})
        for tree_id in tree_ids
    ]
    tree_metadata_table = pa.table(
        [tree_ids, tree_metadata, ensemble.weights], ["_1", "_2", "_3"]
    )
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    extra_metadata = {
        "numFeatures": rules.n_features,
        "numClasses": 2,
        "numTrees": len(trees),
    }
    files = {
        "metadata": _build_metadata_json(
            spark,
            f"classification.{model_class.__name__}",
            estimator.uid,
            params,
            **extra_metadata,
        ).encode(),
        "treesMetadata": _to_parquet_bytes(tree_metadata_table),
        "data": _to_parquet_bytes(nodes),
    }
    with temporary_tables(spark):
        temp_dir = temporary_folder(spark, "trees")
        for name, content in files.items():
            write_bytes(spark, posixpath.join(temp_dir, name, "part-00000"), content)
        model = model_class.load(temp_dir)
    FITTED_TREE_CACHE[model] = ensemble
    return model
