"""Load and score models stored as one table row per component: a tree or a logistic unit."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from riskframe.functions import tree_math
from riskframe.runtime import materialize
from riskframe.sources.tree_models import BOOSTED, FOREST, TreeModel, pack_model

_INTERCEPT, _OUTPUT_UNIT = "intercept", "output"


def load_model_components(
    paths: DataFrame, model_tables: Sequence[DataFrame]
) -> DataFrame:
    """Load the components needed to score each model_path, with that path in the ``owner`` column.

    Each model is loaded from the first of ``model_tables`` that contains it. Any base models it references
    are loaded from the same table.
    """
    components = reduce(
        DataFrame.unionByName,
        (df.withColumn("shelf", lit(i)) for i, df in enumerate(model_tables)),
    )
    matched = components.join(paths.select("model_path").distinct(), "model_path")
    first_source = F.min("shelf").over(Window.partitionBy("model_path"))
    selected = (
        matched.withColumn("is_first", col("shelf") == first_source)
        .where("is_first")
        .drop("is_first")
    )
    selected = materialize(selected.withColumn("owner", col("model_path")), "pieces")
    inputs = selected.select(
        "owner", "shelf", explode("weights.input_name").alias("model_path")
    ).distinct()
    base_models = components.join(
        inputs.where("model_path != owner"), ["shelf", "model_path"]
    )
    return selected.unionByName(materialize(base_models, "pieces")).drop("shelf")


def _sigmoid(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


@dataclass(frozen=True)
class ModelScorer:
    """Apply one owner's model components to a ``batch`` of shape (features, applications)."""

    pieces: pa.Table
    names: Sequence[str]
    batch: np.ndarray

    def probabilities(self, path: str) -> np.ndarray:
        if (model := self._tree_model(path)) is None:
            return self._unit(path, _OUTPUT_UNIT)
        inputs = self._inputs(model)
        output = (
            sum(tree_math.leaf_values(tree, inputs) for tree in model.trees)
            / model.divisor
        )
        return _sigmoid(output) if model.is_boosted else output

    def contributions(self, path: str) -> tuple[Sequence[str], np.ndarray]:
        """Return a tree model's split features and their Shapley values. Both are empty for other models."""
        if (model := self._tree_model(path)) is None:
            return (), self.batch[:0]
        inputs, lookup_tables = self._inputs(model), {}
        totals = np.zeros_like(inputs)
        for tree in model.trees:
            tree_math.add_shapley_values(tree, inputs, totals, lookup_tables)
        return model.features, totals / model.divisor

    def _pieces(self, path: str) -> pa.Table:
        return self.pieces.filter(pc.equal(self.pieces["model_path"], path)).sort_by(
            "piece_id"
        )

    def _tree_model(self, path: str) -> TreeModel | None:
        components = self._pieces(path)
        family = components["family"][0].as_py()
        return (
            pack_model(family, [t.values for t in components["nodes"]])
            if family in (FOREST, BOOSTED)
            else None
        )

    def _inputs(self, model: TreeModel) -> np.ndarray:
        return self.batch[[self.names.index(feature) for feature in model.features]]

    def _unit(self, path: str, name: str) -> np.ndarray:
        components = self._pieces(path)
        units = dict(zip(components["piece_name"].to_pylist(), components["weights"]))
        logit = np.zeros(self.batch.shape[1])
        for term in units[name].as_py():
            source = term["input_name"]
            if source == _INTERCEPT:
                logit += term["weight"]
            elif source in self.names:
                logit += term["weight"] * self.batch[self.names.index(source)]
            else:
                logit += term["weight"] * (
                    self._unit(path, source)
                    if source in units
                    else self.probabilities(source)
                )
        return _sigmoid(logit)
