"""Score multiple fitted models in a single pass over Arrow batches.

Chaining MLlib models would convert each row's feature vector once per model. Batches have shape
(n_features, n_loans).
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from riskframe.functions import tree_math
from riskframe.runtime import ship_library
from riskframe.sources.tree_models import TreeModel

if TYPE_CHECKING:
    from pyspark.ml.classification import (
        LogisticRegressionModel,
        MultilayerPerceptronClassificationModel,
    )
    from pyspark.ml.feature import StandardScalerModel

Scorer = Callable[[np.ndarray], np.ndarray]

# A weight matrix of shape (n_inputs, n_outputs) and its intercepts.
_Layer = tuple[np.ndarray, np.ndarray]


def _logistic(margins: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))


def _compute_margins(layer: _Layer, batch: np.ndarray) -> np.ndarray:
    """Accumulate margins one input at a time, as matmul rounding would depend on a loan's position in the batch."""
    weights, intercepts = layer
    sums = np.zeros((len(intercepts), batch.shape[1]))
    for input_weights, values in zip(weights, batch, strict=True):
        sums += input_weights[:, None] * values
    return sums + intercepts[:, None]


def _score_trees(
    model: TreeModel, ensemble: dict, features: Sequence[int] | slice, batch: np.ndarray
) -> np.ndarray:
    output = (
        sum(tree_math.leaf_values_by_tree(ensemble, batch[features])) / model.divisor
    )
    return _logistic(output) if model.is_boosted else output


def _score_linear(layer: _Layer, batch: np.ndarray) -> np.ndarray:
    return _logistic(_compute_margins(layer, batch)[0])


def _score_neural(
    means: np.ndarray, scales: np.ndarray, layers: Sequence[_Layer], batch: np.ndarray
) -> np.ndarray:
    activations = (batch - means[:, None]) * scales[:, None]
    for layer in layers[:-1]:
        activations = _logistic(_compute_margins(layer, activations))
    paid_logit, default_logit = _compute_margins(layers[-1], activations)
    return _logistic(default_logit - paid_logit)


def _score_stack(
    members: Sequence[Scorer], combiner: Scorer, batch: np.ndarray
) -> np.ndarray:
    base_scores = np.vstack([member(batch) for member in members])
    return np.vstack([base_scores, combiner(base_scores)])


def make_tree_scorer(model: TreeModel, feature_names: Sequence[str]) -> Scorer:
    """Build a tree ensemble scorer for batches whose rows correspond to ``feature_names``."""
    features = (
        slice(None)
        if model.features == feature_names
        else list(map(feature_names.index, model.features))
    )
    return partial(_score_trees, model, tree_math.build_ensemble(model.trees), features)


def make_linear_scorer(model: "LogisticRegressionModel") -> Scorer:
    return partial(
        _score_linear,
        (model.coefficients.toArray()[:, None], np.array([model.intercept])),
    )


def make_neural_scorer(
    scaler: "StandardScalerModel", network: "MultilayerPerceptronClassificationModel"
) -> Scorer:
    stddevs = scaler.std.toArray()
    remaining = network.weights.toArray()
    layers = []
    for n_in, n_out in pairwise(network.getLayers()):
        weights, intercepts, remaining = np.split(
            remaining, [n_in * n_out, (n_in + 1) * n_out]
        )
        layers.append((weights.reshape(n_in, n_out), intercepts))
    return partial(
        _score_neural,
        scaler.mean.toArray(),
        1 / np.where(stddevs == 0, np.inf, stddevs),
        layers,
    )


def make_stack_scorer(members: Sequence[Scorer], combiner: Scorer) -> Scorer:
    """Build a scorer that returns one row per base model, followed by the meta-model's row."""
    return partial(_score_stack, members, combiner)


def probabilities(
    spark: SparkSession, features: Column, scorers: Sequence[Scorer]
) -> Column:
    """Apply all ``scorers`` to the ``features`` array column and return their outputs as one array column."""
    ship_library(spark)
    broadcast_scorers = spark.sparkContext.broadcast(scorers)

    @arrow_udf("array<double>")
    def score(vectors: pa.Array) -> pa.Array:
        batch = (
            vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(vectors), -1)
            .T.copy()
        )
        scores = np.vstack([scorer(batch) for scorer in broadcast_scorers.value])
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1, dtype=np.int32) * len(scores), scores.T.ravel()
        )

    # Mark the UDF as nondeterministic so that filter pushdown does not evaluate it twice.
    return score.asNondeterministic()(features)
