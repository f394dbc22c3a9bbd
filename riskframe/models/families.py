"""Specs that define the hyperparameters and MLlib pipeline stages of each model family.

``min_task_rows`` is the row count below which task overhead outweighs the learner's computation.
"""

from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler

from riskframe.loans import LABEL

FEATURES = "_features"
BALANCED_WEIGHT = "_balanced_weight"
POSITIVE_WEIGHT = "_positive_weight"

_SCALED = "_scaled"


@dataclass(frozen=True)
class Forest:
    """A random forest with balanced class weights.

    Its trees are independent, so they are trained concurrently as ``n_groves`` subforests, each on all rows.
    """

    family: ClassVar[str] = "forest"
    n_trees: int = 150
    max_depth: int = 12
    min_leaf_rows: int = 20
    n_groves: int = 4

    def groves(self) -> list["Forest"]:
        """Split this spec into subforests with the same total number of trees."""
        sizes = (
            len(range(start, self.n_trees, self.n_groves))
            for start in range(self.n_groves)
        )
        return [replace(self, n_trees=size, n_groves=1) for size in sizes if size]

    def stages(self, n_features: int, seed: int) -> list[Estimator]:
        classifier = RandomForestClassifier(
            featuresCol=FEATURES,
            labelCol=LABEL,
            weightCol=BALANCED_WEIGHT,
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            seed=seed,
        )
        return [classifier]


@dataclass(frozen=True)
class BoostedSpec:
    """Gradient-boosted trees with logistic loss and up-weighted defaults.

    MLlib does not regularize leaf values, so a large minimum leaf size limits overfitting instead.
    """

    family: ClassVar[str] = "boosted"
    n_trees: int = 200
    max_depth: int = 6
    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    min_leaf_rows: int = 100

    def stages(self, n_features: int, seed: int) -> list[Estimator]:
        classifier = GBTClassifier(
            featuresCol=FEATURES,
            labelCol=LABEL,
            weightCol=POSITIVE_WEIGHT,
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInstancesPerNode=self.min_leaf_rows,
            seed=seed,
        )
        return [classifier]


@dataclass(frozen=True)
class LinearSpec:
    """Logistic regression with an elastic-net penalty and balanced class weights."""

    family: ClassVar[str] = "linear"
    min_task_rows: ClassVar[int] = 50_000
    penalty: float = 0.001
    l1_share: float = 0.0

    def stages(self, n_features: int, seed: int) -> list[Estimator]:
        classifier = LogisticRegression(
            featuresCol=FEATURES,
            labelCol=LABEL,
            weightCol=BALANCED_WEIGHT,
            regParam=self.penalty,
            elasticNetParam=self.l1_share,
        )
        return [classifier]


@dataclass(frozen=True)
class NeuralSpec:
    """A small feed-forward network. It does not support sample weights, so classes are balanced by oversampling."""

    family: ClassVar[str] = "neural"
    min_task_rows: ClassVar[int] = 15_000
    hidden_layers: tuple[int, ...] = (8,)
    iterations: int = 30

    def stages(self, n_features: int, seed: int) -> list[Estimator]:
        classifier = MultilayerPerceptronClassifier(
            featuresCol=_SCALED,
            labelCol=LABEL,
            layers=[n_features, *self.hidden_layers, 2],
            maxIter=self.iterations,
            seed=seed,
        )
        return [
            StandardScaler(inputCol=FEATURES, outputCol=_SCALED, withMean=True),
            classifier,
        ]


ModelSpec = Forest | BoostedSpec | LinearSpec | NeuralSpec
