"""A fitted model together with the feature layout that it was trained on."""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark import SparkContext
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

from riskframe.functions.columns import column, with_columns_no_pushdown
from riskframe.models import batch_scoring
from riskframe.models.families import (
    FEATURES,
    BoostedSpec,
    Forest,
    LinearSpec,
    NeuralSpec,
)
from riskframe.models.tree_export import STAGES_FOLDER, export_trees
from riskframe.models.tree_import import FITTED_TREE_CACHE, Grown
from riskframe.operators.encoding import FeatureLayout, feature_array
from riskframe.operators.tree_scoring import predict_probability_from_array
from riskframe.runtime import create_local_dataframe, temporary_folder, temporary_tables
from riskframe.sources.tables import read_report, write_report
from riskframe.sources.tree_models import TreeModel, load_tree_model

PROBABILITIES = "_probabilities"
MEMBER_PREFIX = "_member_"
STACKED = "stacked"

# MLlib deserialises a model object by object in every task. Above this node count, broadcast arrays instead.
MAX_TASK_NODES = 50_000

# MLlib also traverses trees row by row, which is several times slower than batch scoring above this tree count.
MAX_TASK_TREES = 100

_VALUES = "_values"
_MANIFEST_FOLDER = "manifest"
_MANIFEST_SCHEMA = "family string, features array<string>, odds_factor double"


def with_feature_vector(rows: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Assemble the features into an MLlib vector column."""
    return rows.withColumn(
        FEATURES, array_to_vector(feature_array(rows, layout.names, absent=0.0))
    )


def configure_probability_output(
    classifier: Transformer, output_col: str = PROBABILITIES
) -> Transformer:
    """Configure a fitted classifier to output only its probability column, so several can be chained.

    Also drop its training summary, which would be sent to every scoring task along with the SparkSession.
    A session cannot be serialised once any of its queries has used an ``Observation``.
    """
    if getattr(classifier, "hasSummary", False):
        classifier._java_obj.setSummary(SparkContext._jvm.scala.Option.empty())
    return (
        classifier.setRawPredictionCol("")
        .setPredictionCol("")
        .setProbabilityCol(output_col)
    )


def build_serving_tree_model(
    ensembles: Sequence[Grown], layout: FeatureLayout
) -> TreeModel:
    """Combine all trees in ``ensembles`` into one array-based model, with features indexed in ``layout`` order."""
    family = Forest.family if ensembles[0].is_forest else BoostedSpec.family
    return TreeModel(
        family,
        layout.names,
        tuple(tree for ensemble in ensembles for tree in ensemble.served()),
    )


def opinions(spark: SparkSession, models: Sequence["RiskModel"]) -> Column:
    """Return an array column of each model's predicted probability, before any odds factor is applied.

    Requires the feature vector column. A stacked model emits its base models' probabilities, then its own.
    """
    return batch_scoring.probabilities(
        spark, vector_to_array(col(FEATURES)), [model.scorer for model in models]
    )


@dataclass(frozen=True)
class RiskModel:
    """A common interface for fitted models of any family.

    ``odds_factor`` multiplies the predicted odds and can be used to correct for class balancing.
    """

    family: str
    layout: FeatureLayout
    fitted: PipelineModel
    odds_factor: float = 1.0

    @classmethod
    def of_groves(cls, subforests: Sequence["RiskModel"]) -> "RiskModel":
        """Merge ``subforests`` into a single forest."""
        stages = [
            configure_probability_output(
                subforest.fitted.stages[-1], f"{PROBABILITIES}_{i}"
            )
            for i, subforest in enumerate(subforests)
        ]
        return replace(subforests[0], fitted=PipelineModel(stages))

    def _voters(self) -> list[tuple[Transformer, int]]:
        """Return the (classifier, weight) pairs whose weighted mean gives the model's prediction."""
        if self.family == Forest.family:
            return [
                (subforest, subforest.getNumTrees) for subforest in self.fitted.stages
            ]
        return [(self.fitted.stages[-1], 1)]

    @cached_property
    def _is_large(self) -> bool:
        """Whether this is a tree ensemble with too many nodes or trees for MLlib to score efficiently."""
        return self.family in (Forest.family, BoostedSpec.family) and (
            sum(stage.totalNumNodes for stage in self.fitted.stages) > MAX_TASK_NODES
            or sum(stage.getNumTrees for stage in self.fitted.stages) > MAX_TASK_TREES
        )

    @cached_property
    def trees(self) -> TreeModel:
        """The trees of a forest or boosted model as arrays, without the odds factor."""
        if all(stage in FITTED_TREE_CACHE for stage in self.fitted.stages):
            return build_serving_tree_model(
                [FITTED_TREE_CACHE[stage] for stage in self.fitted.stages], self.layout
            )
        spark = SparkSession.active()
        with temporary_tables(spark):
            temp_dir = temporary_folder(spark, self.family)
            self.save(spark, temp_dir)
            return load_tree_model(
                export_trees(spark, replace(self, odds_factor=1.0), temp_dir),
                self.family,
            )

    @cached_property
    def members(self) -> list["RiskModel"]:
        """The base models of a stacked ensemble. Empty for other families."""
        members, stages = [], []
        for stage in self.fitted.stages if self.family == STACKED else ():
            stages.append(stage)
            if stage.hasParam("probabilityCol") and (
                name := stage.getProbabilityCol()
            ).startswith(MEMBER_PREFIX):
                members.append(
                    RiskModel(
                        name.removeprefix(MEMBER_PREFIX),
                        self.layout,
                        PipelineModel(stages),
                    )
                )
                stages = []
        return members

    @cached_property
    def scorer(self) -> batch_scoring.Scorer:
        """The model's batch scoring function, without the odds factor."""
        stages = self.fitted.stages
        if self.family == STACKED:
            meta_scorer = batch_scoring.make_linear_scorer(stages[-1])
            return batch_scoring.make_stack_scorer(
                [member.scorer for member in self.members], meta_scorer
            )
        if self.family == LinearSpec.family:
            return batch_scoring.make_linear_scorer(*stages)
        if self.family == NeuralSpec.family:
            return batch_scoring.make_neural_scorer(*stages)
        return batch_scoring.make_tree_scorer(self.trees, self.layout.names)

    def _rescaled(self, p: Column) -> Column:
        return (
            p
            if self.odds_factor == 1.0
            else p * self.odds_factor / (p * self.odds_factor + (1 - p))
        )

    def tree_inputs(self, rows: DataFrame) -> tuple[DataFrame, Column]:
        """Return ``rows``, possibly with a temporary column, and the feature array expected by ``trees``."""
        features = self.trees.features
        if FEATURES not in rows.columns:
            return rows, feature_array(rows, features, absent=0.0)
        if features == self.layout.names:
            return rows, vector_to_array(col(FEATURES))
        feature_cols = (
            col(_VALUES)[self.layout.names.index(feature)] for feature in features
        )
        return with_columns_no_pushdown(
            rows, {_VALUES: vector_to_array(col(FEATURES))}
        ), array(*feature_cols).cast("array<double>")

    def _score_in_batches(self, rows: DataFrame, output_col: str) -> DataFrame:
        input_df, features = self.tree_inputs(rows)
        scored_df = input_df.withColumn(
            PROBABILITIES,
            predict_probability_from_array(rows.sparkSession, features, self.trees),
        )
        return scored_df.select(
            *map(column, rows.columns),
            self._rescaled(col(PROBABILITIES)).alias(output_col),
        )

    def score(self, rows: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the probability of default and, for a stacked ensemble, a ``p_<family>`` column per base model.

        If ``rows`` has no feature vector, one is assembled with missing features set to 0.
        """
        if self._is_large:
            return self._score_in_batches(rows, output_col)
        vectors_df = (
            rows if FEATURES in rows.columns else with_feature_vector(rows, self.layout)
        )
        if self.members:
            scored_df = vectors_df.withColumn(
                PROBABILITIES, opinions(rows.sparkSession, [self])
            )
            probs = col(PROBABILITIES)
            member_cols = [
                probs[i].alias(f"p_{member.family}")
                for i, member in enumerate(self.members)
            ]
            return scored_df.select(
                *map(column, rows.columns),
                *member_cols,
                self._rescaled(probs[len(member_cols)]).alias(output_col),
            )
        scored_df = self.fitted.transform(vectors_df)
        weighted_models = self._voters()
        weighted_probs = (
            vector_to_array(col(model.getProbabilityCol()))[1] * weight
            for model, weight in weighted_models
        )
        p = sum(weighted_probs) / sum(weight for _, weight in weighted_models)
        return scored_df.select(
            *map(column, rows.columns), self._rescaled(p).alias(output_col)
        )

    def importances(self, spark: SparkSession, top: int) -> DataFrame:
        """Return the ``top`` features by gain-based importance. The result is empty for non-tree models."""
        importances = []
        if self.family in (Forest.family, BoostedSpec.family):
            gains = sum(
                model.featureImportances.toArray() * weight
                for model, weight in self._voters()
            )
            importances = zip(self.layout.names, (gains / (gains.sum() or 1)).tolist())
        ranked = sorted(importances, key=lambda entry: (-entry[1], entry[0]))[:top]
        rows = [
            (
                rank,
                feature,
                importance,
                importance / ranked[0][1] if ranked[0][1] else None,
            )
            for rank, (feature, importance) in enumerate(ranked, start=1)
        ]
        schema = (
            "place int, feature string, importance double, scaled_importance double"
        )
        return create_local_dataframe(spark, rows, schema)

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model. The manifest is written last, so a partially written model cannot be loaded."""
        self.fitted.write().overwrite().save(posixpath.join(location, STAGES_FOLDER))
        manifest = (self.family, list(self.layout.names), self.odds_factor)
        write_report(
            create_local_dataframe(spark, [manifest], _MANIFEST_SCHEMA),
            posixpath.join(location, _MANIFEST_FOLDER),
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "RiskModel":
        manifest_df = read_report(
            spark, posixpath.join(location, _MANIFEST_FOLDER), _MANIFEST_SCHEMA
        )
        family, features, odds_factor = manifest_df.first()
        pipeline_model = PipelineModel.load(posixpath.join(location, STAGES_FOLDER))
        return cls(family, FeatureLayout(tuple(features)), pipeline_model, odds_factor)
