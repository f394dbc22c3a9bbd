"""Stacked ensembles that combine base models with a logistic regression meta-learner."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskframe.loans import LABEL
from riskframe.models.families import BoostedSpec, Forest, LinearSpec, ModelSpec
from riskframe.models.fitting import Examples, assign_fold
from riskframe.models.risk_model import (
    MEMBER_PREFIX,
    STACKED,
    RiskModel,
    opinions,
    configure_probability_output,
)
from riskframe.models.tree_import import FITTED_TREE_CACHE
from riskframe.runtime import materialize, run_concurrently

BASE_MODEL_SPECS: tuple[ModelSpec, ...] = (
    Forest(n_trees=50, max_depth=8),
    BoostedSpec(n_trees=30, max_depth=3, learning_rate=0.25),
    LinearSpec(penalty=0.01),
)

_BOTH_CLASSES = "_both_classes"
_OPINIONS = "_opinions"

# Base model predictions are highly correlated, so light regularisation keeps their weights from offsetting each other.
_META_LEARNER_PENALTY = 0.001


def _base_stages(models: Sequence[RiskModel]) -> list[Transformer]:
    """Build the pipeline stages that output a vector of each base model's probability of default."""
    probability_cols = [MEMBER_PREFIX + model.family for model in models]
    stages = []
    for probability_col, model in zip(probability_cols, models):
        *preprocessing_stages, classifier = model.fitted.stages
        stages += [
            *preprocessing_stages,
            configure_probability_output(classifier.copy(), probability_col),
        ]
        if classifier in FITTED_TREE_CACHE:
            FITTED_TREE_CACHE[stages[-1]] = FITTED_TREE_CACHE[classifier]
    positive_class_indices = list(range(1, 2 * len(models), 2))
    return [
        *stages,
        VectorAssembler(inputCols=probability_cols, outputCol=_BOTH_CLASSES),
        VectorSlicer(
            inputCol=_BOTH_CLASSES, outputCol=_OPINIONS, indices=positive_class_indices
        ),
    ]


def _predict_meta_features(df: DataFrame, models: Sequence[RiskModel]) -> DataFrame:
    scored_df = df.select(LABEL, opinions(df.sparkSession, models).alias(_OPINIONS))
    return scored_df.withColumn(_OPINIONS, array_to_vector(col(_OPINIONS)))


def _fit_meta_learner(
    models: Sequence[RiskModel], meta_features_df: DataFrame
) -> RiskModel:
    estimator = LogisticRegression(
        featuresCol=_OPINIONS, labelCol=LABEL, regParam=_META_LEARNER_PENALTY
    )
    meta_model = configure_probability_output(
        estimator.fit(materialize(meta_features_df, "opinions"))
    )
    return RiskModel(
        STACKED, models[0].layout, PipelineModel([*_base_stages(models), meta_model])
    )


def fit_stack(
    examples: Examples, specs: Sequence[ModelSpec] = BASE_MODEL_SPECS, n_folds: int = 3
) -> RiskModel:
    """Fit base models of different families and a meta-learner, returning a single persistable model.

    The meta-learner is trained only on out-of-fold predictions.
    """
    fold = assign_fold(n_folds, examples.seed)
    train_sets = [examples, *(examples.where(fold != i) for i in range(n_folds))]
    fit_tasks = [
        partial(train_set.fit_whole, spec) for train_set in train_sets for spec in specs
    ]
    models = iter(run_concurrently(examples.rows.sparkSession, fit_tasks))
    final_models, *models_by_fold = ([next(models) for _ in specs] for _ in train_sets)
    out_of_fold_dfs = [
        _predict_meta_features(examples.rows.where(fold == i), fold_models)
        for i, fold_models in enumerate(models_by_fold)
    ]
    return _fit_meta_learner(final_models, reduce(DataFrame.union, out_of_fold_dfs))


def blend(models: Sequence[RiskModel], holdout_df: DataFrame) -> RiskModel:
    """Blend fitted models of different families, training the meta-learner on held-out feature vectors."""
    return _fit_meta_learner(models, _predict_meta_features(holdout_df, models))
