"""Early stopping for boosted models based on validation AUC.

MLlib can only stop on its loss, at the first round without improvement, and cannot resume training. Since a round
does not depend on later ones, truncating a fitted model is equivalent to stopping early.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from riskframe.loans import LABEL
from riskframe.models.families import FEATURES
from riskframe.models.risk_model import RiskModel, configure_probability_output
from riskframe.models.tree_import import FITTED_TREE_CACHE
from riskframe.operators.metrics import model_quality
from riskframe.operators.tree_scoring import staged_leaf_sums


def find_best_round(aucs: Sequence[float], patience: int) -> int:
    """Return the 1-based round with the best AUC, stopping after ``patience`` rounds without improvement."""
    best_index = 0
    for index, auc in enumerate(aucs):
        if auc > aucs[best_index]:
            best_index = index
        elif index - best_index >= patience:
            break
    return best_index + 1


def _auc_per_round(model: RiskModel, validation_df: DataFrame) -> list[float]:
    df, features = model.tree_inputs(validation_df.select(LABEL, FEATURES))
    leaf_sums = staged_leaf_sums(
        df.sparkSession, features, model.trees, range(1, len(model.trees.trees) + 1)
    )
    # AUC depends only on the ranking of the scores, so raw leaf sums can be used instead of probabilities.
    staged_df = df.select(LABEL, posexplode(leaf_sums).alias("round", "probability"))
    return [row.auc for row in sorted(model_quality(staged_df, ["round"]).collect())]


def _truncate_ensemble(
    boosted: GBTClassificationModel, count: int
) -> GBTClassificationModel:
    jvm = SparkContext._jvm
    trees = boosted._java_obj.trees()[:count]
    weights = boosted._new_java_array(boosted.treeWeights[:count], jvm.double)
    java_class = jvm.org.apache.spark.ml.classification.GBTClassificationModel
    truncated = GBTClassificationModel(
        java_class(boosted.uid, trees, weights, boosted.numFeatures, boosted.numClasses)
    )
    if cached := FITTED_TREE_CACHE.get(boosted):
        FITTED_TREE_CACHE[truncated] = replace(
            cached, trees=cached.trees[:count], weights=cached.weights[:count]
        )
    return configure_probability_output(truncated.setFeaturesCol(FEATURES))


def apply_early_stopping(
    model: RiskModel, validation_df: DataFrame, patience: int
) -> tuple[RiskModel, list[float]]:
    """Return the model truncated to its best round on ``validation_df``, and the AUCs up to the stopping round."""
    [boosted] = model.fitted.stages
    aucs = _auc_per_round(model, validation_df)
    n_trees = find_best_round(aucs, patience)
    return (
        replace(model, fitted=PipelineModel([_truncate_ensemble(boosted, n_trees)])),
        aucs[: n_trees + patience],
    )
