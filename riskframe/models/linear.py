"""Maximum-likelihood logistic regression, used as an interpretable baseline for tree models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, lit

from riskframe.functions.columns import column
from riskframe.loans import LABEL
from riskframe.operators.sampling import class_sizes
from riskframe.runtime import cached, create_local_dataframe

# A feature is collinear if the preceding features leave at most this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-10

# Pseudo-count for an empty class, which keeps the intercept finite.
_ABSENT_CLASS_ROWS = 1e-9

_NEWTON_STEPS = 30
_NEWTON_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression coefficients on the original feature scale. Redundant features have coefficient 0."""

    intercept: float
    coefficients: Mapping[str, float]

    def probability(self) -> Column:
        terms = (column(name) * weight for name, weight in self.coefficients.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def terms(self, spark: SparkSession) -> DataFrame:
        rows = [("intercept", self.intercept), *self.coefficients.items()]
        return create_local_dataframe(spark, rows, "term string, coefficient double")


def fit_logistic(df: DataFrame, features: Sequence[str]) -> LinearModel:
    """Fit an unweighted, unregularised logistic regression with an intercept.

    Newton's method converges in a few passes, but needs linearly independent columns of similar scale.
    Constant and collinear features, such as the two bounds of the credit score range, are therefore
    dropped and the rest are standardised. Neither step changes the fitted probabilities.
    """
    with cached(df.select(LABEL, *map(column, features))) as selected_df:
        class_counts = class_sizes(selected_df)
        stats = (
            _get_independent_feature_stats(selected_df, features)
            if features and all(class_counts.values())
            else {}
        )
        if not stats:
            odds = max(class_counts[1], _ABSENT_CLASS_ROWS) / max(
                class_counts[0], _ABSENT_CLASS_ROWS
            )
            return LinearModel(log(odds), dict.fromkeys(features, 0.0))
        standardized = [
            (column(name) - mean) / std for name, (mean, std) in stats.items()
        ]
        with cached(
            selected_df.select(
                col(LABEL).alias("label"), _to_feature_vector(standardized)
            )
        ) as train_df:
            model = _maximize_likelihood(train_df)
    weights = {
        name: float(w) / stats[name][1]
        for name, w in zip(stats, model.coefficients.toArray())
    }
    intercept = model.intercept - sum(
        weight * stats[name][0] for name, weight in weights.items()
    )
    return LinearModel(intercept, {name: weights.get(name, 0.0) for name in features})


def _to_feature_vector(cols: Sequence[Column]) -> Column:
    return array_to_vector(array(*cols).cast("array<double>")).alias("features")


def _get_independent_feature_stats(
    df: DataFrame, features: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return (mean, std) for each feature that is neither constant nor collinear with the preceding ones."""
    vectors_df = df.select(_to_feature_vector([column(name) for name in features]))
    summary_df = vectors_df.select(
        Summarizer.metrics("mean", "std", "min", "max").summary(col("features"))
    )
    means, stds, mins, maxs = (metric.toArray() for metric in summary_df.first()[0])
    residual = Correlation.corr(vectors_df, "features").first()[0].toArray()
    stats = {}
    for i, name in enumerate(features):
        if mins[i] < maxs[i] and residual[i, i] > _COLLINEARITY_TOLERANCE:
            stats[name] = (float(means[i]), float(stds[i]))
            residual = residual - np.outer(residual[i], residual[i]) / residual[i, i]
    return stats


def _maximize_likelihood(
    train_df: DataFrame,
) -> GeneralizedLinearRegressionModel | LogisticRegressionModel:
    """Fit with Newton's method, falling back to L-BFGS if it does not converge (e.g. on separable classes)."""
    newton_model = GeneralizedLinearRegression(
        family="binomial", maxIter=_NEWTON_STEPS, tol=_NEWTON_TOLERANCE
    ).fit(train_df)
    if newton_model.summary.numIterations < _NEWTON_STEPS:
        return newton_model
    return LogisticRegression(family="binomial", maxIter=1000, tol=1e-14).fit(train_df)
