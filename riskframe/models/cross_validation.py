"""Stratified cross-validation over a grid of model specs."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, posexplode

from riskframe.functions.columns import first_match
from riskframe.loans import LABEL
from riskframe.models.families import FEATURES, Forest, ModelSpec
from riskframe.models.fitting import Examples
from riskframe.models.risk_model import build_serving_tree_model
from riskframe.operators.metrics import model_quality
from riskframe.operators.sampling import StratumSizes, select_stratified
from riskframe.operators.tree_scoring import predict_probability_from_array
from riskframe.runtime import materialize, run_concurrently


@dataclass(frozen=True)
class CrossValidationResult:
    """Out-of-fold rows (feature vector, fold and grid_probabilities), and AUCs indexed by spec and then by fold."""

    rows: DataFrame
    aucs: list[list[float]]


def auc_or_chance(auc: float | None) -> float:
    """Return the AUC, or 0.5 (chance level) if it is undefined because a class is missing."""
    return 0.5 if auc is None else auc


def assign_stratified_folds(df: DataFrame, n_folds: int) -> Column:
    """Assign a random 1-based fold to each row, such that fold sizes within a class differ by at most one."""

    def get_cutoffs(fold: int, sizes: StratumSizes) -> StratumSizes:
        return {label: size * fold // n_folds for label, size in sizes.items()}

    cases = (
        (select_stratified(df, col(LABEL), partial(get_cutoffs, k)).chosen, k)
        for k in range(1, n_folds)
    )
    return first_match(cases, otherwise=n_folds)


def _find_largest_superset_forest(forest: Forest, grid: Sequence[ModelSpec]) -> Forest:
    """Return the largest forest in the grid that differs from ``forest`` only by more trees or greater depth."""
    supersets = (
        other
        for other in grid
        if isinstance(other, Forest)
        and replace(
            other,
            n_trees=min(other.n_trees, forest.n_trees),
            max_depth=min(other.max_depth, forest.max_depth),
        )
        == forest
    )
    return max(supersets, key=lambda other: (other.max_depth, other.n_trees))


def _with_grid_probabilities(
    df: DataFrame, examples: Examples, grid: Sequence[ModelSpec]
) -> DataFrame:
    """Fit every spec in the grid on ``examples`` and add the predicted probabilities to ``df``.

    A tree's random draws depend only on its index and level. A smaller forest is therefore identical to a larger
    one truncated in tree count and depth, so it is derived by truncation instead of being retrained.
    """
    spark = df.sparkSession
    sources = [
        _find_largest_superset_forest(spec, grid) if isinstance(spec, Forest) else spec
        for spec in grid
    ]
    fit_jobs = {
        spec: partial(examples.grow if isinstance(spec, Forest) else examples.fit, spec)
        for spec in sources
    }
    fitted = dict(
        zip(fit_jobs, run_concurrently(spark, list(fit_jobs.values()), at_once=2))
    )
    names = [f"_setting_{i}" for i in range(len(grid))]
    forest_columns = {}
    for name, spec, source in zip(names, grid, sources):
        if isinstance(spec, Forest):
            subforests = [
                grown.cut(sub.n_trees, sub.max_depth)
                for grown, sub in zip(fitted[source], spec.groves())
            ]
            forest = build_serving_tree_model(subforests, examples.layout)
            forest_columns[name] = predict_probability_from_array(
                spark, vector_to_array(col(FEATURES)), forest
            )
        else:
            df = fitted[source].score(df, name)
    return (
        df.withColumns(forest_columns)
        .withColumn("grid_probabilities", array(*names))
        .drop(*names)
    )


def cross_validate(
    examples: Examples, grid: Sequence[ModelSpec], n_folds: int
) -> CrossValidationResult:
    """Compute out-of-fold probabilities and per-fold AUCs for every spec in the grid."""
    if n_folds < 2 or not grid:
        raise ValueError("Cross-validation needs at least two folds and one setting")
    fold_col = assign_stratified_folds(examples.rows, n_folds)

    def score_fold(fold: int) -> DataFrame:
        train_examples = examples.where(fold_col != fold)
        validation_df = examples.rows.where(fold_col == fold).select(
            "id", LABEL, FEATURES, lit(fold).alias("fold")
        )
        return materialize(
            _with_grid_probabilities(validation_df, train_examples, grid), "fold"
        )

    folds = range(1, n_folds + 1)
    scored_df = reduce(DataFrame.union, map(score_fold, folds))
    exploded_df = scored_df.select(
        "fold", LABEL, posexplode("grid_probabilities").alias("setting", "probability")
    )
    aucs = {
        (row.setting, row.fold): row.auc
        for row in model_quality(exploded_df, ["setting", "fold"]).collect()
    }
    return CrossValidationResult(
        scored_df,
        [[auc_or_chance(aucs.get((i, k))) for k in folds] for i in range(len(grid))],
    )
