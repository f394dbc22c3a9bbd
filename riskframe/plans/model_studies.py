"""Model analysis jobs that run outside the promotion workflow."""

from dataclasses import replace
from datetime import date
from functools import partial, reduce
from posixpath import join
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskframe.functions.columns import nested_literal
from riskframe.functions.decisions import risk_tier
from riskframe.loans import AS_OF, LOAN_NUMERIC_FIELDS, LABEL
from riskframe.models.cross_validation import auc_or_chance, cross_validate
from riskframe.models.families import FEATURES, BoostedSpec, Forest
from riskframe.models.linear import fit_logistic
from riskframe.models.risk_model import RiskModel, with_feature_vector
from riskframe.models.stacking import fit_stack
from riskframe.models.tree_export import auc_by_tree_count, export_trees
from riskframe.operators.applications import request_applications
from riskframe.operators.cleaning import fit_cleaning
from riskframe.operators.metrics import cutoff_curve, model_quality
from riskframe.operators.predictions import get_labelled_predictions
from riskframe.operators.tree_scoring import (
    predict_probability_batched,
    contributions,
    in_large_batches,
)
from riskframe.plans.preparation import preprocess
from riskframe.plans.training import ExperimentConfig, evaluate_model, run_training
from riskframe.runtime import run_concurrently, create_local_dataframe
from riskframe.sources.tables import publish_report, write_report, write_table
from riskframe.sources.tree_models import load_tree_model


def boosting_curve(
    clean: DataFrame,
    output: str,
    every: int = 50,
    boosted: BoostedSpec = BoostedSpec(),
    experiment: ExperimentConfig = ExperimentConfig(),
) -> DataFrame:
    """Fit boosted trees and write the test AUC at the first tree, in steps of ``every``, and at the last tree."""
    spark = clean.sparkSession
    data = experiment.split(clean)
    model = data.fit(boosted)
    model_path = join(output, "model")
    model.save(spark, model_path)
    trees = load_tree_model(export_trees(spark, model, model_path), boosted.family)
    tree_counts = [*range(1, boosted.n_trees, every), boosted.n_trees]
    curve = auc_by_tree_count(data.test_rows, trees, tree_counts).select(
        "n_trees",
        lit(data.n_train + data.n_test).cast("bigint").alias("n_clean"),
        col("n_loans").alias("n_test"),
        col("auc").alias("test_auc"),
    )
    return publish_report(curve, join(output, "curve"))


def compare_importances(
    clean: DataFrame,
    output: str,
    top: int = 20,
    forest: Forest = Forest(),
    boosted: BoostedSpec = BoostedSpec(),
    experiment: ExperimentConfig = ExperimentConfig(),
) -> DataFrame:
    """Fit a random forest and boosted trees, and write each model's top feature importances."""
    spark = clean.sparkSession
    with experiment.split(clean).examples() as examples:
        models = run_concurrently(
            spark, [partial(examples.fit, spec) for spec in (forest, boosted)]
        )
    importances = [
        model.importances(spark, top).select(lit(model.family).alias("framework"), "*")
        for model in models
    ]
    return publish_report(
        reduce(DataFrame.union, importances), join(output, "importances")
    )


def linear_benchmark(loans: DataFrame, output: str, as_of: date = AS_OF) -> DataFrame:
    """Fit a baseline logistic regression on all clean loans, save its ``coefficients`` and score the loans."""
    rules = fit_cleaning(loans)
    clean = rules.apply(loans, as_of)
    model = fit_logistic(clean, rules.numeric_features)
    write_report(model.terms(loans.sparkSession), join(output, "coefficients"))
    return clean.select("id", LABEL, model.probability().alias("probability"))


def train_stack(
    clean: DataFrame, output: str, experiment: ExperimentConfig = ExperimentConfig()
) -> DataFrame:
    """Fit and save the stacked ensemble; return each row's base-model and ensemble probabilities."""
    spark = clean.sparkSession
    data = experiment.split(clean)
    with data.examples() as examples:
        model = fit_stack(examples)
    (scored, _), _ = run_concurrently(
        spark,
        [
            lambda: evaluate_model(model, data, join(output, "reports")),
            lambda: model.save(spark, join(output, "model")),
        ],
    )
    return scored


def verify_model_reload(
    clean: DataFrame,
    requests: DataFrame,
    output: str,
    forest: Forest = Forest(),
    experiment: ExperimentConfig = ExperimentConfig(),
) -> DataFrame:
    """Train and save a forest, then score requests with both the in-memory and the reloaded model."""
    spark = clean.sparkSession
    data = experiment.split(clean)
    fitted = data.fit(forest)
    model_path = join(output, "model")
    fitted.save(spark, model_path)
    reloaded = RiskModel.load(spark, model_path)
    write_report(
        model_quality(reloaded.score(data.test_rows)), join(output, "test_quality")
    )
    scored = reloaded.score(
        fitted.score(request_applications(requests), "probability_before")
    )
    tier = risk_tier(col("probability")).alias("risk_tier")
    return scored.select("request_id", "probability_before", "probability", tier)


def publish_trees(spark: SparkSession, model: str, output: str) -> DataFrame:
    """Export a saved forest or boosted model as the tree table used for scoring and explanations."""
    return write_table(export_trees(spark, RiskModel.load(spark, model), model), output)


def explain_published_model(
    requests: DataFrame, model_trees: DataFrame, output: str
) -> DataFrame:
    """Write ``contributions``: the forest's probability and per-feature contributions for each valid request."""
    forest = load_tree_model(model_trees)
    with in_large_batches(
        request_applications(requests), requests.count(), forest
    ) as df:
        # Features missing from the requests default to 0, as they do when scoring with a trained model.
        df = df.withColumns(
            {name: lit(0.0) for name in LOAN_NUMERIC_FIELDS if name not in df.columns}
        )
        explanations = df.select(
            "request_id",
            predict_probability_batched(df, forest).alias("probability"),
            lit(forest.base_value).alias("base_value"),
            nested_literal(forest.features, "array<string>").alias("features"),
            contributions(df, forest).alias("contributions"),
        )
        return write_table(explanations, join(output, "contributions"))


def train_and_explain(
    loans: DataFrame,
    requests: DataFrame,
    model: str,
    output: str,
    forest: Forest = Forest(),
    experiment: ExperimentConfig = ExperimentConfig(),
) -> DataFrame:
    """Train a forest, publish its ``trees`` and ``layout`` under ``model``, and use them to explain requests."""
    spark = loans.sparkSession
    fitted = experiment.split(preprocess(loans, output).table).fit(forest)
    saved_path = join(model, "saved")
    fitted.save(spark, saved_path)
    layout = create_local_dataframe(
        spark, enumerate(fitted.layout.names), "position int, feature string"
    )
    write_report(layout, join(model, "layout"))
    return explain_published_model(
        requests, publish_trees(spark, saved_path, join(model, "trees")), output
    )


def tune_forest(
    clean: DataFrame,
    output: str,
    depths: tuple[int, ...] = (6, 12),
    sizes: tuple[int, ...] = (50, 150),
    n_folds: int = 3,
    forest: Forest = Forest(),
    experiment: ExperimentConfig = ExperimentConfig(),
) -> DataFrame:
    """Grid-search forest depth and tree count with cross-validation, then train, save and log the best model.

    Writes each parameter combination's per-fold AUC to ``fold_aucs``. Ties are broken by grid order. Returns
    each row's fold and out-of-fold probabilities (null for test rows) and its probability from the best model.
    """
    grid = [
        replace(forest, max_depth=depth, n_trees=n_trees)
        for depth in depths
        for n_trees in sizes
    ]
    data = experiment.split(clean)
    with data.examples() as examples:
        cv_result = cross_validate(examples, grid, n_folds)
        mean_aucs = [fmean(aucs) for aucs in cv_result.aucs]
        best_spec = grid[mean_aucs.index(max(mean_aucs))]
        trained = run_training(data, examples, best_spec, output, experiment)
    fold_aucs = [
        (spec.max_depth, spec.n_trees, *fold_and_auc)
        for spec, aucs in zip(grid, cv_result.aucs)
        for fold_and_auc in enumerate(aucs, start=1)
    ]
    report = create_local_dataframe(
        clean.sparkSession,
        fold_aucs,
        "max_depth int, n_trees int, fold int, auc double",
    )
    write_report(report, join(output, "fold_aucs"))

    test_rows = with_feature_vector(data.test_rows, data.layout).select(
        "id", LABEL, FEATURES
    )
    all_rows = cv_result.rows.unionByName(test_rows, allowMissingColumns=True)
    return trained.model.score(all_rows).select(
        "id",
        LABEL,
        "fold",
        "grid_probabilities",
        "probability",
        lit(best_spec.max_depth).alias("best_depth"),
        lit(best_spec.n_trees).alias("best_trees"),
        lit(max(mean_aucs)).alias("cv_auc"),
        lit(auc_or_chance(trained.run.metrics["auc"])).alias("test_auc"),
    )


def tune_cutoffs(predictions: DataFrame, output: str) -> DataFrame:
    """Compute each endpoint's precision-recall curve and write the cutoff with the best F1 to ``cutoffs``."""
    curve = cutoff_curve(
        get_labelled_predictions(predictions, "endpoint_id"), ["endpoint_id"]
    )
    write_report(curve.where("is_best").drop("is_best"), join(output, "cutoffs"))
    return curve
