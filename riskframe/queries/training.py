"""Queries that train models on the loan data. Model fitting has no SQL equivalent, so none is provided."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_json

from riskframe.plans import model_studies, serving, training
from riskframe.plans.preparation import preprocess
from riskframe.plans.retraining import retrain
from riskframe.runtime import scratch_folder
from riskframe.sources.tables import load_table

LEADERBOARD_SIZE = 10
FIRST_MODEL_MIN_AUC = 0.60


def _build_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return preprocess(
        load_table(spark, data_dir, "loans"), scratch_folder(spark, "preprocess")
    ).table


def _scored_with_metrics(result: training.TrainingResult) -> DataFrame:
    metrics = {
        name: lit(value).cast("double") for name, value in result.run.metrics.items()
    }
    return result.scored.withColumns(metrics)


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and return each cleaned loan's probability with the test metrics."""
    output_dir = scratch_folder(spark, "forest")
    return _scored_with_metrics(
        training.train_forest(_build_clean_table(spark, data_dir), output_dir)
    )


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees and return each cleaned loan's probability with the test metrics."""
    output_dir = scratch_folder(spark, "boosted")
    return _scored_with_metrics(
        training.train_boosted(_build_clean_table(spark, data_dir), output_dir)
    )


def train_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten models from a search over four model families and their stacked ensemble."""
    result = training.train_search(
        _build_clean_table(spark, data_dir), scratch_folder(spark, "search")
    )
    return result.leaderboard.where(col("place") <= LEADERBOARD_SIZE).drop("settings")


def train_and_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all three frameworks on the same train/test split and return their test metrics."""
    loans = load_table(spark, data_dir, "loans")
    return training.train_and_compare(spark, scratch_folder(spark, "comparison"), loans)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial monthly retraining and return each framework's outcome."""
    return retrain(
        load_table(spark, data_dir, "loans"), scratch_folder(spark, "retraining")
    )


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted model's test AUC by number of trees, to show where it starts to overfit."""
    return model_studies.boosting_curve(
        _build_clean_table(spark, data_dir), scratch_folder(spark, "curve")
    )


def fit_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline logistic regression and return each cleaned loan's probability."""
    loans = load_table(spark, data_dir, "loans")
    return model_studies.linear_benchmark(loans, scratch_folder(spark, "linear"))


def stacked_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned loan's probability from three base models and their stacked ensemble."""
    return model_studies.train_stack(
        _build_clean_table(spark, data_dir), scratch_folder(spark, "stack")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and gradient-boosted trees and return their most important features."""
    output_dir = scratch_folder(spark, "importances")
    return model_studies.compare_importances(
        _build_clean_table(spark, data_dir), output_dir
    )


def reload_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and return each valid request's probability before and after a save and reload."""
    requests = load_table(spark, data_dir, "score_requests")
    output_dir = scratch_folder(spark, "reload")
    return model_studies.verify_model_reload(
        _build_clean_table(spark, data_dir), requests, output_dir
    )


def explain_trained_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest and return its trees and the exact contributions to each valid request's probability."""
    loans, requests = (
        load_table(spark, data_dir, name) for name in ("loans", "score_requests")
    )
    model_dir = scratch_folder(spark, "model")
    explanations = model_studies.train_and_explain(
        loans, requests, model_dir, scratch_folder(spark, "explained")
    )
    tree_rows = spark.read.parquet(join(model_dir, "trees")).select(
        lit("tree").alias("row_kind"),
        (col("tree_id") + 1).alias("row_id"),
        to_json("nodes", {"ignoreNullFields": "false"}).alias("nodes_json"),
    )
    request_rows = explanations.withColumnRenamed("request_id", "row_id").withColumn(
        "row_kind", lit("request")
    )
    return tree_rows.unionByName(request_rows, allowMissingColumns=True)


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned loan's probability from four candidate forests (out-of-fold) and the refitted best one."""
    return model_studies.tune_forest(
        _build_clean_table(spark, data_dir), scratch_folder(spark, "tuning")
    )


def search_promote_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a model search, promote the best model as the endpoints' initial model and score each request."""
    tables = (
        load_table(spark, data_dir, name)
        for name in ("loans", "endpoints", "score_requests")
    )
    return serving.search_and_serve(
        *tables, scratch_folder(spark, "launch"), threshold=FIRST_MODEL_MIN_AUC
    )
