"""Queries that evaluate the predictive performance of endpoints and served models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.loans import LABEL
from riskframe.operators import metrics
from riskframe.operators.applications import request_applications
from riskframe.operators.cleaning import clean_loans
from riskframe.operators.predictions import get_labelled_predictions
from riskframe.operators.registry import passes_gate
from riskframe.operators.tree_scoring import score_with_models, tier_migration
from riskframe.plans.model_studies import tune_cutoffs
from riskframe.runtime import scratch_folder
from riskframe.sources.run_history import METRICS
from riskframe.sources.tables import load_table
from riskframe.sources.tree_models import BOOSTED, FOREST, load_tree_models

_ENDPOINT_KEY = "endpoint_id"


def _load_outcomes(
    spark: SparkSession, data_dir: str, group_key: str = _ENDPOINT_KEY
) -> DataFrame:
    return get_labelled_predictions(
        load_table(spark, data_dir, "predictions"), group_key
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC per endpoint on loans with a known outcome."""
    endpoint_metrics = metrics.model_quality(
        _load_outcomes(spark, data_dir), [_ENDPOINT_KEY]
    )
    return endpoint_metrics.select(_ENDPOINT_KEY, "n_defaults", "n_paid", "auc")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily ROC AUC across all endpoints. Probabilities within 0.0005 may count as ties."""
    return metrics.binned_auc(
        _load_outcomes(spark, data_dir, "score_day"), ["score_day"]
    )


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per endpoint, with loan default as the positive class."""
    return metrics.cutoff_scores(_load_outcomes(spark, data_dir), [_ENDPOINT_KEY])


def tune_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predicted and true positives per endpoint at each cutoff, and flag the cutoff with the best F1."""
    return tune_cutoffs(
        load_table(spark, data_dir, "predictions"), scratch_folder(spark, "cutoffs")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each endpoint."""
    return metrics.confusion_cells(_load_outcomes(spark, data_dir), [_ENDPOINT_KEY])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class metrics, their macro and weighted averages, and accuracy for each endpoint."""
    return metrics.class_report(_load_outcomes(spark, data_dir), [_ENDPOINT_KEY])


def backtest_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both served models on all cleaned loans and check them against the AUC gate."""
    models = load_tree_models(
        load_table(spark, data_dir, "model_trees"), [FOREST, BOOSTED]
    )
    scored = score_with_models(
        clean_loans(load_table(spark, data_dir, "loans")), models, [LABEL]
    )
    gate_passed = passes_gate(col("auc")).alias("gate_passed")
    model_metrics = metrics.model_quality(scored, ["model_name"])
    return model_metrics.select(
        "model_name", "n_loans", "mean_probability", *METRICS, gate_passed
    )


def champion_challenger_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many applications would change risk tier if the boosted model replaced the forest."""
    models = load_tree_models(
        load_table(spark, data_dir, "model_trees"), [FOREST, BOOSTED]
    )
    return tier_migration(
        request_applications(load_table(spark, data_dir, "score_requests")), *models
    )
