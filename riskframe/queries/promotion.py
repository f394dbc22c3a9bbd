"""Queries for training run history and model promotion decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.operators import registry
from riskframe.plans import promotion
from riskframe.runtime import scratch_folder
from riskframe.sources.run_history import METRICS, read_runs
from riskframe.sources.tables import load_table, table_path


def _load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_runs(spark, table_path(data_dir, "model_runs"))


def _run_evaluation(spark: SparkSession, data_dir: str) -> str:
    output_dir = scratch_folder(spark, "evaluation")
    promotion.evaluate(_load_runs(spark, data_dir), output_dir)
    return output_dir


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all runs by AUC within each experiment."""
    return registry.rank_runs(_load_runs(spark, data_dir)).select(
        "run_id",
        "experiment_id",
        "place",
        "run_name",
        "framework",
        "run_status",
        *METRICS,
        "is_best"
    )


def latest_run_per_framework(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest finished run for each framework, ranked within its experiment."""
    candidates = registry.ranked_candidates(
        registry.evaluate_runs(_load_runs(spark, data_dir))
    )
    return candidates.drop("model_path")


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's best candidate model and whether it passes the promotion gate."""
    evaluation = promotion.evaluate(
        _load_runs(spark, data_dir), scratch_folder(spark, "evaluation")
    )
    return registry.flatten_winners(evaluation)


def promote_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each experiment's best model if it passes the gate and return the resulting endpoint state."""
    endpoints = load_table(spark, data_dir, "endpoints")
    serving_dir = scratch_folder(spark, "serving")
    updated_endpoints = promotion.promote(
        spark, _run_evaluation(spark, data_dir), serving_dir, endpoints
    )
    return updated_endpoints.select(
        "endpoint_id", "outcome", "model_version", "model_path", "run_id", "auc"
    )


def promotion_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dry-run log of planned promotions without changing any active model."""
    endpoints = load_table(spark, data_dir, "endpoints")
    serving_dir = scratch_folder(spark, "serving")
    promotion.promote(
        spark, _run_evaluation(spark, data_dir), serving_dir, endpoints, dry_run=True
    )
    return promotion.read_promotion_log(spark, serving_dir).drop("logged_at")


def hold_and_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each experiment whose best model failed the promotion gate."""
    alerts = promotion.write_hold_alerts(
        spark, _run_evaluation(spark, data_dir), scratch_folder(spark, "holds")
    )
    return alerts.select(
        "experiment_id",
        "reason",
        "auc_threshold",
        "winner.framework",
        "winner.run_id",
        col("winner.auc").alias("auc_achieved"),
        "winner.f1",
        col("candidates.framework").alias("frameworks"),
        col("candidates.auc").alias("aucs"),
        "recommended_actions",
    )
