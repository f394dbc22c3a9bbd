"""Queries that run a streaming job over a whole table and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.cleaning import clean_loans
from riskframe.plans import promotion
from riskframe.plans.monitoring import freeze_bins
from riskframe.runtime import scratch_folder
from riskframe.sources.tables import load_table, table_path
from riskframe.streaming import monitoring
from riskframe.streaming.scoring import answer_stream, score_stream, serve_stream


def stream_score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one score per request, deduplicating redelivered requests."""
    trees = load_table(spark, data_dir, "model_trees")
    return score_stream(
        table_path(data_dir, "score_requests"), trees, scratch_folder(spark, "stream")
    )


def stream_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed random forest's full response to each request, deduplicating redeliveries."""
    trees = load_table(spark, data_dir, "model_trees")
    return answer_stream(
        table_path(data_dir, "score_requests"), trees, scratch_folder(spark, "stream")
    )


def stream_serve_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per request from its endpoint's active model after promotion."""
    serving_dir = scratch_folder(spark, "serving")
    promotion.evaluate(load_table(spark, data_dir, "model_runs"), serving_dir)
    promotion.promote(
        spark, serving_dir, serving_dir, load_table(spark, data_dir, "endpoints")
    )
    models = (
        load_table(spark, data_dir, name) for name in ("run_models", "endpoint_models")
    )
    return serve_stream(
        table_path(data_dir, "score_requests"),
        serving_dir,
        *models,
        scratch_folder(spark, "stream")
    )


def stream_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily drift for each monitored feature against a precomputed baseline."""
    baseline_dir = scratch_folder(spark, "baseline")
    output_dir = scratch_folder(spark, "stream")
    freeze_bins(clean_loans(load_table(spark, data_dir, "loans")), baseline_dir)
    return monitoring.watch_feature_drift(
        spark, table_path(data_dir, "predictions"), baseline_dir, output_dir
    )


def stream_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each endpoint's daily mean probability with its first-week baseline."""
    source_path = table_path(data_dir, "predictions")
    return monitoring.watch_prediction_drift(
        spark, source_path, scratch_folder(spark, "stream")
    )


def stream_null_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily null rate of each key feature."""
    source_path = table_path(data_dir, "predictions")
    return monitoring.watch_null_rates(
        spark, source_path, scratch_folder(spark, "stream")
    )


def stream_model_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's current best model and whether it passes the quality gate."""
    source_path = table_path(data_dir, "model_runs")
    gate_results = monitoring.watch_model_gate(
        spark, source_path, scratch_folder(spark, "stream")
    )
    return gate_results.select(
        "experiment_id", "n_candidates", "framework", "run_id", "auc", "gate_passed"
    )
