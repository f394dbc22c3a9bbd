"""Queries that parse and score incoming loan applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.functions.decisions import decision_columns
from riskframe.loans import DERIVED_FEATURES, NUMERIC_FIELDS
from riskframe.operators.applications import TEXT_FIELDS, deduplicate_requests
from riskframe.operators.encoding import SERVING_INDICATORS, indicator_list
from riskframe.operators.predictions import (
    PROBABILITY,
    deduplicate_predictions,
    prepare_prediction_log,
)
from riskframe.plans import scoring, serving
from riskframe.runtime import scratch_folder
from riskframe.sources.tables import load_table, table_path
from riskframe.sources.traffic import read_requests


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, table_path(data_dir, "score_requests"))


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON request into a typed row with its validation status and missing required fields."""
    return deduplicate_requests(_load_requests(spark, data_dir)).select(
        "request_id",
        "request_status",
        "missing_required",
        *NUMERIC_FIELDS,
        *TEXT_FIELDS
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features of each valid request, with its one-hot indicators as an array."""
    output_dir = scratch_folder(spark, "features")
    features = scoring.build_request_features(
        _load_requests(spark, data_dir), output_dir
    )
    indicators = indicator_list(features, SERVING_INDICATORS).alias("indicators")
    return features.select("request_id", *NUMERIC_FIELDS, *DERIVED_FEATURES, indicators)


def score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's probability, score, tier and recommendation from the deployed random forest."""
    trees = load_table(spark, data_dir, "model_trees")
    return scoring.score_requests(
        _load_requests(spark, data_dir), trees, scratch_folder(spark, "scores")
    )


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed random forest's full response to each request, including the top five factors."""
    trees = load_table(spark, data_dir, "model_trees")
    return scoring.answer_requests(
        _load_requests(spark, data_dir), trees, scratch_folder(spark, "answers")
    )


def score_with_active_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with its endpoint's active model after promotion, or report why it was not scored."""
    table_names = ("model_runs", "endpoints", "run_models", "endpoint_models")
    tables = (load_table(spark, data_dir, name) for name in table_names)
    return serving.promote_and_score(
        _load_requests(spark, data_dir), *tables, scratch_folder(spark, "serving")
    )


def score_form_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability, score, tier and recommendation for each loan officer form entry."""
    entries, trees = (
        load_table(spark, data_dir, name) for name in ("form_entries", "model_trees")
    )
    return scoring.score_forms(entries, trees, scratch_folder(spark, "form-scores"))


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each logged probability to a score, tier and recommendation."""
    predictions = deduplicate_predictions(
        prepare_prediction_log(load_table(spark, data_dir, "predictions")), PROBABILITY
    )
    return predictions.withColumns(decision_columns(col(PROBABILITY))).drop(PROBABILITY)


def score_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each logged prediction as a JSON response and display labels for loan officers."""
    predictions = load_table(spark, data_dir, "predictions")
    return scoring.render_responses(predictions, scratch_folder(spark, "responses"))
