"""Check each deterministic query against its reference SQL in DuckDB."""

import pytest
from pyspark.sql.functions import from_json, map_keys, map_values

from riskframe.queries import (
    evaluation,
    evaluation_sql,
    explanation,
    explanation_sql,
    exploration,
    exploration_sql,
    ingestion,
    ingestion_sql,
    monitoring,
    monitoring_sql,
    preparation,
    preparation_sql,
    promotion,
    promotion_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    underwriting,
    underwriting_sql,
)
from tests.support import assert_matches_sql

STATEMENTS = {
    ingestion.parse_loan_exports: ingestion_sql.PARSED_EXPORTS,
    ingestion.export_column_types: ingestion_sql.EXPORT_COLUMN_TYPES,
    ingestion.ingest_and_validate: ingestion_sql.LANDED_COLUMN_QUALITY,
    ingestion.loans_csv_round_trip: ingestion_sql.LOANS_AFTER_CSV,
    ingestion.monthly_refresh_merge: ingestion_sql.REFRESHED_LOAN_BOOK,
    preparation.preprocess_loans: preparation_sql.TRAINING_TABLE,
    preparation.engineer_features: preparation_sql.ENGINEERED_FEATURES,
    preparation.category_vocabulary: preparation_sql.CATEGORY_VOCABULARY,
    preparation.column_fates: preparation_sql.COLUMN_FATES,
    preparation.cleaning_funnel: preparation_sql.CLEANING_FUNNEL,
    preparation.split_default_rates: preparation_sql.SPLIT_DEFAULT_RATES,
    preparation.class_weights: preparation_sql.CLASS_WEIGHTS,
    exploration.explore_loans: exploration_sql.HEADLINE_FINDINGS,
    exploration.null_ranking: exploration_sql.NULL_RANKING,
    exploration.duplicate_loans: exploration_sql.DUPLICATE_LOANS,
    exploration.status_breakdown: exploration_sql.STATUS_BREAKDOWN,
    exploration.default_rate_by_grade: exploration_sql.DEFAULT_RATE_BY_GRADE,
    exploration.default_rate_by_purpose: exploration_sql.DEFAULT_RATE_BY_PURPOSE,
    exploration.default_rate_by_ownership: exploration_sql.DEFAULT_RATE_BY_OWNERSHIP,
    exploration.class_histograms: exploration_sql.CLASS_HISTOGRAMS,
    exploration.correlation_matrix: exploration_sql.CORRELATION_MATRIX,
    exploration.target_correlation: exploration_sql.TARGET_CORRELATION,
    exploration.describe_clean_loans: exploration_sql.CLEAN_COLUMN_SUMMARY,
    promotion.run_leaderboard: promotion_sql.RUN_LEADERBOARD,
    promotion.latest_run_per_framework: promotion_sql.LATEST_RUNS,
    promotion.select_best_model: promotion_sql.BEST_MODELS,
    promotion.promote_best_model: promotion_sql.ENDPOINTS_AFTER_PROMOTION,
    promotion.promotion_dry_run: promotion_sql.DRY_RUN_LOG,
    promotion.hold_and_alert: promotion_sql.HOLD_ALERTS,
    evaluation.roc_auc: evaluation_sql.ENDPOINT_AUC,
    evaluation.threshold_metrics: evaluation_sql.THRESHOLD_METRICS,
    evaluation.tune_cutoff: evaluation_sql.CUTOFF_CURVE,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.backtest_saved_models: evaluation_sql.BACKTEST,
    evaluation.champion_challenger_tiers: evaluation_sql.TIER_MIGRATION,
    scoring.parse_requests: scoring_sql.TYPED_REQUESTS,
    scoring.request_features: scoring_sql.REQUEST_FEATURES,
    scoring.score_applications: scoring_sql.REQUEST_SCORES,
    scoring.score_form_entries: scoring_sql.FORM_SCORES,
    scoring.risk_tiers: scoring_sql.RISK_TIERS,
    explanation.top_contributions: explanation_sql.TOP_CONTRIBUTIONS,
    explanation.policy_matches: explanation_sql.POLICY_MATCHES,
    explanation.policy_context: explanation_sql.POLICY_CONTEXT,
    underwriting.policy_dti: underwriting_sql.DEBT_BANDS,
    underwriting.policy_rate: underwriting_sql.RATE_FIT,
    underwriting.policy_utilization: underwriting_sql.UTILIZATION_BANDS,
    underwriting.policy_lti: underwriting_sql.LOAN_SIZE_BANDS,
    underwriting.policy_derogatory: underwriting_sql.DEROGATORY_MARKS,
    underwriting.policy_verification: underwriting_sql.INCOME_VERIFICATION,
    underwriting.policy_grade: underwriting_sql.IMPLIED_GRADES,
    underwriting.underwriting_review: underwriting_sql.UNDERWRITING_REVIEW,
    monitoring.build_monitoring_baseline: monitoring_sql.BASELINE_PROFILE,
    monitoring.baseline_histograms: monitoring_sql.BASELINE_HISTOGRAMS,
    monitoring.feature_drift_report: monitoring_sql.FEATURE_DRIFT,
    monitoring.psi_bins: monitoring_sql.DRIFT_BINS,
    monitoring.drift_summary: monitoring_sql.DRIFT_SUMMARY,
    monitoring.endpoint_drift_summary: monitoring_sql.ENDPOINT_DRIFT_SUMMARY,
    monitoring.vintage_drift: monitoring_sql.VINTAGE_DRIFT,
    monitoring.categorical_psi: monitoring_sql.CATEGORICAL_DRIFT,
    monitoring.drift_alerts: monitoring_sql.DRIFT_ALERTS,
    monitoring.prediction_drift: monitoring_sql.PREDICTION_DRIFT,
    monitoring.null_rate_alerts: monitoring_sql.ENDPOINT_NULL_RATES,
    monitoring.monitor_and_trigger_retraining: monitoring_sql.ENDPOINT_ALERTS,
    streams.stream_score_applications: streams_sql.DATED_REQUEST_SCORES,
    streams.stream_feature_drift: streams_sql.DAILY_FEATURE_DRIFT,
    streams.stream_prediction_drift: streams_sql.DAILY_PREDICTION_DRIFT,
    streams.stream_null_rate_alerts: streams_sql.DAILY_NULL_RATES,
    streams.stream_model_gate: streams_sql.MODEL_GATE,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, rough_dir, query):
    assert_matches_sql(query(spark, rough_dir), STATEMENTS[query], rough_dir)


@pytest.mark.parametrize(
    "query",
    [
        preparation.preprocess_loans,
        exploration.describe_clean_loans,
        exploration.correlation_matrix,
        evaluation.backtest_saved_models,
        monitoring.build_monitoring_baseline,
        monitoring.feature_drift_report,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql_when_features_are_dropped(
    spark, sparse_dir, query
):
    assert_matches_sql(query(spark, sparse_dir), STATEMENTS[query], sparse_dir)


@pytest.mark.parametrize(
    "query",
    [
        ingestion.ingest_and_validate,
        exploration.explore_loans,
        evaluation.champion_challenger_tiers,
        monitoring.feature_drift_report,
        monitoring.categorical_psi,
        promotion.promote_best_model,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), STATEMENTS[query], empty_dir)


def test_response_json_matches_reference_sql(spark, rough_dir):
    response_schema = (
        "default_probability double, risk_score int, risk_tier string, recommendation string, "
        "shap_values map<string, double>"
    )
    responses_df = scoring.score_responses(spark, rough_dir)
    parsed_df = responses_df.withColumn(
        "response", from_json("response_json", response_schema)
    ).select(
        "prediction_id",
        "probability_label",
        "factor_labels",
        "response.*",
        map_keys("response.shap_values").alias("features"),
        map_values("response.shap_values").alias("contributions"),
    )
    assert_matches_sql(
        parsed_df.drop("shap_values"), scoring_sql.RESPONSE_CONTENT, rough_dir
    )
