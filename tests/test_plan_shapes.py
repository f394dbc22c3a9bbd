"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from riskframe.operators.cleaning import clean_loans
from riskframe.operators.drift import FeatureBins
from riskframe.operators.monitoring import endpoint_alerts
from riskframe.operators.predictions import prepare_prediction_log
from riskframe.queries import (
    evaluation,
    explanation,
    exploration,
    ingestion,
    preparation,
    scoring,
    underwriting,
)
from riskframe.sources.tables import load_table
from tests.support import get_physical_plan, get_shuffled_columns


@pytest.fixture(autouse=True)
def full_plan_text(configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    configure("spark.sql.debug.maxToStringFields", 1_000)


def test_cleaning_pushes_down_filter_and_prunes_free_text_without_shuffle(
    spark, small_dir
):
    plan = get_physical_plan(clean_loans(load_table(spark, small_dir, "loans")))
    assert "PushedFilters: [In(loan_status" in plan
    assert "Exchange" not in plan and "description" not in plan


def test_policy_check_prunes_unused_columns(spark, small_dir):
    plan = get_physical_plan(underwriting.policy_dti(spark, small_dir))
    assert "ReadSchema: struct<prediction_id:bigint,dti:double>" in plan


def test_export_records_are_not_shuffled(spark, small_dir):
    assert "hashpartitioning" not in get_physical_plan(
        ingestion.parse_loan_exports(spark, small_dir)
    )


def test_payload_is_parsed_once_and_not_shuffled(spark, small_dir):
    plan = get_physical_plan(scoring.parse_requests(spark, small_dir))
    assert plan.count("from_json(") == 1
    assert "payload" not in plan.split("Exchange")[0]


def test_duplicate_detection_does_not_shuffle_free_text(spark, small_dir):
    shuffled_columns = get_shuffled_columns(
        exploration.duplicate_loans(spark, small_dir)
    )
    assert "id" in shuffled_columns and not {"description", "title"} & shuffled_columns


def test_only_top_attributions_are_shuffled(spark, small_dir):
    assert get_shuffled_columns(explanation.top_contributions(spark, small_dir)) == {
        "prediction_id",
        "strongest",
    }


def test_sampling_does_not_shuffle_rows(spark, small_dir):
    assert not get_shuffled_columns(preparation.monitoring_sample(spark, small_dir))


@pytest.mark.parametrize(
    "query", [evaluation.backtest_saved_models, evaluation.champion_challenger_tiers]
)
def test_served_model_scoring_avoids_python_udfs_and_cross_joins(
    spark, small_dir, query
):
    assert not re.search(
        "EvalPython|CartesianProduct|NestedLoop",
        get_physical_plan(query(spark, small_dir)),
    )


def test_shap_for_both_models_uses_single_arrow_eval_python_node(spark, small_dir):
    plan = get_physical_plan(explanation.global_shap_importance(spark, small_dir))
    assert re.findall(r"\w+EvalPython", plan) == ["ArrowEvalPython"]


def test_monitoring_channels_share_single_scan(spark, small_dir):
    baseline = [FeatureBins("dti", 10, list(range(11)), [1] * 10)]
    alerts = endpoint_alerts(
        prepare_prediction_log(load_table(spark, small_dir, "predictions")), baseline
    )
    alerts.collect()
    assert get_physical_plan(alerts).split("Initial Plan")[0].count("FileScan") == 1
