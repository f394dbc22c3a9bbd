"""Tests for drift, alerts, approximate statistics and stress scenarios."""

import json
from collections import Counter
from datetime import UTC, datetime
from math import sqrt

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from riskframe.loans import MONITORED_FEATURES
from riskframe.operators import drift, stress
from riskframe.operators.cleaning import clean_loans
from riskframe.operators.monitoring import probability_shift
from riskframe.operators.predictions import prepare_prediction_log
from riskframe.operators.tree_scoring import with_probability
from riskframe.plans import monitoring as jobs
from riskframe.queries import monitoring
from riskframe.runtime import create_local_dataframe
from riskframe.sources.monitor_config import (
    MonitorConfig,
    read_feature_spec,
    read_monitor_config,
)
from riskframe.sources.tables import load_table
from riskframe.sources.traffic import PREDICTION_SCHEMA
from riskframe.sources.tree_models import load_tree_model
from tests.support import read_json_lines, collect_by_key, make_dataframe


def make_dti_df(spark, start):
    return spark.range(start, start + 100).select(col("id").cast("double").alias("dti"))


def make_predictions_df(spark, *rows):
    """Build a predictions DataFrame from (endpoint ID, day in January, probability, dti) tuples."""
    columns = ("endpoint_id", "scored_at", "default_probability", "dti")
    timestamped_rows = [
        (endpoint, datetime(2019, 1, day, tzinfo=UTC), *rest)
        for endpoint, day, *rest in rows
    ]
    records = [
        {"prediction_id": n, **dict(zip(columns, row))}
        for n, row in enumerate(timestamped_rows)
    ]
    return make_dataframe(spark, records, PREDICTION_SCHEMA)


def assert_rank_within_error(values, estimate, quantile):
    tolerance = 0.001 * len(values) + 1
    assert (values < estimate).sum() <= quantile * len(values) + tolerance
    assert (values <= estimate).sum() >= quantile * len(values) - tolerance


def test_psi_matches_known_values(spark):
    baseline = drift.fit_baseline(make_dti_df(spark, 1), ["dti"])
    actual = [
        drift.feature_drift(make_dti_df(spark, start), baseline).first()
        for start in (1, 11, 201)
    ]
    assert [(row.psi, row.status) for row in actual] == [
        (0.0, "ok"),
        (0.6901, "retrain"),
        (6.9008, "retrain"),
    ]


def test_drift_report_is_sorted_and_lists_features_missing_from_either_input(
    spark, tmp_path
):
    baseline_df = make_dti_df(spark, 1).withColumns(
        {"int_rate": col("dti"), "loan_amnt": col("dti")}
    )
    current_df = make_dti_df(spark, 1).withColumns(
        {"int_rate": col("dti") + 50, "annual_inc": lit(1.0)}
    )
    config = MonitorConfig(features=("dti", "loan_amnt", "int_rate", "annual_inc"))
    jobs.report_drift(baseline_df, current_df, str(tmp_path), config)
    assert [row["feature"] for row in read_json_lines(tmp_path / "drift")][:2] == [
        "int_rate",
        "dti",
    ]
    [overview] = read_json_lines(tmp_path / "overview")
    assert (overview["n_retrain"], overview["n_ok"]) == (1, 1)
    assert overview["not_compared"] == ["annual_inc", "loan_amnt"]


def test_monitor_uses_thresholds_from_file_and_does_not_duplicate_alerts(
    spark, tmp_path
):
    settings = {
        "features": ["dti"],
        "quality_features": ["dti"],
        "psi_monitor": 99,
        "current_from": "2019-01-03",
    }
    (tmp_path / "limits.json").write_text(json.dumps(settings))
    config = read_monitor_config(spark, str(tmp_path / "limits.json"))
    predictions = make_predictions_df(
        spark,
        (1, 2, 0.2, 5.0),
        (1, 3, 0.3, 5.0),
        (2, 2, 0.2, None),
        (3, 2, 0.2, 5.0),
        (3, 3, 0.25, 5.0),
    )
    jobs.freeze_bins(make_dti_df(spark, 1), str(tmp_path), config)
    for _ in range(2):
        alerts = jobs.monitor(predictions, str(tmp_path), str(tmp_path), config)
    assert sorted(alerts.collect()) == [
        (1, "prediction_drift", "default_probability", 0.1, True, "awaiting_approval"),
        (2, "data_quality", "dti", 1.0, False, "watch"),
    ]
    [request] = spark.read.parquet(str(tmp_path / "retraining_requests")).collect()
    assert request[:2] == (1, "awaiting_approval")
    shifts = collect_by_key(
        probability_shift(prepare_prediction_log(predictions), config), "endpoint_id"
    )
    assert [shifts[endpoint].status for endpoint in (1, 2, 3)] == [
        "monitor",
        None,
        "ok",
    ]


def test_reports_configured_features_missing_from_data(spark, tmp_path):
    feature_configs = [
        {
            "feature": name,
            "value_type": "numerical",
            "variable_type": "feature",
            "retrain_threshold": 99.0,
        }
        for name in ("dti", "int_rate", "shoe_size")
    ]
    (tmp_path / "spec.json").write_text(json.dumps(feature_configs, indent=1))
    spec = read_feature_spec(spark, str(tmp_path / "spec.json"))
    predictions = make_predictions_df(spark, (1, 1, 0.2, 5.0))
    alerts = jobs.alert_on_drift(
        make_dti_df(spark, 1), predictions, spec, str(tmp_path)
    )
    assert [(row.feature, row.status) for row in alerts.collect()] == [
        ("dti", "monitor")
    ]
    assert {row["feature"] for row in read_json_lines(tmp_path / "not_measured")} == {
        "int_rate",
        "shoe_size",
    }


def test_approx_quantiles_are_within_rank_error(spark, medium_dir, clean_table):
    clean_pdf = clean_table.select(*MONITORED_FEATURES).toPandas()
    estimates = monitoring.approx_baseline_quantiles(spark, medium_dir).collect()
    assert len(estimates) == 5 * len(MONITORED_FEATURES)
    for row in estimates:
        assert row.n_values == len(clean_pdf)
        assert_rank_within_error(
            clean_pdf[row.feature], row.estimate, row.percentile_no / 100
        )


def test_approx_drift_psi_is_exact_for_returned_bin_edges(
    spark, medium_dir, clean_table
):
    predictions = prepare_prediction_log(
        load_table(spark, medium_dir, "predictions")
    ).dropDuplicates(["prediction_id"])
    feature_pdfs = [
        df.select(*MONITORED_FEATURES).toPandas().round(9)
        for df in (clean_table, predictions)
    ]
    for row in monitoring.approx_feature_drift(spark, medium_dir).collect():
        baseline, current = (pdf[row.feature].dropna() for pdf in feature_pdfs)
        for decile in range(1, 10):
            assert_rank_within_error(baseline, row.edges[decile], decile / 10)
        b, c = (
            np.histogram(values, row.edges)[0] / len(values)
            for values in (baseline, current)
        )
        b, c = (np.where(proportions == 0, 1e-4, proportions) for proportions in (b, c))
        assert row.psi == round(float(((c - b) * np.log(c / b)).sum()), 4)


@pytest.mark.parametrize("folder", ["medium_dir", "rough_dir"])
def test_shocks_are_normal_independent_and_floored(spark, request, folder):
    stressed_pdf = monitoring.stress_portfolio(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    noise = {}
    for name, (shift, scale) in stress.SCENARIOS["medium"].items():
        rows = stressed_pdf[stressed_pdf.feature == name]
        floor = stress.FLOORS.get(name, -np.inf)
        assert rows.stressed.min() >= floor
        noise[name] = (rows.stressed - rows.original - shift) / (
            (scale - 1) * rows.original.std()
        )
        noise_above_floor = noise[name][rows.original + shift > floor]
        empirical_cdf = [
            (noise_above_floor <= 0).mean(),
            (noise_above_floor <= 1).mean(),
        ]
        assert empirical_cdf == pytest.approx(
            [0.5, 0.8413], abs=2.5 / sqrt(len(noise_above_floor))
        )
    assert abs(np.corrcoef(noise["int_rate"], noise["loan_amnt"])[0, 1]) < 4 / sqrt(
        len(noise["int_rate"])
    )


def test_custom_scenario_is_independent_of_row_order(spark, tmp_path):
    clean_df = create_local_dataframe(
        spark,
        [(n % 5, float(n % 5), 1) for n in range(40)],
        "id int, dti double, other int",
    )
    scenario = {"dti": stress.Shock(100, 2), "absent": stress.Shock(1, 2)}
    first, second = (
        Counter(jobs.stress_book(df, str(tmp_path), scenario).collect())
        for df in (clean_df, clean_df.repartition(3))
    )
    assert first == second
    assert len({row.stressed for row in first if row.feature == "dti"}) == 40
    assert {row.stressed for row in first if row.feature == "absent"} == {None}
    assert spark.read.parquet(str(tmp_path / "stressed")).columns == clean_df.columns
    [report] = read_json_lines(tmp_path / "stress_report")
    assert (report["mean_before"], report["status"]) == (2.0, "retrain")
    assert report["mean_after"] == pytest.approx(102, abs=1)


def test_stressed_scores_match_rescoring_of_returned_features(spark, small_dir):
    scored_df = monitoring.stress_test_scores(spark, small_dir)
    clean_df = clean_loans(load_table(spark, small_dir, "loans"))
    forest = load_tree_model(load_table(spark, small_dir, "model_trees"))
    assert scored_df.count() == clean_df.count()
    non_duplicate_ids = clean_df.groupBy("id").count().where("count = 1")
    joined_df = clean_df.join(non_duplicate_ids, "id", "left_semi").join(
        scored_df, "id"
    )
    joined_df = with_probability(joined_df, forest, "before")
    stressed_df = joined_df.withColumns(
        {name: col(f"stressed_{name}") for name in stress.SCENARIOS["medium"]}
    )
    rows = with_probability(stressed_df, forest, "after").collect()
    assert all(
        (row.before, row.after) == (row.probability, row.stressed_probability)
        for row in rows
    )
    assert sum(row.after for row in rows) > sum(row.before for row in rows)


def test_drift_increases_with_scenario_severity(spark, small_dir):
    actual = collect_by_key(
        monitoring.stress_scenario_drift(spark, small_dir), "scenario", "feature"
    )
    assert len(actual) == 3 * len(MONITORED_FEATURES)
    assert (
        actual["low", "annual_inc"].psi
        == actual["medium", "payment_to_income"].psi
        == 0
    )
    assert (
        0
        < actual["low", "int_rate"].psi
        < actual["medium", "int_rate"].psi
        < actual["high", "int_rate"].psi
    )
