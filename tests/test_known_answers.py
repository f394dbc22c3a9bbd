"""Tests comparing policy boundaries, defaults and statistics with hand-computed values on synthetic rows."""

import json
from math import log

import pytest
from pyspark.sql.functions import col

from riskframe.operators.policies import RULES, policy_findings
from riskframe.queries import (
    evaluation,
    explanation,
    exploration,
    ingestion,
    monitoring,
    scoring,
    underwriting,
)
from riskframe.runtime import create_local_dataframe
from riskframe.sources.tables import load_table, table_path
from tests.support import collect_by_key, make_dataframe

DECLINE_UNLESS = "decline_unless_compensated"
EXPECTED_FINDINGS = {
    "debt": {
        (20,): ("low", "eligible"),
        (20.01,): ("moderate", "standard"),
        (35,): ("moderate", "standard"),
        (35.01,): ("elevated", "senior_review"),
        (43,): ("elevated", "senior_review"),
        (43.01,): ("high", DECLINE_UNLESS),
        (None,): (None, None),
    },
    "utilization": {
        (30,): ("acceptable", "no_review"),
        (30.01,): ("moderate", "consider_with_dti"),
        (60,): ("moderate", "consider_with_dti"),
        (60.01,): ("high", "request_explanation"),
        (80,): ("high", "request_explanation"),
        (80.01,): ("very_high", DECLINE_UNLESS),
    },
    "loan_size": {
        (200, 1000, 50): (0.2, "low", "standard"),
        (201, 1000, 50): (0.201, "moderate", "standard"),
        (350, 1000, 50): (0.35, "moderate", "standard"),
        (351, 1000, 50): (0.351, "elevated", "verify_income"),
        (500, 1000, 50): (0.5, "elevated", "verify_income"),
        (501, 1000, 35): (0.501, "high", "senior_review"),
        (501, 1000, 35.01): (0.501, "high", "decline"),
        (501, 0, 50): (None, None, None),
    },
    "derogatory": {
        (0, None): (0, "no_impact"),
        (0, 1): (1, "document"),
        (1, 1): (2, "senior_review"),
    },
    "verification": {
        (9999, "B", None): ("Not Verified", "Not Verified", False),
        (10000, "A", "Not Verified"): ("Source Verified", "Not Verified", True),
        (25000, "D", "Source Verified"): ("Source Verified", "Source Verified", False),
        (25001, "A", "Source Verified"): ("Verified", "Source Verified", True),
        **{
            (1, grade, "Verified"): ("Source Verified", "Verified", False)
            for grade in "CD"
        },
        **{(1, grade, "Verified"): ("Verified", "Verified", False) for grade in "EFG"},
    },
    "credit_score": {
        (score,): finding
        for scores, finding in {
            (850, 750): ("A", "standard"),
            (749, 700): ("B", "standard"),
            (699, 650): ("C", "standard"),
            (649, 600): ("D", "enhanced_review"),
            (599, 550): ("E", "require_strong_income"),
            (549, 500): ("F", "usually_decline"),
            (499, 300): ("G", "decline"),
        }.items()
        for score in scores
    },
    "rate": {
        (grade, rate): (band_position, rate > 20, rate > 25)
        for grade, start, end in zip(
            "ABCDEF", (5, 8, 11, 14, 18, 22), (8, 11, 14, 18, 22, 26)
        )
        for rate, band_position in {
            start - 0.01: "below",
            start: "within",
            end - 0.01: "within",
            end: "above",
        }.items()
    }
    | {
        ("E", 20): ("within", False, False),
        ("E", 20.01): ("within", True, False),
        ("G", 25): ("below", True, False),
        ("G", 25.01): ("below", True, True),
        ("G", 25.99): ("below", True, True),
        ("G", 26): ("within", True, True),
    },
}


@pytest.fixture
def stored(spark, small_dir, tmp_path):
    """Return a function that writes rows as a sample table. Omitted columns get nulls or valid loan defaults."""

    def write_table(table_name, rows):
        sample_df = load_table(spark, small_dir, table_name)
        if table_name == "loans":
            numeric_defaults = {
                column: 1 for column, dtype in sample_df.dtypes if dtype != "string"
            }
            string_defaults = {
                "int_rate": "9%",
                "revol_util": "9%",
                "earliest_cr_line": "Jan-2000",
                "issue_d": "Jan-2015",
            }
            rows = [
                numeric_defaults | string_defaults | {"loan_status": "Fully Paid"} | row
                for row in rows
            ]
        keyed_rows = (
            {sample_df.columns[0]: row_id} | row for row_id, row in enumerate(rows)
        )
        make_dataframe(spark, keyed_rows, sample_df.schema.toDDL()).write.parquet(
            table_path(str(tmp_path), table_name)
        )
        return str(tmp_path)

    return write_table


@pytest.mark.parametrize("rule", RULES)
def test_both_sides_of_every_policy_boundary(spark, rule):
    dtypes = {"grade": "string", "verification_status": "string"}
    schema = ", ".join(
        [
            "prediction_id long",
            *(f"{name} {dtypes.get(name, 'double')}" for name in RULES[rule][1]),
        ]
    )
    input_df = create_local_dataframe(
        spark,
        [(n, *fields) for n, fields in enumerate(EXPECTED_FINDINGS[rule])],
        schema,
    )
    actual = [row[1:] for row in sorted(policy_findings(input_df, rule).collect())]
    assert dict(zip(EXPECTED_FINDINGS[rule], actual)) == EXPECTED_FINDINGS[rule]


def test_risk_tier_boundaries(spark, stored):
    data_dir = stored(
        "predictions",
        [
            {"default_probability": p}
            for p in (0.125, 0.1499, 0.15, 0.3499, 0.35, 0.375)
        ],
    )
    assert [
        row[1:] for row in sorted(scoring.risk_tiers(spark, data_dir).collect())
    ] == [
        (88, "Low", "Approve"),
        (85, "Low", "Approve"),
        (85, "Medium", "Review"),
        (65, "Medium", "Review"),
        (65, "High", "Decline"),
        (62, "High", "Decline"),
    ]


def test_request_feature_defaults_and_indicators(spark, stored):
    levels = {
        "grade": list("BCDEFG"),
        "home_ownership": ["MORTGAGE", "NONE", "OTHER", "OWN", "RENT"],
        "purpose": "credit_card debt_consolidation educational home_improvement house major_purchase medical "
        "moving other renewable_energy small_business vacation wedding".split(),
        "term": ["60"],
        "verification_status": ["Source Verified", "Verified"],
    }
    unknown_levels = dict.fromkeys(levels, "?")
    pairs = [(name, level) for name in levels for level in levels[name]]
    requests = [
        {},
        unknown_levels,
        *(unknown_levels | {name: level} for name, level in pairs),
    ]
    data_dir = stored(
        "score_requests", [{"payload": json.dumps({"data": data})} for data in requests]
    )
    defaults_row, *other_rows = sorted(
        scoring.request_features(spark, data_dir).collect()
    )
    assert defaults_row[1:19] == (
        10000,
        12,
        300,
        60000,
        5,
        15,
        10000,
        40,
        8,
        20,
        0,
        0,
        680,
        684,
        1,
        0,
        40,
        3,
    )
    assert defaults_row[19:25] == pytest.approx((1 / 6, 0.4, 0.06, 0, 0.4, 10))
    assert defaults_row.indicators == ["home_ownership_RENT", "purpose_other"]
    assert [row.indicators for row in other_rows] == [
        [],
        *([f"{name}_{level}"] for name, level in pairs),
    ]


def test_form_scoring_fills_blanks_with_zero_and_truncates_counts(spark, stored):
    split = {
        "split_feature": "open_acc",
        "threshold": 3.0,
        "left_child": 1,
        "right_child": 2,
        "cover": 2.0,
    }
    leaves = [{"cover": 1.0, "leaf_value": value} for value in (0.1, 0.4)]
    stored("model_trees", [{"model_name": "forest", "nodes": [split, *leaves]}])
    data_dir = stored(
        "form_entries",
        [{"grade": ""}, {"open_acc": 3.9}, {"open_acc": 4.0, "grade": "A"}],
    )
    scores = sorted(scoring.score_form_entries(spark, data_dir).collect())
    assert [row[1:4] for row in scores] == [(16, 0.1, 90), (15, 0.1, 90), (14, 0.4, 60)]


def test_top_contributions_and_labels(spark, stored):
    attributions = [
        ("a", 0.01),
        ("b", -0.3),
        (None, 9.0),
        ("c", 0.1425),
        ("d", 0.3),
        ("e", 0.0),
        ("f", None),
    ]
    data_dir = stored(
        "predictions", [{"default_probability": 0.3105, "attributions": attributions}]
    )
    assert [
        row[1:]
        for row in sorted(explanation.top_contributions(spark, data_dir).collect())
    ] == [
        (1, "b", -0.3, False),
        (2, "d", 0.3, True),
        (3, "c", 0.1425, True),
        (4, "a", 0.01, True),
        (5, "e", 0.0, False),
    ]
    labels = ["b -0.300", "d +0.300", "c +0.143", "a +0.010", "e 0.000"]
    assert scoring.score_responses(spark, data_dir).first()[1:3] == ("31.1%", labels)


def test_underwriting_review_and_classification_report_for_single_endpoint(
    spark, stored
):
    rows = [
        {"default_probability": 0.5, "loan_status": "Default", "dti": 44.0},
        {"default_probability": 0.6, "loan_status": "Fully Paid", "dti": 36.0},
        {
            "default_probability": 0.4,
            "loan_status": "Fully Paid",
            "grade": "A",
            "int_rate": 9.0,
        },
        {"default_probability": 0.4, "loan_status": "Fully Paid"},
    ]
    data_dir = stored("predictions", [row | {"endpoint_id": 1} for row in rows])
    assert underwriting.underwriting_review(spark, data_dir).collect() == [
        (1, "Decline", 4, 1, 1, 2, 1)
    ]
    assert {
        row.report_row: row[2:]
        for row in evaluation.classification_report(spark, data_dir).collect()
    } == {
        "paid": pytest.approx((1, 2 / 3, 0.8, 3, 0.75)),
        "default": pytest.approx((0.5, 1, 2 / 3, 1, 0.75)),
        "macro_avg": pytest.approx((0.75, 5 / 6, 11 / 15, 4, 0.75)),
        "weighted_avg": pytest.approx((0.875, 0.75, 23 / 30, 4, 0.75)),
    }


def test_inferred_column_types(spark, stored):
    raw_lines = ["banner", "id,dti,gaps,note", "1,1.5,2,x", "2,2,NA,3"]
    lines = [
        {"file_name": "a", "line_no": n, "line_text": text}
        for n, text in enumerate(raw_lines, 1)
    ]
    column_types = collect_by_key(
        ingestion.export_column_types(spark, stored("export_lines", lines)),
        "column_name",
    )
    assert [
        column_types[name][2:] for name in ("id", "dti", "gaps", "note", "grade")
    ] == [
        (True, 1, "integer", 0),
        (True, 2, "float", 0),
        (False, 3, "float", 1),
        (False, 4, "text", 0),
        (True, None, "absent", None),
    ]


def test_correlations(spark, stored):
    rows = zip(
        (1, 2, 3, 4), (1, 3, 2, 4), ("Fully Paid", "Fully Paid", "Default", "Default")
    )
    data_dir = stored(
        "loans", [dict(zip(("dti", "loan_amnt", "loan_status"), row)) for row in rows]
    )
    matrix = {
        row[:2]: row.correlation
        for row in exploration.correlation_matrix(spark, data_dir).collect()
    }
    assert (matrix["dti", "loan_amnt"], matrix["dti", "open_acc"]) == (
        pytest.approx(0.8),
        None,
    )
    strongest = (
        exploration.target_correlation(spark, data_dir).where("place = 1").first()
    )
    assert (strongest.feature, strongest.correlation) == (
        "dti",
        pytest.approx(0.8**0.5),
    )


def test_histograms_and_drift_for_uniform_feature(spark, stored):
    issue_dates = ("Jan-2015", "Jan-2016")
    stored(
        "loans",
        [
            {"dti": n, "issue_d": issue_dates[n >= 40], "grade": "AB"[n % 2]}
            for n in range(80)
        ],
    )
    stored(
        "monitor_features",
        [
            {
                "feature": "grade_B",
                "value_type": "categorical",
                "variable_type": "feature",
            }
        ],
    )
    data_dir = stored("predictions", [{"dti": 1.0, "grade": grade} for grade in "ABBB"])
    is_dti = col("feature") == "dti"

    baseline = monitoring.baseline_histograms(spark, data_dir).where(is_dti).collect()
    assert [row.n_loans for row in baseline] == [2] * 40
    by_class = exploration.class_histograms(spark, data_dir).where(is_dti).collect()
    assert sum(row.n_loans for row in by_class) == 79
    assert sum(row.density for row in by_class) * 78 / 40 == pytest.approx(1)
    bins = sorted(monitoring.psi_bins(spark, data_dir).where(is_dti).collect())
    assert [(row.n_baseline, row.n_current) for row in bins] == [(8, 4), *[(8, 0)] * 9]
    vintages = monitoring.vintage_drift(spark, data_dir).where(is_dti).collect()
    assert [row.psi for row in vintages] == pytest.approx(
        [5 * 0.1 * log(2) + 5 * 0.0999 * log(1000)] * 2, abs=1e-4
    )
    assert monitoring.categorical_psi(spark, data_dir).first().psi == pytest.approx(
        0.25 * log(3), abs=1e-4
    )


def test_high_scenario_causes_similar_drift_in_both_utilization_features(
    spark, medium_dir
):
    drift = collect_by_key(
        monitoring.stress_scenario_drift(spark, medium_dir), "scenario", "feature"
    )
    assert (
        0.1
        < drift["high", "credit_utilization"].psi
        < drift["high", "revol_util"].psi
        < 1
    )
