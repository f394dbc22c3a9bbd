"""Tests for cleaning and encoding on small, handcrafted loan datasets."""

from datetime import date

import pytest

from riskframe.loans import LOAN_COLUMNS
from riskframe.operators.cleaning import clean_loans, fit_cleaning
from riskframe.operators.encoding import SERVING_LAYOUT, FeatureLayout
from riskframe.plans.preparation import preprocess
from riskframe.queries.exploration import describe_clean_loans
from tests.support import NAN, read_json_lines, collect_by_key, make_dataframe

SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in LOAN_COLUMNS.items())
BASE_LOAN = {name: 2 for name, dtype in LOAN_COLUMNS.items() if dtype != "string"} | {
    "loan_status": "Fully Paid",
    "int_rate": "10%",
    "revol_util": "50%",
    "earliest_cr_line": "Jan-2015",
    "grade": "A",
}


def make_loans(spark, *overrides):
    return make_dataframe(
        spark,
        (BASE_LOAN | {"id": n} | override for n, override in enumerate(overrides)),
        SCHEMA,
    )


def test_drops_columns_only_above_missing_value_threshold(spark):
    missing_values = {"dti": NAN, "annual_inc": None, "loan_status": "Current"}
    invalid_date = {"earliest_cr_line": "unknown"}
    rules = fit_cleaning(
        make_loans(
            spark, *[missing_values] * 4, {"annual_inc": None}, *[invalid_date] * 5
        )
    )
    assert {"dti", "credit_age_years"} <= set(rules.numeric_features)
    assert not {"annual_inc", "loan_to_income", "payment_to_income"} & set(
        rules.numeric_features
    )


def test_cleaning_requires_label_and_numeric_features_but_allows_null_categories(spark):
    loans = make_loans(
        spark,
        {"loan_status": "Default"},
        {"grade": None},
        {"loan_status": "fully paid"},
        {"annual_inc": 0},
        {"earliest_cr_line": "2015-01"},
    )
    clean_by_id = collect_by_key(clean_loans(loans, as_of=date(2016, 1, 1)), "id")
    assert {key: row.is_default for key, row in clean_by_id.items()} == {0: 1, 1: 0}
    assert clean_by_id[0].credit_age_years == pytest.approx(365 / 365.25)


def test_one_hot_encoding_is_case_sensitive(spark, tmp_path):
    grades = [{"grade": level} for level in ("B", None, "A", "b")]
    only_in_removed_row = {"grade": "C.1", "dti": None}
    only_in_open_loan = {"grade": "0", "loan_status": "Current"}
    preprocess(
        make_loans(spark, *grades, only_in_removed_row, only_in_open_loan),
        str(tmp_path),
    )

    clean_df = spark.read.parquet(str(tmp_path / "clean"))
    assert FeatureLayout.of_table(clean_df).indicators == (
        "grade_B",
        "grade_C.1",
        "grade_b",
    )
    assert [row[-3:] for row in sorted(clean_df.collect())] == [
        (1, 0, 0),
        (0, 0, 0),
        (0, 0, 0),
        (0, 0, 1),
    ]
    assert not {"loan_status", "member_id", "title", "grade"} & set(clean_df.columns)
    [report] = read_json_lines(tmp_path / "cleaning_report")
    assert (report["n_raw"], report["n_resolved"], report["n_clean"]) == (6, 5, 4)
    assert "description" in report["sparse_columns"]


def test_cleaning_accepts_different_types_and_missing_columns(spark):
    row = {
        "loan_status": "Default",
        "int_rate": 9.5,
        "emp_length": "10+ years",
        "dti": " 3",
    }
    loans = make_dataframe(
        spark,
        [row],
        "loan_status string, int_rate double, emp_length string, dti string",
    )
    assert clean_loans(loans).first().asDict() == {
        "id": None,
        "is_default": 1,
        "int_rate": 9.5,
        "emp_length": 10.0,
        "dti": 3.0,
    }


def test_serving_layout_has_51_features():
    assert (len(SERVING_LAYOUT.names), len(SERVING_LAYOUT.indicators)) == (51, 27)


def test_max_levels_applies_only_to_wide_table(spark, tmp_path):
    loans = make_loans(spark, *({"purpose": f"p{n:05d}"} for n in range(10_500)))
    loans.write.parquet(str(tmp_path / "loans.parquet"))
    summary = collect_by_key(describe_clean_loans(spark, str(tmp_path)), "column_name")
    assert sum(name.startswith("purpose_") for name in summary) == 10_499
    assert summary["purpose_p00001"][1:] == pytest.approx(
        (10_500, 1 / 10_500, 10_500**-0.5, 0, 0, 0, 0, 1)
    )
    with pytest.raises(ValueError, match="max_levels"):
        preprocess(loans.where("id < 3"), str(tmp_path), max_levels=3)
    assert (
        len(
            preprocess(
                loans.where("id < 3"), str(tmp_path), max_levels=4
            ).layout.indicators
        )
        == 2
    )
