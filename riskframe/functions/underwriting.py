"""Underwriting policy rules as column expressions. Each check returns a struct of results.

Missing numeric values must be null, not NaN.
"""

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, struct, upper, when

from riskframe.functions.columns import first_match, lookup
from riskframe.functions.features import safe_divide
from riskframe.functions.text import strip

# Bands as (inclusive upper bound, name, action).
DTI_BANDS = (
    (20, "low", "eligible"),
    (35, "moderate", "standard"),
    (43, "elevated", "senior_review"),
    (inf, "high", "decline_unless_compensated"),
)
UTILIZATION_BANDS = (
    (30, "acceptable", "no_review"),
    (60, "moderate", "consider_with_dti"),
    (80, "high", "request_explanation"),
    (inf, "very_high", "decline_unless_compensated"),
)
LOAN_TO_INCOME_BANDS = (
    (0.20, "low", "standard"),
    (0.35, "moderate", "standard"),
    (0.50, "elevated", "verify_income"),
    (inf, "high", "senior_review"),
)
ELEVATED_DTI_THRESHOLD = 35

# Interest rate range per grade as (inclusive lower bound, exclusive upper bound).
RATE_BANDS = {
    "A": (5, 8),
    "B": (8, 11),
    "C": (11, 14),
    "D": (14, 18),
    "E": (18, 22),
    "F": (22, 26),
    "G": (26, inf),
}
INCOME_CHECK_RATE_THRESHOLD = 20
COST_NOTICE_RATE_THRESHOLD = 25

# Grades as (minimum credit score, grade, action).
CREDIT_SCORE_GRADES = (
    (750, "A", "standard"),
    (700, "B", "standard"),
    (650, "C", "standard"),
    (600, "D", "enhanced_review"),
    (550, "E", "require_strong_income"),
    (500, "F", "usually_decline"),
    (-inf, "G", "decline"),
)

# Income verification levels from least to most strict, and the loan amounts that require them.
VERIFICATION_LEVELS = ("Not Verified", "Source Verified", "Verified")
SOURCE_VERIFIED_AMOUNT_THRESHOLD = 10_000
VERIFIED_AMOUNT_THRESHOLD = 25_000

BLOCKING_ACTIONS = ("decline", "usually_decline", "decline_unless_compensated")


def _literal_struct(**fields: str | float) -> Column:
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def _assign_band(value: Column, bands: Sequence[tuple[float, str, str]]) -> Column:
    return first_match(
        (value <= bound, _literal_struct(band=band, policy_action=action))
        for bound, band, action in bands
    )


def debt_check(dti: Column) -> Column:
    """Return the debt-to-income band and its policy action."""
    return _assign_band(dti, DTI_BANDS)


def utilization_check(revol_util: Column) -> Column:
    """Return the revolving utilization band and its policy action."""
    return _assign_band(revol_util, UTILIZATION_BANDS)


def loan_size_check(amount: Column, income: Column, dti: Column) -> Column:
    """Return the loan-to-income ratio, band and policy action. High-band loans with elevated DTI are declined."""
    loan_to_income = safe_divide(amount, income)
    band_result = _assign_band(loan_to_income, LOAN_TO_INCOME_BANDS)
    is_overextended = (band_result.band == "high") & (dti > ELEVATED_DTI_THRESHOLD)
    return struct(
        loan_to_income.alias("loan_to_income"),
        band_result.band.alias("band"),
        when(is_overextended, "decline")
        .otherwise(band_result.policy_action)
        .alias("policy_action"),
    )


def rate_check(grade: Column, rate: Column) -> Column:
    """Compare the rate with its grade's range and flag rates that require an income check or cost notice."""
    bands = {
        name: _literal_struct(start=float(start), end=float(end))
        for name, (start, end) in RATE_BANDS.items()
    }
    bands_by_grade = create_map(
        *(expr for name, band in bands.items() for expr in (lit(name), band))
    )
    band = bands_by_grade[upper(strip(grade))]
    start, end = band.start, band.end
    rate_fit = (
        when(rate < start, "below")
        .when(rate < end, "within")
        .when(rate >= end, "above")
    )
    return struct(
        rate_fit.alias("rate_fit"),
        (rate > INCOME_CHECK_RATE_THRESHOLD).alias("needs_income_check"),
        (rate > COST_NOTICE_RATE_THRESHOLD).alias("needs_cost_notice"),
    )


def derogatory_check(public_records: Column, delinquencies: Column) -> Column:
    """Return the number of derogatory marks and the policy action. Null counts are treated as 0."""
    marks = coalesce(public_records, lit(0.0)) + coalesce(delinquencies, lit(0.0))
    action = (
        when(marks < 1, "no_impact")
        .when(marks < 2, "document")
        .otherwise("senior_review")
    )
    return struct(marks.alias("marks"), action.alias("policy_action"))


def verification_check(amount: Column, grade: Column, status: Column) -> Column:
    """Compare the actual income verification level with the level required for the amount and grade."""
    normalized_grade = upper(strip(grade))
    required = (
        when(
            (amount > VERIFIED_AMOUNT_THRESHOLD) | normalized_grade.isin("E", "F", "G"),
            2,
        )
        .when(
            (amount >= SOURCE_VERIFIED_AMOUNT_THRESHOLD)
            | normalized_grade.isin("C", "D"),
            1,
        )
        .otherwise(0)
    )
    level_names = dict(enumerate(VERIFICATION_LEVELS))
    actual = lookup(
        strip(status), {name: level for level, name in level_names.items()}, otherwise=0
    )
    return struct(
        lookup(required, level_names).alias("required_level"),
        lookup(actual, level_names).alias("actual_level"),
        (actual < required).alias("escalate"),
    )


def credit_score_check(fico: Column) -> Column:
    """Return the grade implied by a credit score and its policy action."""
    return first_match(
        (fico >= min_score, _literal_struct(implied_grade=grade, policy_action=action))
        for min_score, grade, action in CREDIT_SCORE_GRADES
    )
