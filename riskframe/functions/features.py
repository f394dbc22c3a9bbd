"""The six derived risk features. Training, scoring and monitoring all use these definitions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, lit, try_divide, when

from riskframe.loans import AS_OF, DEFAULT_STATUSES, PAID_STATUS, RESOLVED_STATUSES

_DAYS_PER_YEAR = 365.25


def is_resolved(status: Column) -> Column:
    return status.isin(*RESOLVED_STATUSES)


def default_label(status: Column) -> Column:
    """Return 1 for a default, 0 for a repaid loan and null if the outcome is unknown."""
    return when(status.isin(*DEFAULT_STATUSES), 1).when(status == PAID_STATUS, 0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return when(denominator > 0, try_divide(numerator, denominator))


def credit_utilization(percent: Column) -> Column:
    """Clip a percentage to [0, 100] and convert it to a fraction. Nulls propagate."""
    return when(percent < 0, 0.0).when(percent > 100, 1.0).otherwise(percent / 100)


def has_derogatory_mark(public_records: Column, delinquencies: Column) -> Column:
    return when((public_records > 0) | (delinquencies > 0), 1).otherwise(0)


def years_since(start_date: Column, as_of: date) -> Column:
    return datediff(lit(as_of), start_date) / _DAYS_PER_YEAR


def derived_features(as_of: date = AS_OF) -> dict[str, Column]:
    """Return the feature expressions by name. Input columns must already be typed and free of NaN."""
    income = col("annual_inc")
    return {
        "loan_to_income": safe_divide(col("loan_amnt"), income),
        "credit_utilization": credit_utilization(col("revol_util")),
        "payment_to_income": safe_divide(col("installment") * 12, income),
        "has_derog": has_derogatory_mark(col("pub_rec"), col("delinq_2yrs")),
        "credit_breadth": safe_divide(col("open_acc"), col("total_acc")),
        "credit_age_years": years_since(col("earliest_cr_line"), as_of),
    }
