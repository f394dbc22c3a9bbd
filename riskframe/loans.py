"""Schema, outcome statuses and model feature definitions for the loan dataset."""

from datetime import date

LABEL = "is_default"

# The train/test split column and its two values.
SPLIT, TRAIN, TEST = "split_name", "train", "test"

# Statuses of loans whose outcome is known. They are matched exactly.
PAID_STATUS = "Fully Paid"
DEFAULT_STATUSES = ("Charged Off", "Default")
RESOLVED_STATUSES = (PAID_STATUS, *DEFAULT_STATUSES)

# Credit age is computed as of a fixed date, so that features are reproducible across runs.
AS_OF = date(2019, 1, 1)

# Columns required to process a loan table and to explain a decision.
REQUIRED_FIELDS = ("loan_amnt", "int_rate", "annual_inc", "dti")
REQUIRED_COLUMNS = ("loan_status", *REQUIRED_FIELDS)

# Schema of the raw loan dataset.
LOAN_COLUMNS = {
    "id": "bigint",
    "member_id": "bigint",
    "loan_status": "string",
    "loan_amnt": "double",
    "int_rate": "string",
    "installment": "double",
    "grade": "string",
    "sub_grade": "string",
    "term": "string",
    "purpose": "string",
    "title": "string",
    "emp_title": "string",
    "annual_inc": "double",
    "verification_status": "string",
    "home_ownership": "string",
    "emp_length": "double",
    "addr_state": "string",
    "zip_code": "string",
    "dti": "double",
    "revol_bal": "double",
    "revol_util": "string",
    "open_acc": "int",
    "total_acc": "int",
    "pub_rec": "int",
    "delinq_2yrs": "int",
    "earliest_cr_line": "string",
    "fico_range_low": "int",
    "fico_range_high": "int",
    "inq_last_6mths": "int",
    "mort_acc": "int",
    "open_rv_12m": "int",
    "bc_util": "double",
    "num_bc_tl": "int",
    "issue_d": "string",
    "url": "string",
    "description": "string",
    "policy_code": "int",
}

# Columns selected from an export for analysis.
KNOWN_COLUMNS = {
    name: dtype for name, dtype in LOAN_COLUMNS.items() if name != "emp_title"
}

# Numeric application fields in model order, with the default used to score a missing value.
NUMERIC_DEFAULTS = {
    "loan_amnt": 10000.0,
    "int_rate": 12.0,
    "installment": 300.0,
    "annual_inc": 60000.0,
    "emp_length": 5.0,
    "dti": 15.0,
    "revol_bal": 10000.0,
    "revol_util": 40.0,
    "open_acc": 8.0,
    "total_acc": 20.0,
    "pub_rec": 0.0,
    "delinq_2yrs": 0.0,
    "fico_range_low": 680.0,
    "fico_range_high": 684.0,
    "inq_last_6mths": 1.0,
    "mort_acc": 0.0,
    "bc_util": 40.0,
    "num_bc_tl": 3.0,
}
NUMERIC_FIELDS = tuple(NUMERIC_DEFAULTS)

# The loan dataset has one numeric column that applications don't include.
LOAN_NUMERIC_FIELDS = (*NUMERIC_FIELDS, "open_rv_12m")

# Derived features in model order, mapped to their input columns.
DERIVED_INPUTS = {
    "loan_to_income": ("loan_amnt", "annual_inc"),
    "credit_utilization": ("revol_util",),
    "payment_to_income": ("installment", "annual_inc"),
    "has_derog": ("pub_rec", "delinq_2yrs"),
    "credit_breadth": ("open_acc", "total_acc"),
    "credit_age_years": ("earliest_cr_line",),
}
DERIVED_FEATURES = tuple(DERIVED_INPUTS)

# Categorical application fields, with the default level used to score a missing value.
CATEGORY_DEFAULTS = {
    "grade": "A",
    "home_ownership": "RENT",
    "purpose": "other",
    "term": "36",
    "verification_status": "Not Verified",
}
CATEGORIES = tuple(CATEGORY_DEFAULTS)

# Levels that are one-hot encoded in the feature layout of the served models.
SERVING_LEVELS = {
    "grade": ("B", "C", "D", "E", "F", "G"),
    "home_ownership": ("MORTGAGE", "NONE", "OTHER", "OWN", "RENT"),
    "purpose": (
        "credit_card",
        "debt_consolidation",
        "educational",
        "home_improvement",
        "house",
        "major_purchase",
        "medical",
        "moving",
        "other",
        "renewable_energy",
        "small_business",
        "vacation",
        "wedding",
    ),
    "term": ("60",),
    "verification_status": ("Source Verified", "Verified"),
}

# Raw features used in exploratory analysis of distributions and correlations.
KEY_FEATURES = (
    "loan_amnt",
    "int_rate",
    "annual_inc",
    "dti",
    "revol_util",
    "installment",
    "open_acc",
    "pub_rec",
)

# Features monitored for drift.
MONITORED_FEATURES = (
    "dti",
    "int_rate",
    "loan_amnt",
    "annual_inc",
    "revol_util",
    "loan_to_income",
    "credit_utilization",
    "payment_to_income",
)

# Features that raise a data quality alert when missing from scored traffic.
QUALITY_FEATURES = (
    *MONITORED_FEATURES,
    "installment",
    "fico_range_low",
    "fico_range_high",
)
