"""DuckDB SQL equivalents of the exploration queries."""

from riskframe.loans import CATEGORIES, DERIVED_FEATURES, KEY_FEATURES, LOAN_COLUMNS
from riskframe.queries.common_sql import (
    CLEAN_LOANS,
    CLEAN_NUMERIC_COLUMNS,
    LOAN_FEATURES,
    expand_template,
    equal_width_bins,
    unpivot_features,
    number,
)
from riskframe.queries.preparation_sql import VOCABULARY

_DOUBLE_COLUMNS = [name for name, dtype in LOAN_COLUMNS.items() if dtype == "double"]
_LOANS_WITHOUT_NAN = f"(SELECT * REPLACE ({expand_template(number('@') + ' AS @', _DOUBLE_COLUMNS)}) FROM loans)"
_NULL_COUNT_TEMPLATE = "SELECT '@' AS column_name, count(*) - count(@) AS n_missing, count(*) AS n FROM book"


def _default_rates_sql(group_col: str, order: str) -> str:
    return f"""
    WITH {LOAN_FEATURES},
    rates AS (
        SELECT {group_col}, count(*) AS n_loans, sum(is_default)::BIGINT AS n_defaults,
            sum(is_default) / count(*) AS default_rate
        FROM resolved WHERE {group_col} IS NOT NULL GROUP BY ALL)
    SELECT *, row_number() OVER (ORDER BY {order})::INT AS place FROM rates"""


NULL_RANKING = f"""
WITH book AS {_LOANS_WITHOUT_NAN}, gaps AS ({expand_template(_NULL_COUNT_TEMPLATE, LOAN_COLUMNS, " UNION ALL ")})
SELECT column_name, n_missing, n_missing / n AS missing_share, 5 * n_missing > 2 * n AS too_sparse,
    row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS place
FROM gaps WHERE n_missing > 0"""

DUPLICATE_LOANS = f"""
WITH versions AS (SELECT *, count(*) AS n FROM {_LOANS_WITHOUT_NAN} GROUP BY ALL)
SELECT id, sum(n)::BIGINT AS n_rows, count(*) AS n_versions, sum(n - 1)::BIGINT AS n_copies
FROM versions GROUP BY id HAVING sum(n) > 1"""

STATUS_BREAKDOWN = f"""
WITH {LOAN_FEATURES}
SELECT DISTINCT loan_status, is_default, count(*) OVER (PARTITION BY loan_status) AS n_loans,
    count(*) OVER (PARTITION BY loan_status) / count(*) OVER () AS share,
    count(*) OVER (PARTITION BY is_default) AS n_outcome, avg(is_default) OVER () AS default_rate
FROM resolved"""

DEFAULT_RATE_BY_GRADE = _default_rates_sql("grade", "grade")
DEFAULT_RATE_BY_PURPOSE = _default_rates_sql("purpose", "default_rate DESC, purpose")
DEFAULT_RATE_BY_OWNERSHIP = _default_rates_sql(
    "home_ownership", "default_rate DESC, home_ownership"
)

CLASS_HISTOGRAMS = f"""
WITH {CLEAN_LOANS},
observed AS (
    {unpivot_features("resolved", KEY_FEATURES, "is_default,")}
    UNION ALL {unpivot_features("clean", DERIVED_FEATURES, "is_default,")}),
cutoffs AS (SELECT feature, is_default, quantile_cont(x, 0.99) AS cutoff FROM observed GROUP BY ALL),
binnable AS (
    SELECT * FROM observed JOIN cutoffs USING (feature, is_default) WHERE x <= cutoff + 1e-9),
{equal_width_bins("feature, is_default")}
SELECT * EXCLUDE (feature_mean) FROM histogram"""

CORRELATION_MATRIX = f"""
WITH {LOAN_FEATURES},
keyed AS MATERIALIZED (SELECT row_number() OVER () AS row_key, * FROM resolved),
observed AS ({unpivot_features("keyed", (*KEY_FEATURES, "is_default"), "row_key,")}),
variables AS (SELECT unnest({[*KEY_FEATURES, "is_default"]}) AS feature),
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_pairs,
        CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
    FROM observed a JOIN observed b USING (row_key)
    WHERE a.x IS NOT NULL AND b.x IS NOT NULL GROUP BY ALL)
SELECT feature_a, feature_b, coalesce(n_pairs, 0) AS n_pairs, correlation
FROM (SELECT a.feature AS feature_a, b.feature AS feature_b FROM variables a, variables b)
LEFT JOIN measured USING (feature_a, feature_b)"""

TARGET_CORRELATION = f"""
SELECT feature_a AS feature, correlation, abs(correlation) AS strength,
    row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature_a)::INT AS place
FROM ({CORRELATION_MATRIX}) WHERE feature_b = 'is_default' AND feature_a <> 'is_default'"""

CLEAN_COLUMN_SUMMARY = f"""
WITH {CLEAN_LOANS}, {VOCABULARY},
flags AS (
    SELECT indicator_name AS feature FROM vocabulary, keeps
    WHERE level_no > 0 AND ({expand_template("category = '@' AND keeps.@", CATEGORIES, " OR ")})),
observed AS (
    {unpivot_features("clean", ("is_default", *CLEAN_NUMERIC_COLUMNS))}
    UNION ALL SELECT feature, list_contains(indicators, feature)::DOUBLE FROM clean, flags),
described AS (
    SELECT * FROM kept_features WHERE feature IS NOT NULL
    UNION ALL SELECT 'is_default' UNION ALL SELECT * FROM flags)
SELECT feature AS column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS minimum, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, max(x) AS maximum
FROM described LEFT JOIN observed USING (feature) GROUP BY ALL"""

HEADLINE_FINDINGS = f"""
WITH {CLEAN_LOANS}
SELECT (SELECT count(*) FROM loans) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE loans))::INT AS n_columns,
    (SELECT count(*) FROM ({NULL_RANKING}) WHERE too_sparse)::INT AS n_sparse_columns,
    (SELECT count(*) FROM resolved) AS n_resolved,
    (SELECT avg(is_default) FROM resolved) AS default_rate,
    (SELECT first(grade ORDER BY default_rate DESC, grade) FROM ({DEFAULT_RATE_BY_GRADE}))
        AS riskiest_grade,
    (SELECT purpose FROM ({DEFAULT_RATE_BY_PURPOSE}) WHERE place = 1) AS riskiest_purpose,
    (SELECT home_ownership FROM ({DEFAULT_RATE_BY_OWNERSHIP}) WHERE place = 1) AS riskiest_ownership,
    (SELECT feature FROM ({TARGET_CORRELATION}) WHERE place = 1) AS strongest_feature,
    count(*) AS n_clean, avg(is_default) AS clean_default_rate
FROM clean"""
