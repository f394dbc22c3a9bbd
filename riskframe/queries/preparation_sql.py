"""DuckDB SQL equivalents of the preparation queries, except those returning random samples."""

from riskframe.loans import (
    LOAN_NUMERIC_FIELDS,
    CATEGORIES,
    DERIVED_FEATURES,
    LOAN_COLUMNS,
)
from riskframe.queries.common_sql import CLEAN_LOANS, LOAN_FEATURES, expand_template

VOCABULARY = f"""
levels AS (
    {expand_template("SELECT '@' AS category, @ AS level_name FROM resolved", CATEGORIES, " UNION ALL ")}),
numbered_levels AS (
    SELECT category, level_name, count(*) AS n_loans,
        row_number() OVER (PARTITION BY category ORDER BY level_name)::INT - 1 AS level_no
    FROM levels WHERE level_name IS NOT NULL GROUP BY category, level_name),
vocabulary AS (
    SELECT category, level_name, level_no,
        CASE WHEN level_no > 0 THEN category || '_' || level_name END AS indicator_name, n_loans
    FROM numbered_levels)"""

TRAINING_TABLE = f"WITH {CLEAN_LOANS} SELECT * EXCLUDE (row_key, issue_d) FROM clean"

ENGINEERED_FEATURES = f"""
WITH {LOAN_FEATURES}
SELECT id, is_default, int_rate, revol_util, term, {expand_template("@", DERIVED_FEATURES)} FROM loan_features"""

CATEGORY_VOCABULARY = f"WITH {LOAN_FEATURES}, {VOCABULARY} SELECT * FROM vocabulary"

CLEANING_FUNNEL = f"""
WITH {CLEAN_LOANS},
stages(stage_no, stage, n_rows, default_rate) AS (
    SELECT 1, 'raw', count(*), NULL FROM loans
    UNION ALL SELECT 2, 'resolved', count(*), avg(is_default) FROM resolved
    UNION ALL SELECT 3, 'complete', count(*), avg(is_default) FROM clean)
SELECT stage_no, stage, n_rows,
    coalesce(lag(n_rows) OVER (ORDER BY stage_no) - n_rows, 0) AS n_removed, default_rate
FROM stages"""

CLASS_WEIGHTS = f"""
WITH {LOAN_FEATURES}
SELECT id, is_default,
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY is_default)) AS balanced_weight,
    CASE is_default WHEN 1 THEN sum(1 - is_default) OVER () / sum(is_default) OVER () ELSE 1 END
        AS positive_weight
FROM resolved"""

SPLIT_DEFAULT_RATES = f"""
WITH {LOAN_FEATURES},
sizes AS (
    SELECT count(*) AS n, sum(is_default)::BIGINT AS d, (n + 4) // 5 AS test_n,
        (2 * d * test_n + n) // nullif(2 * n, 0) AS test_d
    FROM resolved),
splits(split_name, n_loans, n_defaults) AS (
    SELECT 'test', test_n, test_d FROM sizes UNION ALL SELECT 'train', n - test_n, d - test_d FROM sizes)
SELECT *, n_defaults / n_loans AS default_rate FROM splits WHERE n_loans > 0"""

_NULL_RATE_TEMPLATE = "SELECT '@', coalesce(avg((@ IS NULL)::INT), 0) FROM "

COLUMN_FATES = f"""
WITH {LOAN_FEATURES},
shares(column_name, missing_share) AS (
    {expand_template(_NULL_RATE_TEMPLATE + "typed_loans UNION ALL", LOAN_NUMERIC_FIELDS, " ")}
    {expand_template(_NULL_RATE_TEMPLATE + "loans", [name for name in LOAN_COLUMNS if name not in LOAN_NUMERIC_FIELDS], " UNION ALL ")})
SELECT *, CASE
    WHEN column_name = 'id' THEN 'key' WHEN column_name = 'loan_status' THEN 'label'
    WHEN missing_share > 0.4 THEN 'too_sparse' WHEN column_name IN {LOAN_NUMERIC_FIELDS} THEN 'feature'
    WHEN column_name IN {CATEGORIES} THEN 'indicators'
    WHEN column_name = 'earliest_cr_line' THEN 'derived_only' ELSE 'unused' END AS fate
FROM shares"""
