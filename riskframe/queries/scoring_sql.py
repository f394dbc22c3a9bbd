"""DuckDB SQL equivalents of the scoring queries."""

from riskframe.loans import (
    CATEGORIES,
    DERIVED_FEATURES,
    NUMERIC_FIELDS,
    REQUIRED_FIELDS,
)
from riskframe.operators.applications import FORM_AMOUNTS, FORM_COUNTS
from riskframe.queries.common_sql import (
    APPLICATIONS,
    PARSED_REQUESTS,
    REQUEST_APPLICATIONS,
    TRAFFIC,
    decision_columns,
    expand_template,
    number,
    tree_scores,
)
from riskframe.queries.explanation_sql import MAIN_FACTORS

TYPED_REQUESTS = f"""
WITH {PARSED_REQUESTS}
SELECT request_id, request_status,
    CASE request_status WHEN 'ok' THEN [
        name FOR name IN [{expand_template("CASE WHEN @ IS NULL THEN '@' END", REQUIRED_FIELDS)}]
        IF name IS NOT NULL] END AS missing_required,
    {expand_template("@", (*NUMERIC_FIELDS, *CATEGORIES))}, earliest_cr_line
FROM parsed"""

REQUEST_FEATURES = f"""
WITH {REQUEST_APPLICATIONS}
SELECT row_key AS request_id, {expand_template("@", (*NUMERIC_FIELDS, *DERIVED_FEATURES))}, indicators
FROM applications"""

REQUEST_SCORES = f"""
WITH RECURSIVE {REQUEST_APPLICATIONS}, {tree_scores("applications")}
SELECT request_id, endpoint_id, request_status, round(p, 4) AS default_probability, {decision_columns("p")}
FROM parsed LEFT JOIN scores ON row_key = request_id AND model_name = 'forest'"""

FORM_SCORES = f"""
WITH RECURSIVE filled AS (
    SELECT entry_id AS row_key, {expand_template("nullif(f.@, '') AS @", CATEGORIES)}, NULL::DATE AS first_credit,
        {expand_template("(f.@ IS NULL OR isnan(f.@))::INT", (*FORM_AMOUNTS, *FORM_COUNTS), " + ")}
            + {expand_template("(coalesce(f.@, '') = '')::INT", CATEGORIES, " + ")} AS n_blank,
        {expand_template(f"coalesce({number('@')}, 0) AS @", FORM_AMOUNTS)},
        {expand_template(f"trunc(coalesce({number('@')}, 0)) AS @", FORM_COUNTS)},
        5 AS emp_length, 680 AS fico_range_low, 684 AS fico_range_high, 1 AS inq_last_6mths,
        0 AS mort_acc, 40 AS bc_util, 3 AS num_bc_tl
    FROM form_entries f),
{APPLICATIONS}, {tree_scores("applications")}
SELECT row_key AS entry_id, n_blank, round(p, 4) AS default_probability, {decision_columns("p")}
FROM applications JOIN scores USING (row_key) WHERE model_name = 'forest'"""

RISK_TIERS = f"WITH {TRAFFIC} SELECT prediction_id, {decision_columns('default_probability')} FROM traffic"

# Response JSON has no canonical serialization, so this query returns the labels and parsed content instead.
RESPONSE_CONTENT = f"""
WITH {MAIN_FACTORS},
labelled AS (
    SELECT *, row_number() OVER (PARTITION BY prediction_id, feature ORDER BY place) = 1 AS is_first,
        feature || ' ' || ['-', '', '+'][sign(contribution)::INT + 2]
            || round(abs(contribution)::VARCHAR::DECIMAL(38, 24), 3)::VARCHAR AS label
    FROM factors),
listed AS (
    SELECT prediction_id, list(label ORDER BY place) AS labels,
        list(feature ORDER BY place) FILTER (is_first) AS features,
        list(contribution ORDER BY place) FILTER (is_first) AS contributions
    FROM labelled GROUP BY ALL)
SELECT prediction_id,
    round(default_probability::VARCHAR::DECIMAL(30, 24) * 100, 1)::VARCHAR || '%' AS probability_label,
    coalesce(labels, []) AS factor_labels, default_probability, {decision_columns("default_probability")},
    coalesce(features, []) AS features, coalesce(contributions, []) AS contributions
FROM traffic LEFT JOIN listed USING (prediction_id) WHERE default_probability IS NOT NULL"""
