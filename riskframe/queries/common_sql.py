"""Shared DuckDB SQL fragments (CTE lists and expressions) for the reference queries."""

from riskframe.loans import (
    LOAN_NUMERIC_FIELDS,
    CATEGORIES,
    DERIVED_INPUTS,
    NUMERIC_DEFAULTS,
    NUMERIC_FIELDS,
)
from riskframe.operators.encoding import SERVING_INDICATORS

NULL_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')"
DECIMAL_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
IS_DEFAULT = (
    "CASE WHEN loan_status = 'Fully Paid' THEN 0 "
    "WHEN loan_status IN ('Charged Off', 'Default') THEN 1 END"
)


def expand_template(template: str, names, separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for every ``@``, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def strip(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def number(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def parse_decimal(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {DECIMAL_PATTERN}) THEN TRY_CAST({expr} AS DOUBLE) END"


def parse_month_start(expr: str) -> str:
    pattern = r"'[A-Z][a-z]{2}-\d{4}'"
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) THEN try_strptime({expr}, '%b-%Y')::DATE END"


def risk_tier(prob: str) -> str:
    return f"CASE WHEN {prob} < 0.15 THEN 'Low' WHEN {prob} < 0.35 THEN 'Medium' WHEN {prob} >= 0.35 THEN 'High' END"


def decision_columns(prob: str) -> str:
    return f"""
    round_even((1 - {prob}) * 100, 0)::INT AS risk_score, {risk_tier(prob)} AS risk_tier,
    CASE WHEN {prob} < 0.15 THEN 'Approve' WHEN {prob} < 0.35 THEN 'Review'
         WHEN {prob} >= 0.35 THEN 'Decline' END AS recommendation"""


DERIVED_FEATURE_EXPRS = """
    CASE WHEN annual_inc > 0 THEN loan_amnt / annual_inc END AS loan_to_income,
    CASE WHEN revol_util < 0 THEN 0 WHEN revol_util > 100 THEN 100 ELSE revol_util END / 100
        AS credit_utilization,
    CASE WHEN annual_inc > 0 THEN 12 * installment / annual_inc END AS payment_to_income,
    CASE WHEN pub_rec > 0 OR delinq_2yrs > 0 THEN 1 ELSE 0 END AS has_derog,
    CASE WHEN total_acc > 0 THEN open_acc / total_acc END AS credit_breadth,
    (DATE '2019-01-01' - first_credit) / 365.25::DOUBLE AS credit_age_years"""

_PERCENT_COLUMNS = ("int_rate", "revol_util")
_FEATURE_DEPENDENCIES = {
    **{name: (name,) for name in LOAN_NUMERIC_FIELDS},
    **DERIVED_INPUTS,
}
_FEATURE_RETAINED_EXPRS = {
    name: expand_template("keeps.@", inputs, " AND ")
    for name, inputs in _FEATURE_DEPENDENCIES.items()
}
CLEAN_NUMERIC_COLUMNS = tuple(_FEATURE_DEPENDENCIES)

LOAN_FEATURES = f"""
typed_loans AS (
    SELECT id, loan_status, issue_d, earliest_cr_line, {IS_DEFAULT} AS is_default,
        {expand_template(number("@") + " AS @", [name for name in LOAN_NUMERIC_FIELDS if name not in _PERCENT_COLUMNS])},
        {expand_template(parse_decimal(strip("replace(@, '%', '')")) + " AS @", _PERCENT_COLUMNS)},
        grade, home_ownership, purpose, verification_status,
        replace({strip("term")}, ' months', '') AS term,
        {parse_month_start("earliest_cr_line")} AS first_credit
    FROM loans),
loan_features AS (SELECT *, {DERIVED_FEATURE_EXPRS} FROM typed_loans),
resolved AS (SELECT * FROM loan_features WHERE is_default IS NOT NULL)"""

CLEAN_LOANS = f"""{LOAN_FEATURES},
keeps AS (
    SELECT {expand_template("5 * (count(*) - count(@)) <= 2 * count(*) AS @", (*LOAN_NUMERIC_FIELDS, *CATEGORIES))},
        5 * (count(*) - count(earliest_cr_line)) <= 2 * count(*) AS earliest_cr_line
    FROM typed_loans),
kept_features AS (
    SELECT unnest([{", ".join(f"CASE WHEN {is_retained} THEN '{name}' END" for name, is_retained in _FEATURE_RETAINED_EXPRS.items())}])
        AS feature
    FROM keeps),
base AS (SELECT {expand_template("min(@) AS @", CATEGORIES)} FROM resolved),
clean AS MATERIALIZED (
    SELECT row_number() OVER () AS row_key, r.id, r.is_default, r.issue_d,
        {", ".join(f"CASE WHEN {is_retained} THEN r.{name} END AS {name}" for name, is_retained in _FEATURE_RETAINED_EXPRS.items())},
        list_sort(list_distinct(
            [{expand_template("CASE WHEN keeps.@ AND r.@ <> base.@ THEN '@_' || r.@ END", CATEGORIES)}]
        )) AS indicators
    FROM resolved r, keeps, base
    WHERE {" AND ".join(f"(r.{name} IS NOT NULL OR NOT ({is_retained}))" for name, is_retained in _FEATURE_RETAINED_EXPRS.items())})"""

TRAFFIC = f"""
logged AS (
    SELECT * REPLACE ({expand_template(number("@") + " AS @", (*NUMERIC_FIELDS, "default_probability"))}),
        earliest_cr_line AS first_credit, {IS_DEFAULT} AS is_default,
        make_timestamp(epoch_us(scored_at))::DATE AS score_day
    FROM (SELECT DISTINCT ON (prediction_id) * FROM predictions)),
traffic AS (SELECT *, {DERIVED_FEATURE_EXPRS} FROM logged)"""

_JSON_FIELD_TEMPLATE = "json_extract_string(data, '$.@')"

PARSED_REQUESTS = f"""
bodies AS (
    SELECT DISTINCT ON (request_id) request_id, endpoint_id, requested_at,
        CASE WHEN json_valid(payload) THEN json_extract(payload, '$.data') END AS data
    FROM score_requests),
judged AS (
    SELECT *, CASE
        WHEN json_type(data) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN {expand_template(f"NOT regexp_full_match({strip(_JSON_FIELD_TEMPLATE)}, {DECIMAL_PATTERN})", NUMERIC_FIELDS, " OR ")}
            THEN 'bad_number'
        ELSE 'ok' END AS request_status
    FROM bodies),
parsed AS MATERIALIZED (
    SELECT request_id, endpoint_id, requested_at, request_status,
        {expand_template(parse_decimal(strip(_JSON_FIELD_TEMPLATE)) + " AS @", NUMERIC_FIELDS)},
        {expand_template(_JSON_FIELD_TEMPLATE + " AS @", (*CATEGORIES, "earliest_cr_line"))}
    FROM (SELECT * REPLACE (CASE WHEN request_status = 'ok' THEN data END AS data) FROM judged))"""

SERVED_INDICATORS = f"""
    list_sort(list_intersect({list(SERVING_INDICATORS)}, [
        'grade_' || upper({strip("coalesce(grade, 'A')")}),
        'home_ownership_' || upper({strip("coalesce(home_ownership, 'RENT')")}),
        'purpose_' || replace(lower({strip("coalesce(purpose, 'other')")}), ' ', '_'),
        'term_' || replace({strip("coalesce(term, '36')")}, ' months', ''),
        'verification_status_' || {strip("coalesce(verification_status, 'Not Verified')")}]))"""

# Expects a CTE ``filled`` with a ``row_key``, all numeric and categorical fields, and ``first_credit``.
APPLICATIONS = f"""
applications AS MATERIALIZED (
    SELECT * REPLACE (
        {expand_template("coalesce(@, 0) AS @", ("loan_to_income", "payment_to_income", "credit_breadth"))},
        coalesce(credit_age_years, 10) AS credit_age_years)
    FROM (SELECT *, {DERIVED_FEATURE_EXPRS}, {SERVED_INDICATORS} AS indicators FROM filled))"""

REQUEST_APPLICATIONS = rf"""{PARSED_REQUESTS},
filled AS (
    SELECT request_id AS row_key, {expand_template("@", CATEGORIES)},
        {", ".join(f"coalesce({name}, {value}) AS {name}" for name, value in NUMERIC_DEFAULTS.items())},
        CASE WHEN regexp_full_match(earliest_cr_line, '\d{{4}}-\d\d-\d\d')
            THEN TRY_CAST(earliest_cr_line AS DATE)
            ELSE {parse_month_start("earliest_cr_line")} END AS first_credit
    FROM parsed WHERE request_status = 'ok'),
{APPLICATIONS}"""


def tree_scores(table: str) -> str:
    """Build tree-scoring CTEs ending in ``scores(row_key, model_name, p)``. Requires WITH RECURSIVE."""
    return f"""
tree_nodes AS MATERIALIZED (
    SELECT tree_id, model_name, unnest(range(len(nodes))) AS node_no, unnest(nodes) AS node
    FROM model_trees),
inputs AS MATERIALIZED (
    {expand_template(f"SELECT row_key, '@' AS feature, @::DOUBLE AS x FROM {table} UNION ALL",
          (*NUMERIC_FIELDS, *DERIVED_INPUTS), " ")}
    SELECT row_key, unnest(indicators), 1 FROM {table}),
walk AS (
    SELECT row_key, tree_id, 0 AS node_no FROM {table}, model_trees
    UNION ALL
    SELECT w.row_key, w.tree_id,
        CASE WHEN CASE WHEN i.row_key IS NULL THEN 0 ELSE i.x END <= n.node.threshold
            THEN n.node.left_child ELSE n.node.right_child END
    FROM walk w
    JOIN tree_nodes n ON n.tree_id = w.tree_id AND n.node_no = w.node_no
    LEFT JOIN inputs i ON i.row_key = w.row_key AND i.feature = n.node.split_feature
    WHERE n.node.left_child IS NOT NULL),
reached AS (
    SELECT row_key, model_name, count(*) AS n_trees,
        list_sum(list(node.leaf_value ORDER BY tree_id)) AS total
    FROM walk JOIN tree_nodes USING (tree_id, node_no)
    WHERE node.left_child IS NULL GROUP BY ALL),
scores AS MATERIALIZED (
    SELECT row_key, model_name,
        CASE model_name WHEN 'forest' THEN total / n_trees ELSE 1 / (1 + exp(-total)) END AS p
    FROM reached)"""


def unpivot_features(table: str, columns, keep: str = "") -> str:
    """Build a query that unpivots ``columns`` into (feature, x) rows, including nulls."""
    return expand_template(
        f"SELECT {keep} '@' AS feature, @::DOUBLE AS x FROM {table}",
        columns,
        " UNION ALL ",
    )


def equal_width_bins(keys: str) -> str:
    """Build CTEs that aggregate ``binnable(keys, x)`` into ``histogram``, with 40 equal-width bins per key."""
    return f"""
spans AS (
    SELECT {keys}, count(*) AS n, avg(x) AS feature_mean,
        min(x) - 0.5 * (min(x) = max(x))::INT AS lo, max(x) + 0.5 * (min(x) = max(x))::INT AS hi
    FROM binnable GROUP BY ALL),
filled_bins AS (
    SELECT {keys}, least(floor(40 * (x - lo) / (hi - lo) + 1e-9), 39) AS bin_no, count(*) AS found
    FROM binnable JOIN spans USING ({keys}) GROUP BY ALL),
histogram AS (
    SELECT {keys}, bin_no::INT AS bin_no, lo + bin_no * ((hi - lo) / 40) AS lower_edge,
        (hi - lo) / 40 AS bin_width, coalesce(found, 0) AS n_loans,
        coalesce(found, 0) / (n * (hi - lo) / 40) AS density, feature_mean
    FROM (SELECT *, unnest(range(40)) AS bin_no FROM spans)
    LEFT JOIN filled_bins USING ({keys}, bin_no))"""
