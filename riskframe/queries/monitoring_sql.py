"""DuckDB SQL equivalents of the monitoring queries, except those using approximations or random shocks."""

from riskframe.loans import (
    DERIVED_FEATURES,
    MONITORED_FEATURES,
    NUMERIC_FIELDS,
    QUALITY_FEATURES,
)
from riskframe.operators.encoding import SERVING_INDICATORS
from riskframe.queries.common_sql import (
    CLEAN_LOANS,
    SERVED_INDICATORS,
    TRAFFIC,
    equal_width_bins,
    unpivot_features,
    parse_month_start,
    number,
)

_PSI_STATUS = "CASE WHEN psi >= 0.2 THEN 'retrain' WHEN psi >= 0.1 THEN 'monitor' WHEN psi < 0.1 THEN 'ok' END"

MEAN_SHIFT_EXPRS = """
    round(abs(current_mean - baseline_mean), 9) AS shift,
    CASE WHEN shift > 0.1 THEN 'retrain' WHEN shift > 0.05 THEN 'monitor' WHEN shift >= 0 THEN 'ok' END
        AS status"""


def drift_by(
    group_expr: str, current_table: str = "traffic", features=MONITORED_FEATURES
) -> str:
    """Build the CTEs for ``bins`` and ``drift``, grouped by ``group_expr`` (aliased as ``part``)."""
    return f"""
baseline_values AS MATERIALIZED ({unpivot_features("clean", features)}),
current_values AS MATERIALIZED ({unpivot_features(current_table, features, f"{group_expr} AS part,")}),
sorted_baseline AS (
    SELECT feature, count(x) AS n, list(x ORDER BY x) FILTER (x IS NOT NULL) AS xs
    FROM (SELECT unnest({list(features)}) AS feature) LEFT JOIN baseline_values USING (feature)
    GROUP BY ALL),
edges AS (
    SELECT feature, n, k, xs[1 + k * (n - 1) // 10] AS below,
        round(below + (coalesce(xs[2 + k * (n - 1) // 10], below) - below) * (k * (n - 1) % 10 / 10)
            + CASE k WHEN 0 THEN -1e-6 WHEN 10 THEN 1e-6 ELSE 0 END, 9) AS edge
    FROM (SELECT *, unnest(range(11)) AS k FROM sorted_baseline)),
intervals AS MATERIALIZED (
    SELECT feature, n AS baseline_total, k::INT AS bin_no, edge AS lower_edge,
        lead(edge) OVER (PARTITION BY feature ORDER BY k) AS upper_edge
    FROM edges QUALIFY k < 10),
placed AS (
    SELECT *, round(x, 9) >= lower_edge
        AND (round(x, 9) < upper_edge OR bin_no = 9 AND round(x, 9) = upper_edge) AS inside
    FROM (SELECT true AS is_current, * FROM current_values
          UNION ALL BY NAME SELECT false AS is_current, * FROM baseline_values)
    JOIN intervals USING (feature)),
bins AS (
    SELECT * REPLACE (coalesce(n_baseline, 0) AS n_baseline)
    FROM intervals
    LEFT JOIN (SELECT feature, bin_no, count(*) FILTER (inside) AS n_baseline
               FROM placed WHERE NOT is_current GROUP BY ALL) USING (feature, bin_no)
    JOIN (SELECT part, feature, bin_no, count(*) FILTER (inside) AS n_current,
              count(x) AS current_total, count(*) AS n_rows
          FROM placed WHERE is_current GROUP BY ALL) USING (feature, bin_no)),
drift AS (
    SELECT part, feature, max(n_rows) AS n_rows, max(baseline_total) AS n_baseline,
        max(current_total) AS n_current,
        round(sum((c - b) * ln(c / b)) FILTER (baseline_total > 0 AND current_total > 0), 4) AS psi,
        {_PSI_STATUS} AS status
    FROM (SELECT *, if(n_baseline > 0, n_baseline / baseline_total, 1e-4) AS b,
              if(n_current > 0, n_current / current_total, 1e-4) AS c FROM bins)
    GROUP BY part, feature)"""


def null_rates_by(key: str) -> str:
    return f"""
    WITH {TRAFFIC}
    SELECT {key}, feature, count(*) AS n_rows, count(*) - count(x) AS n_missing,
        n_missing / n_rows AS null_rate, 20 * n_missing > n_rows AS flagged
    FROM ({unpivot_features("traffic", QUALITY_FEATURES, f"{key},")}) GROUP BY {key}, feature"""


# Append an all-null row so features stay in the report when there is no traffic. Metrics are unaffected.
_ALL_TRAFFIC = "(SELECT * FROM traffic UNION ALL BY NAME SELECT NULL AS prediction_id)"

_STATUS_COUNTS = """
    count(*) FILTER (status = 'retrain')::INT AS n_retrain,
    count(*) FILTER (status = 'monitor')::INT AS n_monitor,
    count(*) FILTER (status = 'ok')::INT AS n_ok,
    first(feature ORDER BY psi DESC, feature) FILTER (psi IS NOT NULL) AS worst_feature,
    max(psi) AS worst_psi"""

BASELINE_PROFILE = f"""
WITH {CLEAN_LOANS}
SELECT feature, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum, max(x) AS maximum,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    quantile_cont(x, 0.95) AS p95, 1 - count(x) / nullif(count(is_default), 0) AS null_rate,
    count(is_default) AS n_samples, avg(is_default) AS default_rate
FROM kept_features LEFT JOIN ({unpivot_features("clean", MONITORED_FEATURES, "is_default,")}) USING (feature)
WHERE feature IN {MONITORED_FEATURES} GROUP BY ALL"""

BASELINE_HISTOGRAMS = f"""
WITH {CLEAN_LOANS},
binnable AS (SELECT * FROM ({unpivot_features("clean", MONITORED_FEATURES)}) WHERE x IS NOT NULL),
{equal_width_bins("feature")}
SELECT * EXCLUDE (density) FROM histogram"""

FEATURE_DRIFT = f"""
WITH {CLEAN_LOANS}, {TRAFFIC}, {drift_by("0", _ALL_TRAFFIC)}
SELECT feature, n_baseline, n_current, psi, status FROM drift"""

DRIFT_BINS = f"""
WITH {CLEAN_LOANS}, {TRAFFIC}, {drift_by("0", _ALL_TRAFFIC)}
SELECT feature, bin_no, lower_edge, upper_edge, n_baseline, n_current,
    (current_total - sum(n_current) OVER (PARTITION BY feature))::BIGINT AS n_outside
FROM bins WHERE baseline_total > 0"""

DRIFT_SUMMARY = f"""
SELECT (SELECT count(DISTINCT prediction_id) FROM predictions) AS n_predictions, {_STATUS_COUNTS},
    coalesce(list(feature ORDER BY feature) FILTER (psi IS NULL), []) AS not_compared
FROM ({FEATURE_DRIFT})"""

ENDPOINT_DRIFT_SUMMARY = f"""
WITH {CLEAN_LOANS}, {TRAFFIC}, {drift_by("endpoint_id")}
SELECT part AS endpoint_id, max(n_rows) AS n_predictions, {_STATUS_COUNTS}
FROM drift GROUP BY part"""

_ISSUE_YEAR = f"year({parse_month_start('issue_d')})::INT"

VINTAGE_DRIFT = f"""
WITH {CLEAN_LOANS}, {drift_by(_ISSUE_YEAR, "clean")}
SELECT part AS issue_year, feature, n_current, psi, status FROM drift WHERE part IS NOT NULL"""

CATEGORICAL_DRIFT = f"""
WITH {CLEAN_LOANS}, {TRAFFIC},
served AS (SELECT has_derog, {SERVED_INDICATORS} AS indicators FROM traffic),
flags AS (
    SELECT feature FROM monitor_features
    WHERE variable_type = 'feature' AND value_type = 'categorical'
        AND feature IN {("has_derog", *SERVING_INDICATORS)}),
observed AS (
    SELECT feature, is_current,
        if(feature = 'has_derog', coalesce(has_derog, 0), list_contains(indicators, feature)::INT) AS x
    FROM flags, (SELECT false AS is_current, has_derog, indicators FROM clean
                 UNION ALL SELECT true, * FROM served)),
shares AS (
    SELECT feature, avg(x) FILTER (NOT is_current) AS baseline_share,
        avg(x) FILTER (is_current) AS current_share
    FROM flags LEFT JOIN observed USING (feature) GROUP BY ALL),
terms AS (
    SELECT * REPLACE (if(b = 0, 1e-4, b) AS b, if(c = 0, 1e-4, c) AS c)
    FROM (SELECT *, unnest([baseline_share, 1 - baseline_share]) AS b,
              unnest([current_share, 1 - current_share]) AS c FROM shares))
SELECT feature, baseline_share, current_share, round(sum((c - b) * ln(c / b)), 4) AS psi,
    {_PSI_STATUS} AS status
FROM terms GROUP BY feature, baseline_share, current_share"""

DRIFT_ALERTS = f"""
WITH {CLEAN_LOANS}, {TRAFFIC}, {drift_by("0", features=(*NUMERIC_FIELDS, *DERIVED_FEATURES))},
measured AS (
    SELECT feature, 'numerical' AS value_type, psi FROM drift
    UNION ALL SELECT feature, 'categorical', psi FROM ({CATEGORICAL_DRIFT})),
rated AS (
    SELECT feature, psi,
        CASE WHEN psi >= coalesce({number("retrain_threshold")}, 0.2) THEN 'retrain'
             WHEN psi >= coalesce({number("monitor_threshold")}, 0.1) THEN 'monitor' END AS status,
        alert_priority, importance
    FROM monitor_features JOIN measured USING (feature, value_type) WHERE variable_type = 'feature')
SELECT *, row_number() OVER (
    ORDER BY list_position(['high', 'medium', 'low'], alert_priority) NULLS LAST,
        {number("importance")} DESC NULLS LAST, feature)::INT AS place
FROM rated WHERE status IS NOT NULL"""

PREDICTION_DRIFT = f"""
WITH {TRAFFIC}
SELECT endpoint_id, count(p) FILTER (early) AS n_baseline, count(p) FILTER (NOT early) AS n_current,
    avg(p) FILTER (early) AS baseline_mean, avg(p) FILTER (NOT early) AS current_mean, {MEAN_SHIFT_EXPRS}
FROM (SELECT *, default_probability AS p, score_day < DATE '2019-01-08' AS early FROM traffic)
GROUP BY endpoint_id"""

ENDPOINT_NULL_RATES = null_rates_by("endpoint_id")

ENDPOINT_ALERTS = f"""
WITH {CLEAN_LOANS}, {TRAFFIC}, {drift_by("endpoint_id")},
alerts(endpoint_id, channel, feature, measure, triggers_retrain) AS (
    SELECT part, 'drift', feature, psi, psi >= 0.2 FROM drift WHERE psi >= 0.1
    UNION ALL
    SELECT endpoint_id, 'data_quality', feature, null_rate, false
    FROM ({ENDPOINT_NULL_RATES}) WHERE flagged
    UNION ALL
    SELECT endpoint_id, 'prediction_drift', 'default_probability', shift, shift >= 0.1
    FROM ({PREDICTION_DRIFT}) WHERE shift > 0.05)
SELECT *, if(bool_or(triggers_retrain) OVER (PARTITION BY endpoint_id), 'awaiting_approval', 'watch')
    AS decision
FROM alerts"""
