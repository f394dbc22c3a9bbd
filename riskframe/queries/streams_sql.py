"""DuckDB SQL that reproduces the final output of the streaming queries."""

from riskframe.queries.common_sql import CLEAN_LOANS, TRAFFIC
from riskframe.queries.monitoring_sql import MEAN_SHIFT_EXPRS, drift_by, null_rates_by
from riskframe.queries.promotion_sql import BEST_MODELS
from riskframe.queries.scoring_sql import REQUEST_SCORES

DATED_REQUEST_SCORES = f"""
SELECT request_id, endpoint_id, request_day, s.* EXCLUDE (request_id, endpoint_id)
FROM ({REQUEST_SCORES}) s
JOIN (SELECT DISTINCT request_id, make_timestamp(epoch_us(requested_at))::DATE AS request_day
      FROM score_requests) USING (request_id)"""

DAILY_FEATURE_DRIFT = f"""
WITH {CLEAN_LOANS}, {TRAFFIC}, {drift_by("score_day")}
SELECT part AS score_day, feature, n_current, psi, status FROM drift"""

DAILY_PREDICTION_DRIFT = f"""
WITH {TRAFFIC},
first_week AS (
    SELECT endpoint_id, avg(default_probability) AS baseline_mean FROM traffic
    WHERE score_day < DATE '2019-01-08' GROUP BY ALL),
later_days AS (
    SELECT endpoint_id, score_day, count(*) AS n_current, avg(default_probability) AS current_mean
    FROM traffic WHERE score_day >= DATE '2019-01-08' AND default_probability IS NOT NULL GROUP BY ALL)
SELECT endpoint_id, score_day, n_current, baseline_mean, current_mean, {MEAN_SHIFT_EXPRS}
FROM later_days LEFT JOIN first_week USING (endpoint_id)"""

DAILY_NULL_RATES = null_rates_by("score_day")

MODEL_GATE = f"""
SELECT experiment_id, n_candidates, framework, run_id, auc, gate_passed FROM ({BEST_MODELS})"""
