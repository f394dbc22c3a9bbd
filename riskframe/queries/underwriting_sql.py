"""DuckDB SQL equivalents of the underwriting queries."""

from riskframe.queries.common_sql import TRAFFIC, decision_columns, strip

_GRADE = f"upper({strip('grade')})"
_BLOCKING_ACTIONS = "['decline', 'usually_decline', 'decline_unless_compensated']"
_VERIFICATION_LEVELS = "['Not Verified', 'Source Verified', 'Verified']"

DEBT_BANDS = f"""
WITH {TRAFFIC}
SELECT prediction_id, ['low', 'moderate', 'elevated', 'high'][step] AS band,
    ['eligible', 'standard', 'senior_review', 'decline_unless_compensated'][step] AS policy_action
FROM (SELECT *, 1 + (dti > 20)::INT + (dti > 35)::INT + (dti > 43)::INT AS step FROM traffic)"""

RATE_FIT = f"""
WITH {TRAFFIC}
SELECT prediction_id,
    CASE WHEN step IS NULL OR int_rate IS NULL THEN NULL WHEN int_rate < starts[step] THEN 'below'
         WHEN int_rate >= starts[step + 1] THEN 'above' ELSE 'within' END AS rate_fit,
    int_rate > 20 AS needs_income_check, int_rate > 25 AS needs_cost_notice
FROM (
    SELECT *, [5, 8, 11, 14, 18, 22, 26] AS starts,
        list_position(['A', 'B', 'C', 'D', 'E', 'F', 'G'], {_GRADE}) AS step
    FROM traffic)"""

UTILIZATION_BANDS = f"""
WITH {TRAFFIC}
SELECT prediction_id, ['acceptable', 'moderate', 'high', 'very_high'][step] AS band,
    ['no_review', 'consider_with_dti', 'request_explanation', 'decline_unless_compensated'][step]
        AS policy_action
FROM (
    SELECT *, 1 + (revol_util > 30)::INT + (revol_util > 60)::INT + (revol_util > 80)::INT AS step
    FROM traffic)"""

LOAN_SIZE_BANDS = f"""
WITH {TRAFFIC}
SELECT prediction_id, loan_to_income, ['low', 'moderate', 'elevated', 'high'][step] AS band,
    ['standard', 'standard', 'verify_income', if(dti > 35, 'decline', 'senior_review')][step]
        AS policy_action
FROM (
    SELECT *, 1 + (loan_to_income > 0.2)::INT + (loan_to_income > 0.35)::INT
        + (loan_to_income > 0.5)::INT AS step
    FROM traffic)"""

DEROGATORY_MARKS = f"""
WITH {TRAFFIC}
SELECT prediction_id, coalesce(pub_rec, 0) + coalesce(delinq_2yrs, 0) AS marks,
    CASE WHEN marks >= 2 THEN 'senior_review' WHEN marks >= 1 THEN 'document' ELSE 'no_impact' END
        AS policy_action
FROM traffic"""

INCOME_VERIFICATION = f"""
WITH {TRAFFIC}
SELECT prediction_id, {_VERIFICATION_LEVELS}[required] AS required_level, {_VERIFICATION_LEVELS}[actual] AS actual_level,
    actual < required AS escalate
FROM (
    SELECT *, coalesce(list_position({_VERIFICATION_LEVELS}, {strip("verification_status")}), 1) AS actual,
        greatest(
            CASE WHEN loan_amnt > 25000 THEN 3 WHEN loan_amnt >= 10000 THEN 2 ELSE 1 END,
            CASE WHEN {_GRADE} IN ('E', 'F', 'G') THEN 3 WHEN {_GRADE} IN ('C', 'D') THEN 2 END
        ) AS required
    FROM traffic)"""

IMPLIED_GRADES = f"""
WITH {TRAFFIC}
SELECT prediction_id, 'GFEDCBA'[step] AS implied_grade,
    ['decline', 'usually_decline', 'require_strong_income', 'enhanced_review',
     'standard', 'standard', 'standard'][step] AS policy_action
FROM (
    SELECT *,
        1 + list_sum([(fico_range_low >= lowest)::INT FOR lowest IN range(500, 800, 50)])::INT AS step
    FROM traffic)"""

UNDERWRITING_REVIEW = f"""
WITH {TRAFFIC},
reviewed AS (
    SELECT endpoint_id, {decision_columns("default_probability")}, rate_fit,
        list_has_any([d.policy_action, u.policy_action, l.policy_action, g.policy_action], {_BLOCKING_ACTIONS})
            AS blocked,
        escalate OR list_has_any([d.policy_action, l.policy_action, m.policy_action], ['senior_review'])
            AS flagged
    FROM traffic
    JOIN ({DEBT_BANDS}) d USING (prediction_id)
    JOIN ({UTILIZATION_BANDS}) u USING (prediction_id)
    JOIN ({LOAN_SIZE_BANDS}) l USING (prediction_id)
    JOIN ({IMPLIED_GRADES}) g USING (prediction_id)
    JOIN ({DEROGATORY_MARKS}) m USING (prediction_id)
    JOIN ({INCOME_VERIFICATION}) v USING (prediction_id)
    JOIN ({RATE_FIT}) r USING (prediction_id)
    WHERE default_probability IS NOT NULL)
SELECT endpoint_id, recommendation, count(*) AS n_applications, count(*) FILTER (blocked) AS n_blocked,
    count(*) FILTER (flagged AND NOT blocked) AS n_escalated,
    count(*) FILTER (NOT flagged AND NOT blocked) AS n_clear,
    count(*) FILTER (rate_fit IN ('below', 'above')) AS n_mispriced
FROM reviewed GROUP BY ALL"""
