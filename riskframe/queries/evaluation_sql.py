"""DuckDB reference SQL for the evaluation queries. AUC is computed with the rank-sum formula."""

from riskframe.queries.common_sql import (
    CLEAN_LOANS,
    REQUEST_APPLICATIONS,
    TRAFFIC,
    risk_tier,
    tree_scores,
)

_OUTCOMES = f"""{TRAFFIC},
outcomes AS (
    SELECT endpoint_id, score_day, is_default, default_probability AS p FROM traffic
    WHERE is_default IS NOT NULL AND default_probability IS NOT NULL)"""


def _auc_sql(group_key: str) -> str:
    return f"""
    SELECT {group_key}, sum(is_default)::BIGINT AS n_defaults, sum(1 - is_default)::BIGINT AS n_paid,
        (sum(mid_rank * is_default) - n_defaults * (n_defaults + 1) / 2)
            / nullif(n_defaults * n_paid, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_key} ORDER BY p)
            + (count(*) OVER (PARTITION BY {group_key}, p) - 1) / 2 AS mid_rank
        FROM outcomes)
    GROUP BY {group_key}"""


def _class_metrics_sql(group_key: str) -> str:
    return f"""
    SELECT {group_key}, label, count(*) AS n_loans, count(*) FILTER (is_default = label) AS support,
        coalesce(avg(is_right) FILTER ((p >= 0.5)::INT = label), 0) AS precision_score,
        coalesce(avg(is_right) FILTER (is_default = label), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
            AS f1,
        avg(is_right) AS accuracy
    FROM (SELECT *, ((p >= 0.5)::INT = is_default)::INT AS is_right, unnest([0, 1]) AS label
          FROM outcomes)
    GROUP BY {group_key}, label"""


ENDPOINT_AUC = f"WITH {_OUTCOMES} {_auc_sql('endpoint_id')}"

DAILY_AUC = f"WITH {_OUTCOMES} {_auc_sql('score_day')}"

THRESHOLD_METRICS = f"""
WITH {_OUTCOMES}
SELECT endpoint_id, n_loans, precision_score, recall_score, f1
FROM ({_class_metrics_sql("endpoint_id")}) WHERE label = 1"""

CONFUSION_MATRIX = f"""
WITH {_OUTCOMES}
SELECT endpoint_id, actual, predicted,
    count(*) FILTER (is_default = actual AND (p >= 0.5)::INT = predicted) AS n_loans
FROM outcomes, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted) GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
WITH {_OUTCOMES}, classes AS ({_class_metrics_sql("endpoint_id")})
SELECT endpoint_id, ['paid', 'default'][label + 1] AS report_row, precision_score, recall_score, f1,
    support, accuracy
FROM classes
UNION ALL
SELECT endpoint_id, 'macro_avg', avg(precision_score), avg(recall_score), avg(f1), max(n_loans),
    max(accuracy)
FROM classes GROUP BY endpoint_id
UNION ALL
SELECT endpoint_id, 'weighted_avg', sum(precision_score * support / n_loans),
    sum(recall_score * support / n_loans), sum(f1 * support / n_loans), max(n_loans), max(accuracy)
FROM classes GROUP BY endpoint_id"""

BACKTEST = f"""
WITH RECURSIVE {CLEAN_LOANS}, {tree_scores("clean")},
outcomes AS (SELECT model_name, is_default, p FROM scores JOIN clean USING (row_key))
SELECT model_name, n_loans, mean_probability, auc, f1, precision_score, recall_score,
    coalesce(round(auc, 4) >= 0.8, false) AS gate_passed
FROM ({_class_metrics_sql("model_name")})
JOIN ({_auc_sql("model_name")}) USING (model_name)
JOIN (SELECT model_name, avg(p) AS mean_probability FROM outcomes GROUP BY ALL) USING (model_name)
WHERE label = 1"""

TIER_MIGRATION = f"""
WITH RECURSIVE {REQUEST_APPLICATIONS}, {tree_scores("applications")},
both_scores AS (
    SELECT max(p) FILTER (model_name = 'forest') AS forest,
        max(p) FILTER (model_name = 'boosted') AS boosted
    FROM scores GROUP BY row_key),
tiers AS (SELECT unnest(['Low', 'Medium', 'High']) AS name)
SELECT forest_tier, boosted_tier, count(forest) AS n_requests, avg(forest) AS mean_forest,
    avg(boosted) AS mean_boosted
FROM (SELECT a.name AS forest_tier, b.name AS boosted_tier FROM tiers a, tiers b)
LEFT JOIN both_scores ON forest_tier = {risk_tier("forest")} AND boosted_tier = {risk_tier("boosted")}
GROUP BY ALL"""

CUTOFF_CURVE = f"""
WITH {_OUTCOMES},
counted AS (
    SELECT endpoint_id, cutoff, count(*) FILTER (p >= cutoff) AS n_flagged,
        count(*) FILTER (p >= cutoff AND is_default = 1) AS n_caught,
        count(*) FILTER (is_default = 1) AS n_defaults, count(*) FILTER (is_default = 0) AS n_paid
    FROM (SELECT DISTINCT endpoint_id, p AS cutoff FROM outcomes) JOIN outcomes USING (endpoint_id)
    GROUP BY ALL)
SELECT endpoint_id, cutoff, n_flagged, n_caught, n_caught / n_flagged AS precision_score,
    coalesce(n_caught / nullif(n_defaults, 0), 0) AS recall_score,
    coalesce((n_flagged - n_caught) / nullif(n_paid, 0), 0) AS false_alarm_rate,
    2 * n_caught / (n_flagged + n_defaults) AS f1,
    n_defaults > 0 AND row_number() OVER (PARTITION BY endpoint_id ORDER BY f1 DESC, cutoff) = 1 AS is_best
FROM counted"""
