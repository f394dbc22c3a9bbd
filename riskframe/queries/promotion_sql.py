"""DuckDB SQL equivalents of the promotion queries."""

from riskframe.operators.registry import HOLD_ADVICE
from riskframe.queries.common_sql import expand_template, number
from riskframe.sources.run_history import METRICS

_RUNS = f"runs AS (SELECT * REPLACE ({expand_template(number('@') + ' AS @', METRICS)}) FROM model_runs)"

_CANDIDATES = f"""{_RUNS},
newest AS (
    SELECT * REPLACE ({expand_template("round(@, 4) AS @", METRICS)}, coalesce(run_name, framework) AS run_name),
        list_position(['forest', 'boosted', 'automl'], framework) AS preference
    FROM runs WHERE run_status = 'FINISHED' AND framework IN ('forest', 'boosted', 'automl')
    QUALIFY row_number() OVER (
        PARTITION BY experiment_id, framework ORDER BY start_time DESC, run_id) = 1),
candidates AS (
    SELECT *, count(*) OVER (PARTITION BY experiment_id)::INT AS n_candidates,
        row_number() OVER (PARTITION BY experiment_id ORDER BY auc DESC, preference)::INT AS place
    FROM newest WHERE auc IS NOT NULL),
winners AS (SELECT * FROM candidates WHERE place = 1)"""

RUN_LEADERBOARD = f"""
WITH {_RUNS}
SELECT run_id, experiment_id,
    row_number() OVER (
        PARTITION BY experiment_id ORDER BY auc DESC NULLS LAST, start_time DESC, run_id)::INT AS place,
    run_name, framework, run_status, {expand_template("@", METRICS)}, place = 1 AND auc IS NOT NULL AS is_best
FROM runs"""

LATEST_RUNS = f"""
WITH {_CANDIDATES}
SELECT experiment_id, framework, run_id, run_name, {expand_template("@", METRICS)}, place FROM candidates"""

BEST_MODELS = f"""
WITH {_CANDIDATES}
SELECT experiment_id, coalesce(n_candidates, 0) AS n_candidates, framework, run_id, model_path,
    {expand_template("@", METRICS)}, coalesce(auc >= 0.8, false) AS gate_passed
FROM (SELECT DISTINCT experiment_id FROM runs) LEFT JOIN winners USING (experiment_id)"""

ENDPOINTS_AFTER_PROMOTION = f"""
WITH {_CANDIDATES}
SELECT endpoint_id,
    CASE WHEN run_id IS NULL THEN 'no_candidate' WHEN auc < 0.8 THEN 'held'
         WHEN e.model_path = w.model_path THEN 'unchanged' ELSE 'promoted' END AS outcome,
    model_version + (outcome = 'promoted')::INT AS model_version,
    CASE outcome WHEN 'promoted' THEN w.model_path ELSE e.model_path END AS model_path, run_id, auc
FROM endpoints e LEFT JOIN winners w USING (experiment_id)"""

DRY_RUN_LOG = f"""
SELECT endpoint_id, 'dry_run' AS status, run_id, model_path, model_version, auc
FROM ({ENDPOINTS_AFTER_PROMOTION}) WHERE outcome = 'promoted'
"""

HOLD_ALERTS = f"""
WITH {_CANDIDATES}
SELECT experiment_id, 'AUC below promotion threshold' AS reason, 0.8::DOUBLE AS auc_threshold,
    first(framework ORDER BY place) AS framework, first(run_id ORDER BY place) AS run_id,
    max(auc) AS auc_achieved, first(f1 ORDER BY place) AS f1,
    list(framework ORDER BY place) AS frameworks, list(auc ORDER BY place) AS aucs,
    [{expand_template("$$@$$", HOLD_ADVICE)}] AS recommended_actions
FROM candidates GROUP BY experiment_id HAVING max(auc) < 0.8"""
