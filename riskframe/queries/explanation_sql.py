"""DuckDB reference SQL for the explanation queries. Shapley values are verified by enumeration."""

from riskframe.queries.common_sql import TRAFFIC, strip

MAIN_FACTORS = f"""{TRAFFIC},
entries AS (
    SELECT prediction_id, unnest(attributions) AS entry, unnest(range(len(attributions))) AS position
    FROM traffic),
factors AS (
    SELECT prediction_id,
        row_number() OVER (
            PARTITION BY prediction_id ORDER BY abs(entry.contribution) DESC, position)::INT AS place,
        entry.feature AS feature,
        round(entry.contribution::VARCHAR::DECIMAL(38, 24), 4)::DOUBLE AS contribution
    FROM entries WHERE entry.feature IS NOT NULL AND NOT isnan(entry.contribution)
    QUALIFY place <= 5)"""

_MATCHES = f"""{MAIN_FACTORS},
hits AS (
    SELECT prediction_id, file_name, count(DISTINCT place)::INT AS n_factors
    FROM factors JOIN policy_keywords ON contains(lower(feature), keyword) GROUP BY ALL),
matches AS (
    SELECT prediction_id, coalesce(file_name, 'general.txt') AS file_name,
        coalesce(n_factors, 0) AS n_factors, hits.n_factors IS NULL AS is_fallback
    FROM traffic LEFT JOIN hits USING (prediction_id))"""

TOP_CONTRIBUTIONS = (
    f"WITH {MAIN_FACTORS} SELECT *, contribution > 0 AS raises_risk FROM factors"
)

POLICY_MATCHES = f"WITH {_MATCHES} SELECT * FROM matches"

POLICY_CONTEXT = f"""
WITH {_MATCHES}
SELECT prediction_id, count(*)::INT AS n_files, (count(*) - count(doc_text))::INT AS n_missing,
    string_agg(
        '--- ' || file_name || ' ---' || chr(10) || coalesce({strip("doc_text")},
            '[Policy document not available. Apply standard lending guidelines.]'),
        chr(10) || chr(10) ORDER BY file_name) AS context_text
FROM matches LEFT JOIN policy_docs USING (file_name) GROUP BY ALL"""
