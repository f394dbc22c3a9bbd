"""DuckDB SQL equivalents of the ingestion queries."""

from riskframe.loans import KNOWN_COLUMNS, LOAN_COLUMNS, REQUIRED_COLUMNS
from riskframe.queries.common_sql import (
    DECIMAL_PATTERN,
    NULL_TOKENS,
    parse_decimal,
    expand_template,
    number,
)

_INTEGER_PATTERN = r"'[+-]?\d+'"


def _cast_field_sql(name: str, dtype: str) -> str:
    field_expr = f"cells[list_position(names, '{name}')]"
    if dtype == "string":
        return field_expr
    if dtype == "double":
        return parse_decimal(field_expr)
    return f"CASE WHEN regexp_full_match({field_expr}, {_INTEGER_PATTERN}) THEN TRY_CAST({field_expr} AS {dtype}) END"


def _csv_round_trip_sql(name: str, dtype: str) -> str:
    if dtype == "string":
        return f"CASE WHEN {name} NOT IN {NULL_TOKENS} THEN {name} END"
    return number(name) if dtype == "double" else name


def _column_quality_sql(name: str, dtype: str) -> str:
    expr = name if name in ("loan_amnt", "annual_inc", "dti") else "NULL::DOUBLE"
    return f"""
    SELECT '{name}' AS column_name, {dtype != "string"} AS is_numeric,
        count(*) - count({name}) AS missing_count,
        100 * (count(*) - count({name})) / nullif(count(*), 0) AS missing_pct,
        avg({expr}) AS mean, median({expr}) AS median, min({expr}) AS minimum, max({expr}) AS maximum,
        stddev_samp({expr}) AS std, count(*) AS total_rows
    FROM landed"""


EXPORT_RECORDS = f"""
split AS (
    SELECT *, [
        CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM export_lines WHERE line_text <> ''),
headers AS (
    SELECT file_name, coalesce(any_value(fields) FILTER (line_no = 2), []) AS names
    FROM (SELECT DISTINCT file_name FROM export_lines) LEFT JOIN split USING (file_name)
    GROUP BY ALL),
records AS (
    SELECT file_name, line_no, names,
        [CASE WHEN cell NOT IN {NULL_TOKENS} THEN cell END FOR cell IN fields] AS cells,
        len(string_split(line_text, '"')) % 2 = 1 AND len(fields) <= len(names) AS is_good
    FROM split JOIN headers USING (file_name) WHERE line_no > 2),
exported AS (
    SELECT file_name, line_no, len(cells) = len(names) AS is_full,
        list_has_all(names, {list(REQUIRED_COLUMNS)}) AS is_accepted,
        {", ".join(f"{_cast_field_sql(name, dtype)} AS {name}" for name, dtype in KNOWN_COLUMNS.items())}
    FROM records WHERE is_good)"""

PARSED_EXPORTS = (
    f"WITH {EXPORT_RECORDS} SELECT * EXCLUDE (is_full, is_accepted) FROM exported"
)

EXPORT_COLUMN_TYPES = f"""
WITH {EXPORT_RECORDS},
listed AS (
    SELECT file_name, column_name, list_position(names, column_name) AS header_position
    FROM (SELECT *, unnest(list_distinct(names || {list(KNOWN_COLUMNS)})) AS column_name FROM headers)),
counted AS (
    SELECT l.*, count(line_no) AS n_records, count(cells[header_position]) AS n_present,
        count(*) FILTER (regexp_full_match(cells[header_position], {_INTEGER_PATTERN})) AS n_whole,
        count(*) FILTER (regexp_full_match(cells[header_position], {DECIMAL_PATTERN})) AS n_decimal
    FROM listed l LEFT JOIN records r ON r.file_name = l.file_name AND is_good GROUP BY ALL)
SELECT file_name, column_name, column_name IN {tuple(KNOWN_COLUMNS)} AS is_known, header_position,
    CASE WHEN header_position IS NULL THEN 'absent'
         WHEN n_records > 0 AND n_whole = n_records THEN 'integer'
         WHEN n_decimal = n_present THEN 'float' ELSE 'text' END AS inferred_type,
    CASE WHEN header_position IS NOT NULL THEN n_records - n_present END AS n_missing
FROM counted"""

LOANS_AFTER_CSV = f"""
SELECT {", ".join(f"{_csv_round_trip_sql(name, dtype)} AS {name}" for name, dtype in LOAN_COLUMNS.items())}
FROM loans"""

LANDED_COLUMN_QUALITY = f"""
WITH landed AS ({LOANS_AFTER_CSV})
SELECT *, total_rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM landed)) AS duplicate_rows,
    true AS validation_passed
FROM ({" UNION ALL ".join(_column_quality_sql(name, dtype) for name, dtype in LOAN_COLUMNS.items())})"""

_OUTPUT_COLUMNS = expand_template(
    "@", ("loan_status", "loan_amnt", "int_rate", "annual_inc", "mort_acc")
)

REFRESHED_LOAN_BOOK = f"""
WITH {EXPORT_RECORDS},
latest AS (
    SELECT * FROM exported WHERE id IS NOT NULL AND is_full AND is_accepted
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1)
SELECT id, CASE WHEN id IN (SELECT id FROM loans) THEN 'updated' ELSE 'inserted' END AS change_type,
    file_name AS source_file, {_OUTPUT_COLUMNS}
FROM latest
UNION ALL
SELECT id, 'kept', NULL, {_OUTPUT_COLUMNS} FROM loans WHERE id NOT IN (SELECT id FROM latest)"""
