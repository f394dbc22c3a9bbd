"""Helpers for building small DataFrames and comparing results."""

import io
import json
import math
import re
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe.runtime import create_local_dataframe

NAN = float("nan")


class Stop(Exception):
    """Raised to simulate a killed job."""


def stop(*_) -> None:
    raise Stop


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of all shuffled columns, including keys and payload."""
    inputs = re.findall(
        r"^\(\d+\) Exchange\nInput .*", get_physical_plan(df, "formatted"), re.MULTILINE
    )
    return set(re.findall(r"(\w+)#\d+", "".join(inputs)))


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    columns = StructType.fromDDL(schema).names
    return create_local_dataframe(
        spark, ([row.get(column) for column in columns] for row in rows), schema
    )


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect a small DataFrame into a dict of rows by key, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        tuple(row[key] for key in keys) if keys[1:] else row[keys[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def read_json_lines(directory: Path) -> list[dict]:
    """Read the records from a report's JSON Lines part files without Spark."""
    part_files = sorted(directory.glob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]


def brute_force_auc(labels, scores) -> float | None:
    """Compute AUC as the fraction of correctly ranked (positive, negative) pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(((diffs > 0) + (diffs == 0) / 2).mean()) if diffs.size else None


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def _sort_key(value):
    if isinstance(value, list | tuple):
        return (2, [_sort_key(item) for item in value])
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.8g}"))
    return (2, value)


def _values_equal(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    left, right = (
        sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)
        for table in (actual, expected)
    )
    mismatches = [pair for pair in zip(left, right) if not _values_equal(*pair)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    assert_same_rows(result.toArrow(), run_sql(statement, data_dir))
