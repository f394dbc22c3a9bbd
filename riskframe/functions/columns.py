"""Helpers for building column expressions and projections."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    from_json,
    inline,
    lit,
    nanvl,
    struct,
    when,
)

FLOAT_TYPES = ("double", "float")


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def column_or_null(df: DataFrame, name: str, dtype: str = "double") -> Column:
    """Return the column cast to ``dtype``, or a typed null if it is missing from ``df``."""
    return (column(name) if name in df.columns else lit(None)).cast(dtype)


def nested_literal(value: Any, schema: str) -> Column:
    """Build a nested literal such as an array of structs. The optimizer evaluates it once."""
    return from_json(lit(json.dumps(value)), schema)


def first_match(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the result of the first matching condition."""
    case_expr = F
    for condition, result in cases:
        case_expr = case_expr.when(condition, result)
    return lit(otherwise) if case_expr is F else case_expr.otherwise(otherwise)


def lookup(key: Column, mapping: Mapping[Any, Any], otherwise: Any = None) -> Column:
    """Look up ``key`` in a small static mapping."""
    return first_match(
        ((key == map_key, value) for map_key, value in mapping.items()), otherwise
    )


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving input order."""
    names = [
        when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return array_remove(array(*names).cast("array<string>"), "")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. The source data uses NaN for missing, but Spark treats it as the largest number."""
    return nanvl(value, lit(None))


def nans_to_null(df: DataFrame) -> DataFrame:
    """Apply ``nan_to_null`` to every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in FLOAT_TYPES]
    return df.withColumns({name: nan_to_null(column(name)) for name in float_cols})


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown through expensive expressions.

    The optimizer inlines a projected expression into every filter that references it. It cannot inline
    generator output, so the values are passed through a generator that emits a single row.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    passthrough_cols = [column(name) for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline(array(values)))
