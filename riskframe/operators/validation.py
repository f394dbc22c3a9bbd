"""Data quality checks and reporting for an ingested loan table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    bool_and,
    col,
    collect_list,
    count,
    format_string,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from riskframe.functions.columns import column, nans_to_null
from riskframe.loans import REQUIRED_COLUMNS, REQUIRED_FIELDS
from riskframe.operators.profiling import (
    FINGERPRINT,
    count_duplicates,
    missing_counts,
    row_fingerprint,
)
from riskframe.operators.quantiles import Summary, summarize_features
from riskframe.runtime import cached, run_concurrently, create_local_dataframe

_SUMMARY_STATS = ("mean", "median", "minimum", "maximum", "std")
_REPORTED_DECIMALS = 2

_PROFILE_SCHEMA = (
    "column_name string, data_type string, is_numeric boolean, missing_count bigint, "
    "missing_pct double, mean double, median double, minimum double, maximum double, std double, "
    "total_rows bigint, duplicate_rows bigint, validation_passed boolean"
)


class MissingColumnsError(ValueError):
    """Raised when a loan table is missing columns required by downstream steps."""


def find_missing_columns(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> list[str]:
    return [name for name in required if name not in df.columns]


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> None:
    if missing := find_missing_columns(df, required):
        raise MissingColumnsError(f"Missing required columns: {', '.join(missing)}")


def build_quality_profile(
    df: DataFrame, summary_columns: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Return one row per column with missing-value counts, plus statistics for numeric ``summary_columns``.

    Validation fails only if a required column is missing.
    """
    spark = df.sparkSession
    numeric_columns = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    stat_columns = [name for name in summary_columns if name in numeric_columns]
    # The source may be expensive to scan (e.g. CSV), so read it once and cache only what the checks need.
    projection = [
        (
            column(name)
            if name in stat_columns
            else when(column(name).isNotNull(), True)
        ).alias(name)
        for name in df.columns
    ]
    with cached(
        nans_to_null(df).select(*row_fingerprint(df.columns), *projection)
    ) as projected:
        null_counts, n_duplicates, summaries = run_concurrently(
            spark,
            [
                missing_counts(projected.drop(*FINGERPRINT)).collect,
                lambda: count_duplicates(projected),
                lambda: summarize_features(projected, stat_columns, shares=(0.5,)),
            ],
        )
    passed = not find_missing_columns(df)
    dtypes = dict(df.dtypes)
    rows = []
    for name, n_rows, n_missing in null_counts:
        summary = summaries.get(name, Summary())
        missing_pct = 100 * n_missing / n_rows if n_rows else None
        stats = (
            summary.mean,
            summary.quantile(0),
            summary.minimum,
            summary.maximum,
            summary.std,
        )
        rows.append(
            (
                name,
                dtypes[name],
                name in numeric_columns,
                n_missing,
                missing_pct,
                *stats,
                n_rows,
                n_duplicates,
                passed,
            )
        )
    return create_local_dataframe(spark, rows, _PROFILE_SCHEMA)


def build_validation_report(profile: DataFrame) -> DataFrame:
    """Aggregate the output of ``build_quality_profile`` into one nested row with human-readable issues."""

    def map_by_column(value: Column, condition: Column) -> Column:
        entries = collect_list(when(condition, struct("column_name", value)))
        return map_from_entries(sort_array(entries))

    def round_column(name: str, alias: str) -> Column:
        return F.round(name, _REPORTED_DECIMALS).alias(alias)

    missing_stats = struct(
        col("missing_count").alias("count"), round_column("missing_pct", "percentage")
    )
    numeric_stats = struct(*(round_column(name, name) for name in _SUMMARY_STATS))
    missing_columns = array_except(
        lit(list(REQUIRED_COLUMNS)), collect_list("column_name")
    )
    n_duplicates = F.max("duplicate_rows")
    issues = array(
        when(
            size(missing_columns) > 0,
            format_string(
                "Missing required columns: %s", array_join(missing_columns, ", ")
            ),
        ),
        when(n_duplicates > 0, format_string("%d rows are duplicates", n_duplicates)),
    )
    return profile.agg(
        F.max("total_rows").alias("total_rows"),
        count("*").cast("int").alias("total_columns"),
        map_by_column(missing_stats, lit(True)).alias("missing_values"),
        map_by_column(col("data_type"), lit(True)).alias("data_types"),
        map_by_column(numeric_stats, col("mean").isNotNull()).alias("numeric_summary"),
        bool_and("validation_passed").alias("validation_passed"),
        array_compact(issues).alias("issues"),
    )
