"""Data quality and profiling reports. The number of passes does not grow with the column count."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sqrt,
    try_divide,
    when,
)

from riskframe.functions.columns import column, nested_literal, nans_to_null
from riskframe.loans import LABEL
from riskframe.operators.cleaning import MAX_MISSING_SHARE
from riskframe.operators.encoding import FeatureLayout
from riskframe.operators.quantiles import summarize_features, summarize_flags
from riskframe.operators.ranking import global_report_window, with_row_number
from riskframe.operators.sampling import seeded_hash
from riskframe.runtime import create_local_dataframe

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

FINGERPRINT = ("_fingerprint_high", "_fingerprint_low")


def preview(df: DataFrame, key: str, n_rows: int = 5) -> DataFrame:
    """Return the first rows ordered by ``key``, breaking ties on the other columns for a deterministic result."""
    return df.orderBy(key, *(column(name) for name in df.columns if name != key)).limit(
        n_rows
    )


def type_counts(df: DataFrame) -> DataFrame:
    """Count the columns of each data type."""
    counts = Counter(dtype for _, dtype in df.dtypes)
    return create_local_dataframe(
        df.sparkSession, counts.most_common(), "data_type string, n_columns int"
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Return the total row count and the number of null or NaN values for each column."""
    totals = nans_to_null(df).agg(
        count("*").alias("n_rows"),
        array(*(count(column(name)) for name in df.columns)).alias("present"),
    )
    name = nested_literal(df.columns, "array<string>")[col("position")]
    return totals.select(
        "n_rows", posexplode("present").alias("position", "n_present")
    ).select(
        name.alias("column_name"),
        "n_rows",
        (col("n_rows") - col("n_present")).alias("n_missing"),
    )


def rank_missing(
    df: DataFrame, max_missing_share: float = MAX_MISSING_SHARE
) -> DataFrame:
    """Rank columns with missing values by descending missing count, flagging those above ``max_missing_share``."""
    missing_share = col("n_missing") / col("n_rows")
    window = global_report_window().orderBy(desc("n_missing"), "column_name")
    return (
        missing_counts(df)
        .where(col("n_missing") > 0)
        .select(
            "column_name",
            "n_missing",
            missing_share.alias("missing_share"),
            (missing_share > max_missing_share).alias("too_sparse"),
            row_number().over(window).alias("place"),
        )
    )


def row_fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit row hash as two columns, so rows can be compared without shuffling free text."""
    return [
        seeded_hash(columns, 0, hash_name).alias(hash_name) for hash_name in FINGERPRINT
    ]


def count_duplicates(df: DataFrame) -> int:
    """Count duplicate rows (total minus distinct). ``df`` must include the ``row_fingerprint`` columns."""
    return df.groupBy(*FINGERPRINT).count().agg(F.sum(col("count") - 1)).first()[0] or 0


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Find duplicate keys, counting distinct versions and exact duplicates separately. NaN is treated as null."""
    return (
        nans_to_null(df)
        .groupBy(key, *row_fingerprint(df.columns))
        .count()
        .groupBy(key)
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_versions"))
        .where(col("n_rows") > 1)
        .withColumn("n_copies", col("n_rows") - col("n_versions"))
    )


def status_counts(labelled: DataFrame) -> DataFrame:
    """Count resolved loans by status and by outcome, and add the overall default rate."""
    counts = labelled.groupBy("loan_status", LABEL).agg(count("*").alias("n_loans"))
    total_loans = F.sum("n_loans").over(global_report_window())
    total_defaults = F.sum(col("n_loans") * col(LABEL)).over(global_report_window())
    return counts.withColumns(
        {
            "share": col("n_loans") / total_loans,
            "n_outcome": F.sum("n_loans").over(Window.partitionBy(LABEL)),
            "default_rate": total_defaults / total_loans,
        }
    )


def default_rates(labelled: DataFrame, by: str) -> DataFrame:
    """Compute the loan count, default count and default rate per non-null value of ``by``."""
    return (
        labelled.where(col(by).isNotNull())
        .groupBy(by)
        .agg(count("*").alias("n_loans"), F.sum(LABEL).alias("n_defaults"))
        .withColumn("default_rate", col("n_defaults") / col("n_loans"))
    )


def default_rate_sort_order(by: str) -> list[Column]:
    return [desc("default_rate"), asc(by)]


def rank_default_rates(labelled: DataFrame, by: str) -> DataFrame:
    """Rank ``default_rates`` in grade order when grouping by grade, otherwise by descending default rate."""
    return with_row_number(
        default_rates(labelled, by),
        [by] if by == "grade" else default_rate_sort_order(by),
    )


def describe(df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for the label and every feature."""
    probabilities = tuple(_QUARTILES.values())
    binary_cols = [LABEL, *layout.indicators]
    numeric_cols = [name for name in layout.names if name not in binary_cols]
    summaries = summarize_features(df, numeric_cols, probabilities) | summarize_flags(
        df, binary_cols, probabilities
    )
    rows = [
        (
            name,
            stats.n_values,
            stats.mean,
            stats.std,
            stats.minimum,
            *map(stats.quantile, range(3)),
            stats.maximum,
        )
        for name, stats in summaries.items()
    ]
    return create_local_dataframe(
        df.sparkSession,
        rows,
        "column_name string, n_values bigint, mean double, std double, minimum double, "
        "p25 double, p50 double, p75 double, maximum double",
    )


def describe_indicators(counts: DataFrame, n_rows: int) -> DataFrame:
    """Compute ``describe`` statistics for any number of binary columns from ``n_ones`` per ``column_name``."""
    n = lit(n_rows).cast("bigint")
    n_ones = col("n_ones").cast("double")
    n_zeros = n - n_ones

    def compute_quantile(q: float) -> Column:
        """Return quantile ``q``, interpolating linearly between the last 0 and the first 1 in sorted order."""
        return when(
            n > 0, least(greatest(q * (n - 1) - (n_zeros - 1), lit(0.0)), lit(1.0))
        )

    return counts.select(
        "column_name",
        n.alias("n_values"),
        try_divide(n_ones, n).alias("mean"),
        sqrt(try_divide(n_ones * n_zeros, n.cast("double") * (n - 1))).alias("std"),
        *(
            compute_quantile(q).alias(name)
            for name, q in {"minimum": 0, **_QUARTILES, "maximum": 1}.items()
        ),
    )
