"""Pearson correlations between columns, using pairwise-complete observations.

MLlib's correlation matrix requires complete rows, and the built-in ``corr`` fails on a constant column.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    inline,
    lit,
    posexplode,
    row_number,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from riskframe.functions.columns import column_or_null, nested_literal
from riskframe.operators.ranking import global_report_window
from riskframe.runtime import create_local_dataframe


def _correlate(df: DataFrame, column_pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Correlate the column pairs in one pass, shuffling only a few partial aggregates per pair."""
    columns = sorted({name for pair in column_pairs for name in pair})
    index_pairs = [
        {"a": columns.index(a), "b": columns.index(b)} for a, b in column_pairs
    ]
    packed_df = df.select(
        array(*(column_or_null(df, name) for name in columns)).alias("row")
    )
    pair_values_df = packed_df.select(
        "row",
        posexplode(nested_literal(index_pairs, "array<struct<a: int, b: int>>")).alias(
            "entry", "at"
        ),
    ).select(
        "entry", col("row")[col("at.a")].alias("x"), col("row")[col("at.b")].alias("y")
    )

    # Detect constant columns with min/max, since rounding error can give them a tiny nonzero variance.
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    coefficient = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    stats_df = (
        pair_values_df.dropna()
        .groupBy("entry")
        .agg(count("*").alias("n_pairs"), when(both_vary, coefficient).alias("r"))
    )
    pairs_df = create_local_dataframe(
        df.sparkSession,
        [(pair_id, a, b) for pair_id, (a, b) in enumerate(column_pairs)],
        "entry int, feature_a string, feature_b string",
    )
    return pairs_df.join(broadcast(stats_df), "entry", "left").select(
        "feature_a",
        "feature_b",
        coalesce("n_pairs", lit(0)).alias("n_pairs"),
        when(F.abs("r") > 1, signum("r")).otherwise(col("r")).alias("correlation"),
    )


def correlation_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full correlation matrix in long format. One triangle is computed and mirrored."""
    triangle_df = _correlate(df, list(combinations_with_replacement(columns, 2)))
    a, b = col("feature_a"), col("feature_b")
    symmetric_pairs = array(
        struct(a, b), struct(b.alias("feature_a"), a.alias("feature_b"))
    )
    return triangle_df.select(
        inline(array_distinct(symmetric_pairs)), "n_pairs", "correlation"
    )


def rank_by_abs_correlation(correlations_df: DataFrame, target: str) -> DataFrame:
    """Rank the other features in a correlation table by absolute correlation with ``target``."""
    abs_correlation = F.abs("correlation")
    rank_window = global_report_window().orderBy(
        abs_correlation.desc_nulls_last(), "feature_a"
    )
    return correlations_df.where(
        (col("feature_b") == target) & (col("feature_a") != target)
    ).select(
        col("feature_a").alias("feature"),
        "correlation",
        abs_correlation.alias("strength"),
        row_number().over(rank_window).alias("place"),
    )


def correlation_with(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Correlate each of ``columns`` with ``target`` and rank them by absolute correlation."""
    return rank_by_abs_correlation(
        _correlate(df, [(name, target) for name in columns]), target
    )
