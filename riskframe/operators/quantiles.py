"""Compute moments and exact quantiles for many series at once, in bounded memory.

Spark's exact ``percentile`` collects every distinct value of a series in one task. This module uses
histogram-based selection to find only the values a quantile needs. Each pass splits the range containing
a target rank into equal-width buckets, counts their rows and keeps the bucket with that rank. Only
bucket counts are shuffled, and each pass narrows the range by a factor of at least ``CELLS``.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from math import ceil, floor, sqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    percentile_approx,
    size,
    stddev_samp,
    when,
    width_bucket,
)

from riskframe.functions.columns import nested_literal
from riskframe.operators.encoding import unpivot_features, model_features
from riskframe.runtime import collect_at_most, create_local_dataframe

CELLS = 4096

# Ranges with at most this many rows are resolved in one pass, using one bucket per distinct value.
MAX_SORT_ROWS = 200_000

# A series is a feature, optionally split by class. The series count must not grow with data volume.
MAX_SERIES = 10_000

_RANGE_SCHEMA = (
    "span int, series int, low double, high double, n_below bigint, n_values bigint"
)


@dataclass(frozen=True)
class Summary:
    """Summary statistics for one series. Undefined statistics are None."""

    n_rows: int = 0
    n_values: int = 0
    mean: float | None = None
    std: float | None = None
    minimum: float | None = None
    maximum: float | None = None
    quantiles: Sequence[float] | None = None

    def quantile(self, index: int) -> float | None:
        """Return the quantile at ``index`` in the list of requested quantiles."""
        return self.quantiles[index] if self.quantiles else None


class _Range(NamedTuple):
    """A range of a series with ``n_values`` values in [``low``, ``high``] and ``n_below`` values below it."""

    series: int
    low: float
    high: float
    n_below: int
    n_values: int


def summarize(
    values_df: DataFrame,
    shares: Sequence[float] = (),
    rank_error: float = 0.0,
    sortable_rows: int = MAX_SORT_ROWS,
) -> dict[int, Summary]:
    """Compute summary statistics of the ``value`` column for each ID in the ``series`` column.

    For each q in ``shares``, the quantile is linearly interpolated at position q * (n - 1) of the sorted values.
    If ``rank_error`` is set, quantiles are instead approximated in a single pass, within that relative rank error.
    """
    agg_exprs = [
        F.count("*"),
        *(f("value") for f in (F.count, avg, stddev_samp, F.min, F.max)),
    ]
    if shares and rank_error:
        agg_exprs.append(estimate_quantiles(col("value"), shares, rank_error))
    rows = collect_at_most(
        values_df.groupBy("series").agg(*agg_exprs), MAX_SERIES, "series"
    )
    summaries = {series: Summary(*stats) for series, *stats in rows}
    if shares and not rank_error:
        summaries |= _with_exact_quantiles(values_df, summaries, shares, sortable_rows)
    return summaries


def summarize_features(
    df: DataFrame,
    features: Sequence[str],
    shares: Sequence[float] = (),
    rank_error: float = 0.0,
) -> dict[str, Summary]:
    """Run ``summarize`` on the named features. A feature with no rows gets an empty summary."""
    summaries = summarize(unpivot_features(df, features), shares, rank_error)
    return {
        name: summaries.get(series, Summary()) for series, name in enumerate(features)
    }


def summarize_flags(
    df: DataFrame, features: Sequence[str], shares: Sequence[float]
) -> dict[str, Summary]:
    """Summarize binary (0/1) features, deriving all statistics from the row count and the count of ones."""
    count_exprs = (count_if(flag == 1) for flag in model_features(df, features))
    n_rows, *counts = df.agg(F.count("*"), *count_exprs).first()
    return {
        name: _flag_summary(n_rows, count, shares)
        for name, count in zip(features, counts)
    }


def estimate_quantiles(
    value: Column, shares: Sequence[float], rank_error: float
) -> Column:
    """Return an aggregate that approximates quantiles with a mergeable sketch, with a margin for merge error."""
    return percentile_approx(value, list(shares), ceil(4 / rank_error))


def _flag_summary(n: int, n_ones: int, shares: Sequence[float]) -> Summary:
    if not n:
        return Summary()
    n_zeros = n - n_ones
    std = sqrt(n_ones * n_zeros / (n * (n - 1))) if n > 1 else None
    quantiles = _interpolate(
        lambda rank: float(rank >= n_zeros), _quantile_positions(shares, n)
    )
    return Summary(
        n, n, n_ones / n, std, float(n_zeros == 0), float(n_ones > 0), quantiles
    )


def _quantile_positions(shares: Sequence[float], n_values: int) -> list[Fraction]:
    """Return quantile positions as fractions, so that a position such as 0.3 * 10 is an exact integer."""
    return [Fraction(q).limit_denominator() * (n_values - 1) for q in shares]


def _interpolate(
    value_at: Callable[[int], float], positions: Sequence[Fraction]
) -> list[float]:
    bounds = (
        (value_at(floor(pos)), value_at(ceil(pos)), float(pos % 1)) for pos in positions
    )
    return [
        low if low == high else low + (high - low) * weight
        for low, high, weight in bounds
    ]


def _with_exact_quantiles(
    values_df: DataFrame,
    summaries: Mapping[int, Summary],
    shares: Sequence[float],
    sortable_rows: int,
) -> dict[int, Summary]:
    positions, target_ranks = {}, {}
    for series, summary in summaries.items():
        if summary.n_values:
            positions[series] = _quantile_positions(shares, summary.n_values)
            full_range = _Range(
                series, summary.minimum, summary.maximum, 0, summary.n_values
            )
            target_ranks[full_range] = sorted(
                {
                    round_fn(pos)
                    for pos in positions[series]
                    for round_fn in (floor, ceil)
                }
            )

    rank_values: dict[int, dict[int, float]] = defaultdict(dict)
    while target_ranks:
        for resolved in [
            value_range
            for value_range in target_ranks
            if value_range.low == value_range.high
        ]:
            rank_values[resolved.series].update(
                dict.fromkeys(target_ranks.pop(resolved), resolved.low)
            )
        target_ranks = (
            _refine_ranges(values_df, target_ranks, sortable_rows)
            if target_ranks
            else {}
        )

    return {
        series: replace(
            summaries[series],
            quantiles=_interpolate(rank_values[series].get, series_positions),
        )
        for series, series_positions in positions.items()
    }


def _refine_ranges(
    values_df: DataFrame, target_ranks: Mapping[_Range, list[int]], sortable_rows: int
) -> dict[_Range, list[int]]:
    """Run one histogram pass, replacing each range with the buckets that contain its target ranks."""
    range_rows = [
        (range_id, *value_range) for range_id, value_range in enumerate(target_ranks)
    ]
    ranges_df = create_local_dataframe(
        values_df.sparkSession, range_rows, _RANGE_SCHEMA
    )
    value = col("value")
    low = col("low")
    high = col("high")
    n_below = col("n_below")
    n_values = col("n_values")
    # Separate buckets for the two bounds guarantee progress even if the range width is not finite.
    bucket = (
        when(n_values <= sortable_rows, value)
        .when(value == low, -1)
        .when(value == high, -2)
        .otherwise(width_bucket(value, low, high, CELLS))
    )
    buckets_df = (
        values_df.join(broadcast(ranges_df), "series")
        .where(value.between(low, high))
        .groupBy("span", "series", "n_below", bucket)
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.count("*").alias("n_values"),
        )
    )
    cumulative_count = F.sum(n_values).over(Window.partitionBy("span").orderBy("low"))
    ranks = nested_literal(list(target_ranks.values()), "array<array<bigint>>")[
        col("span")
    ]
    target_buckets_df = (
        buckets_df.withColumn("n_below", n_below + cumulative_count - n_values)
        .withColumn(
            "ranks",
            F.filter(
                ranks, lambda rank: (rank >= n_below) & (rank < n_below + n_values)
            ),
        )
        .where(size("ranks") > 0)
        .select("ranks", *_Range._fields)
    )
    # Collects at most one row per target rank.
    return {
        _Range(*range_fields): ranks
        for ranks, *range_fields in target_buckets_df.collect()
    }
