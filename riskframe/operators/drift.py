"""Feature drift detection using the population stability index (PSI).

A baseline is reduced once to bin edges and counts. Each comparison is then a single aggregation that
shuffles a few counts per group and feature, in batch or streaming mode.
"""

from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    log,
    map_from_arrays,
    posexplode,
    rint,
    sort_array,
    struct,
    try_divide,
    when,
    zip_with,
)

from riskframe.functions.columns import nested_literal
from riskframe.loans import LABEL, MONITORED_FEATURES
from riskframe.operators.encoding import feature_name, unpivot_features, model_features
from riskframe.operators.quantiles import (
    MAX_SERIES,
    Summary,
    estimate_quantiles,
    summarize_features,
)
from riskframe.runtime import cached, collect_at_most, create_local_dataframe
from riskframe.sources.monitor_config import MonitorConfig

BINS = 10
PSI_DECIMALS = 4

# Padding that extends the outer bin edges beyond the baseline's min and max.
EDGE_MARGIN = 1e-6

# Substitute proportion for empty bins, to avoid log(0).
EMPTY_SHARE = 1e-4

# Compare values and edges at nine decimals so floating-point error cannot move ties to another bin.
_ROUNDING_SCALE = 1e9

BASELINE_SCHEMA = "feature string, n_baseline bigint, edges array<double>, baseline_counts array<bigint>"


@dataclass(frozen=True)
class FeatureBins:
    """Baseline bins for one feature. Edges and counts are None if it had no non-null values."""

    feature: str
    n_baseline: int
    edges: Sequence[float] | None
    baseline_counts: Sequence[int] | None = None


Baseline = Sequence[FeatureBins]


def fit_baseline(
    df: DataFrame, features: Sequence[str] = MONITORED_FEATURES, rank_error: float = 0.0
) -> Baseline:
    """Bin each feature by its deciles, which are exact unless ``rank_error`` is nonzero."""
    probabilities = [i / BINS for i in range(1, BINS)]
    with cached(
        df.select(*(name for name in features if name in df.columns))
    ) as features_df:
        summaries = summarize_features(features_df, features, probabilities, rank_error)
        feature_bins = [
            FeatureBins(
                name, summaries[name].n_values, _compute_bin_edges(summaries[name])
            )
            for name in features
        ]
        counts = {
            row.series: row.counts
            for row in _count_bins(features_df, feature_bins, []).collect()
        }
    return [
        replace(bins, baseline_counts=counts[i]) if bins.edges else bins
        for i, bins in enumerate(feature_bins)
    ]


def _compute_bin_edges(summary: Summary) -> list[float] | None:
    if not summary.n_values:
        return None
    return [
        summary.minimum - EDGE_MARGIN,
        *_quantize_values(summary.quantiles),
        summary.maximum + EDGE_MARGIN,
    ]


def _quantize_values(values: Sequence[float]) -> list[float]:
    return (np.rint(np.array(values) * _ROUNDING_SCALE) / _ROUNDING_SCALE).tolist()


def _quantize_column(value: Column) -> Column:
    """Round a column the same way as ``_quantize_values``. Much cheaper per row than decimal rounding."""
    return rint(value * _ROUNDING_SCALE) / _ROUNDING_SCALE


def baseline_to_table(spark: SparkSession, baseline: Baseline) -> DataFrame:
    """Convert a baseline to a DataFrame that can be saved."""
    return create_local_dataframe(spark, map(astuple, baseline), BASELINE_SCHEMA)


def baseline_from_table(baseline_df: DataFrame) -> Baseline:
    """Load a baseline from ``baseline_to_table`` output, sorted by feature name."""
    rows = collect_at_most(baseline_df, MAX_SERIES, "baseline features")
    return [
        FeatureBins(**row.asDict()) for row in sorted(rows, key=lambda row: row.feature)
    ]


def _count_bins(df: DataFrame, baseline: Baseline, keys: Sequence[str]) -> DataFrame:
    """Count values per group, feature index and bin. Only the last bin includes its upper edge."""
    all_edges = [bins.edges and _quantize_values(bins.edges) for bins in baseline]
    edges = nested_literal(all_edges, "array<array<double>>")[col("series")]
    values_df = unpivot_features(
        df, [bins.feature for bins in baseline], keys
    ).withColumns({"value": _quantize_column(col("value")), "edges": edges})
    value = col("value")
    tail_counts = [count_if(value >= col("edges")[i]) for i in range(BINS)]
    tail_counts.append(count_if(value > col("edges")[BINS]))
    return values_df.groupBy(*keys, "series").agg(
        count("*").alias("n_rows"),
        count(value).alias("n_current"),
        array(
            *(lower - upper for lower, upper in zip(tail_counts, tail_counts[1:]))
        ).alias("counts"),
    )


def population_stability_index(
    baseline_counts: Column,
    n_baseline: Column,
    current_counts: Column,
    n_current: Column,
) -> Column:
    """Compute the rounded PSI of two arrays of bin counts, or null if either sample is empty."""

    def psi_term(baseline_count: Column, current_count: Column) -> Column:
        expected = when(baseline_count > 0, baseline_count / n_baseline).otherwise(
            EMPTY_SHARE
        )
        actual = when(current_count > 0, current_count / n_current).otherwise(
            EMPTY_SHARE
        )
        return (actual - expected) * log(actual / expected)

    psi = aggregate(
        zip_with(baseline_counts, current_counts, psi_term),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    return when((n_baseline > 0) & (n_current > 0), F.round(psi, PSI_DECIMALS))


def psi_status(
    psi: Column, monitor_threshold: Column | float, retrain_threshold: Column | float
) -> Column:
    return (
        when(psi >= retrain_threshold, "retrain")
        .when(psi >= monitor_threshold, "monitor")
        .when(psi.isNotNull(), "ok")
    )


def feature_drift(
    current_df: DataFrame,
    baseline: Baseline,
    keys: Sequence[str] = (),
    config: MonitorConfig = MonitorConfig(),
) -> DataFrame:
    """Return the PSI, drift status and bins of each baseline feature, grouped by ``keys``.

    Values outside the outer edges are excluded from the bins but included in ``n_current``.
    """
    counts_df = _count_bins(current_df, baseline, keys)
    if not keys:
        series_df = create_local_dataframe(
            current_df.sparkSession, zip(range(len(baseline))), "series int"
        )
        counts_df = series_df.join(broadcast(counts_df), "series", "left").fillna(0)
        counts_df = counts_df.withColumn(
            "counts", coalesce("counts", array_repeat(lit(0), BINS))
        )
    baseline_bins = nested_literal(
        [asdict(bins) for bins in baseline], f"array<struct<{BASELINE_SCHEMA}>>"
    )
    psi = population_stability_index(
        *map(col, ("baseline_counts", "n_baseline", "counts", "n_current"))
    )
    return (
        counts_df.withColumn("bins", baseline_bins[col("series")])
        .select(*keys, "bins.*", "n_rows", "n_current", "counts")
        .withColumn("psi", psi)
        .withColumn(
            "status", psi_status(col("psi"), config.psi_monitor, config.psi_retrain)
        )
    )


def drift_bins(drift_df: DataFrame) -> DataFrame:
    """Explode ``feature_drift`` output into one row per bin to show where a distribution shifted."""
    bin_no, edges = col("bin_no"), col("edges")
    n_binned = sum(col("counts")[i] for i in range(BINS))
    return drift_df.select(
        "*", posexplode("baseline_counts").alias("bin_no", "in_baseline")
    ).select(
        "feature",
        bin_no,
        _quantize_column(edges[bin_no]).alias("lower_edge"),
        _quantize_column(edges[bin_no + 1]).alias("upper_edge"),
        col("in_baseline").alias("n_baseline"),
        col("counts")[bin_no].alias("n_current"),
        (col("n_current") - n_binned).alias("n_outside"),
    )


def drift_overview(drift_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Summarize each group: feature counts by status, the highest-PSI feature and features with null PSI."""
    psi = col("psi")
    worst_drift = F.min(when(psi.isNotNull(), struct(-psi, "feature")))
    return drift_df.groupBy(*keys).agg(
        F.max("n_rows").alias("n_rows"),
        *(
            count_if(col("status") == status).cast("int").alias(f"n_{status}")
            for status in ("retrain", "monitor", "ok")
        ),
        worst_drift.feature.alias("worst_feature"),
        F.max(psi).alias("worst_psi"),
        sort_array(collect_list(when(psi.isNull(), col("feature")))).alias(
            "not_compared"
        ),
    )


def _flag_counts(df: DataFrame, features: Sequence[str], suffix: str) -> DataFrame:
    positive_counts = array(
        *(count_if(flag == 1) for flag in model_features(df, features))
    )
    counts_by_feature = map_from_arrays(
        nested_literal(list(features), "array<string>"), "ones"
    )
    totals_df = df.agg(
        count("*").alias(f"n_{suffix}"),
        positive_counts.cast("array<bigint>").alias("ones"),
    )
    return totals_df.select(
        f"n_{suffix}", explode(counts_by_feature).alias("feature", f"ones_{suffix}")
    )


def flag_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    config: MonitorConfig = MonitorConfig(),
) -> DataFrame:
    """Compute PSI for binary (0/1) features, with one bin per value because deciles would coincide."""
    joined_df = _flag_counts(baseline_df, features, "baseline").join(
        broadcast(_flag_counts(current_df, features, "current")), "feature"
    )
    psi_args = []
    for suffix in ("baseline", "current"):
        n_rows = col(f"n_{suffix}")
        n_ones = col(f"ones_{suffix}")
        psi_args += [array(n_rows - n_ones, n_ones), n_rows]
    return joined_df.select(
        "feature",
        try_divide("ones_baseline", "n_baseline").alias("baseline_share"),
        try_divide("ones_current", "n_current").alias("current_share"),
        population_stability_index(*psi_args).alias("psi"),
    ).withColumn(
        "status", psi_status(col("psi"), config.psi_monitor, config.psi_retrain)
    )


def baseline_profile(
    clean_df: DataFrame, features: Sequence[str] = MONITORED_FEATURES
) -> DataFrame:
    """Return statistics for each monitored feature in ``clean_df``, plus the row count and default rate."""
    available_features = [name for name in features if name in clean_df.columns]
    with cached(clean_df.select(LABEL, *available_features)) as features_df:
        summaries = summarize_features(
            features_df, [LABEL, *available_features], (0.25, 0.5, 0.75, 0.95)
        )
    label_summary = summaries[LABEL]
    rows = []
    for name in available_features:
        summary = summaries[name]
        null_rate = (
            (summary.n_rows - summary.n_values) / summary.n_rows
            if summary.n_rows
            else None
        )
        stats = (
            summary.mean,
            summary.std,
            summary.minimum,
            summary.maximum,
            *map(summary.quantile, range(4)),
        )
        rows.append((name, *stats, null_rate, label_summary.n_rows, label_summary.mean))
    return create_local_dataframe(
        clean_df.sparkSession,
        rows,
        "feature string, mean double, std double, minimum double, maximum double, p25 double, "
        "p50 double, p75 double, p95 double, null_rate double, n_samples bigint, default_rate double",
    )


def estimate_percentiles(
    df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Estimate percentiles to within ``rank_error`` in one pass, omitting features with no values."""
    estimates = estimate_quantiles(
        col("value"), [p / 100 for p in percentiles], rank_error
    )
    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        unpivot_features(df, features)
        .dropna(subset=["value"])
        .groupBy("series")
        .agg(count("*").alias("n_values"), estimates.alias("estimates"))
        .select(
            "*", explode(estimates_by_percentile).alias("percentile_no", "estimate")
        )
        .select(
            feature_name(features, col("series")),
            "percentile_no",
            "n_values",
            "estimate",
        )
    )
