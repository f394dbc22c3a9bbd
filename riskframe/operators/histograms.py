"""Equal-width histograms for multiple features in a single aggregation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    shiftright,
    when,
)

from riskframe.loans import AS_OF, DERIVED_FEATURES, KEY_FEATURES, LABEL
from riskframe.operators.cleaning import (
    CleaningRules,
    build_loan_features,
    filter_resolved_loans,
)
from riskframe.operators.encoding import feature_name, unpivot_features
from riskframe.operators.quantiles import summarize
from riskframe.runtime import materialize, create_local_dataframe

BINS = 40

# Prevents floating-point error from pushing a value on a bin edge or cutoff to the wrong side.
_CUTOFF_TOLERANCE = 1e-9


def _build_histograms(
    values_df: DataFrame, id_cols: Sequence[Column], n_bins: int
) -> DataFrame:
    """Return ``n_bins`` rows, including empty bins, for each series with non-null values.

    The bins span the series' range, which is widened by 0.5 on each side for a constant series.
    ``summarize`` limits the number of series, which bounds the size of both broadcasts.
    """
    range_rows = []
    for series, summary in summarize(values_df).items():
        if summary.n_values:
            pad = 0.5 if summary.minimum == summary.maximum else 0.0
            range_rows.append(
                (
                    series,
                    summary.minimum - pad,
                    summary.maximum + pad,
                    summary.n_values,
                    summary.mean,
                )
            )
    schema = "series int, low double, high double, n bigint, feature_mean double"
    ranges_df = create_local_dataframe(values_df.sparkSession, range_rows, schema)

    lower_bound = col("low")
    range_width = col("high") - col("low")
    bin_index = floor(
        n_bins * (col("value") - lower_bound) / range_width + _CUTOFF_TOLERANCE
    )
    counts_df = (
        values_df.dropna(subset=["value"])
        .join(broadcast(ranges_df), "series")
        .groupBy(
            "series", least(bin_index, lit(n_bins - 1)).cast("int").alias("bin_no")
        )
        .count()
    )
    all_bins_df = ranges_df.withColumn(
        "bin_no", explode(sequence(lit(0), lit(n_bins - 1)))
    )
    bin_width = range_width / n_bins
    count = coalesce("count", lit(0))
    return all_bins_df.join(broadcast(counts_df), ["series", "bin_no"], "left").select(
        *id_cols,
        "bin_no",
        (lower_bound + col("bin_no") * bin_width).alias("lower_edge"),
        bin_width.alias("bin_width"),
        count.alias("n_loans"),
        (count / (col("n") * bin_width)).alias("density"),
        "feature_mean",
    )


def feature_histograms(
    df: DataFrame, features: Sequence[str], n_bins: int = BINS
) -> DataFrame:
    """Compute a histogram over the full range of each feature."""
    name_col = feature_name(features, col("series"))
    return _build_histograms(unpivot_features(df, features), [name_col], n_bins)


def _drop_upper_outliers(values_df: DataFrame, quantile: float) -> DataFrame:
    cutoff_rows = [
        (series, summary.quantile(0))
        for series, summary in summarize(values_df, [quantile]).items()
    ]
    cutoffs_df = create_local_dataframe(
        values_df.sparkSession, cutoff_rows, "series int, cutoff double"
    )
    joined_df = values_df.join(broadcast(cutoffs_df), "series")
    return joined_df.where(col("value") <= col("cutoff") + _CUTOFF_TOLERANCE).drop(
        "cutoff"
    )


def outcome_histograms(
    loans_df: DataFrame, rules: CleaningRules, as_of: date = AS_OF, n_bins: int = BINS
) -> DataFrame:
    """Compute density histograms for paid and defaulted loans, up to each group's exact 99th percentile.

    Raw features use all resolved loans; derived features use only the loans retained by cleaning.
    """
    derived_names = [
        name for name in DERIVED_FEATURES if name in rules.numeric_features
    ]
    flagged_df = build_loan_features(filter_resolved_loans(loans_df), as_of).withColumn(
        "kept", rules.is_complete()
    )
    features_df = flagged_df.select(
        LABEL,
        *KEY_FEATURES,
        *(when(col("kept"), col(name)).alias(name) for name in derived_names),
    )
    features = [*KEY_FEATURES, *derived_names]
    series = col("series")
    values_df = unpivot_features(
        materialize(features_df, "features"), features, keep=[LABEL]
    ).select((2 * series + col(LABEL)).alias("series"), "value")
    id_cols = [feature_name(features, shiftright(series, 1)), (series % 2).alias(LABEL)]
    return _build_histograms(
        _drop_upper_outliers(values_df, 0.99), id_cols, n_bins
    ).drop("feature_mean")
