"""Drift and data quality monitoring for logged traffic, with the resulting alerts and retraining decisions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from riskframe.functions.columns import (
    column_or_null,
    nested_literal,
    lookup,
    nan_to_null,
)
from riskframe.loans import LOAN_NUMERIC_FIELDS, CATEGORIES, DERIVED_FEATURES
from riskframe.operators.applications import build_application_features
from riskframe.operators.drift import (
    Baseline,
    feature_drift,
    fit_baseline,
    flag_drift,
    psi_status,
)
from riskframe.operators.encoding import SERVING_INDICATORS
from riskframe.operators.predictions import PROBABILITY, deduplicate_predictions
from riskframe.operators.ranking import global_report_window
from riskframe.sources.monitor_config import MonitorConfig

PRIORITIES = ("high", "medium", "low")

# Features the monitor supports, keyed by the value type declared in its configuration.
MEASURABLE_FEATURES = {
    "numerical": (*LOAN_NUMERIC_FIELDS, *DERIVED_FEATURES),
    "categorical": ("has_derog", *SERVING_INDICATORS),
}

_SHIFT_DECIMALS = 9


def deduplicate_traffic(traffic: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate predictions, selecting the requested columns that exist in ``traffic``."""
    return deduplicate_predictions(
        traffic, *(name for name in dict.fromkeys(columns) if name in traffic.columns)
    )


def null_rates(
    df: DataFrame, keys: Sequence[str], config: MonitorConfig = MonitorConfig()
) -> DataFrame:
    """Compute each quality feature's null rate per group and flag rates above the threshold."""
    features = list(config.quality_features)
    null_counts = array(
        *(count_if(column_or_null(df, name).isNull()) for name in features)
    )
    nulls_by_feature = map_from_arrays(
        nested_literal(features, "array<string>"), "missing"
    )
    null_rate = col("n_missing") / col("n_rows")
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("n_rows"), null_counts.alias("missing"))
        .select("*", explode(nulls_by_feature).alias("feature", "n_missing"))
        .select(
            *keys,
            "feature",
            "n_rows",
            "n_missing",
            null_rate.alias("null_rate"),
            (null_rate > config.max_null_rate).alias("flagged"),
        )
    )


def _with_shift(means: DataFrame, config: MonitorConfig) -> DataFrame:
    shift = F.round(F.abs(col("current_mean") - col("baseline_mean")), _SHIFT_DECIMALS)
    status = (
        when(shift > config.shift_retrain, "retrain")
        .when(shift > config.shift_monitor, "monitor")
        .when(shift.isNotNull(), "ok")
    )
    return means.withColumns({"shift": shift, "status": status})


def probability_shift(
    predictions: DataFrame, config: MonitorConfig = MonitorConfig()
) -> DataFrame:
    """Compute each endpoint's shift in mean probability between the baseline and current periods."""
    is_current = col("score_day") >= lit(config.current_from)
    baseline_prob = when(~is_current, col(PROBABILITY))
    current_prob = when(is_current, col(PROBABILITY))
    means = predictions.groupBy("endpoint_id").agg(
        count(baseline_prob).alias("n_baseline"),
        count(current_prob).alias("n_current"),
        avg(baseline_prob).alias("baseline_mean"),
        avg(current_prob).alias("current_mean"),
    )
    return _with_shift(means, config)


def daily_probability_totals(predictions: DataFrame) -> DataFrame:
    """Count and sum probabilities per endpoint and day, which is sufficient to compute the daily shift."""
    return predictions.groupBy("endpoint_id", "score_day").agg(
        count(PROBABILITY).alias("n_scores"),
        F.sum(PROBABILITY).alias("probability_sum"),
    )


def daily_probability_shift(
    daily_totals: DataFrame, config: MonitorConfig = MonitorConfig()
) -> DataFrame:
    """Compare each current-period day in ``daily_probability_totals`` with its endpoint's baseline mean."""
    is_current = col("score_day") >= lit(config.current_from)

    def sum_over_baseline(name: str) -> Column:
        return F.sum(when(~is_current, col(name))).over(
            Window.partitionBy("endpoint_id")
        )

    means = daily_totals.select(
        "endpoint_id",
        "score_day",
        col("n_scores").alias("n_current"),
        try_divide(
            sum_over_baseline("probability_sum"), sum_over_baseline("n_scores")
        ).alias("baseline_mean"),
        try_divide("probability_sum", "n_scores").alias("current_mean"),
    )
    return _with_shift(means.where(is_current & (col("n_current") > 0)), config)


def configured_features(spec: DataFrame) -> dict[str, list[str]]:
    """Return the configured model features that the monitor supports, grouped by value type."""
    supported = [
        f"{kind}/{name}"
        for kind, names in MEASURABLE_FEATURES.items()
        for name in names
    ]
    is_supported = array_contains(
        nested_literal(supported, "array<string>"),
        concat_ws("/", "value_type", "feature"),
    )
    supported_spec = spec.where((col("variable_type") == "feature") & is_supported)
    feature_rows = sorted(set(supported_spec.select("value_type", "feature").collect()))
    return {
        kind: [name for value_type, name in feature_rows if value_type == kind]
        for kind in MEASURABLE_FEATURES
    }


def category_drift(
    clean_loans: DataFrame,
    traffic: DataFrame,
    features: Sequence[str],
    config: MonitorConfig = MonitorConfig(),
) -> DataFrame:
    """Compute PSI for binary features, preprocessing the traffic's categories as the scorer does."""
    current = deduplicate_predictions(
        build_application_features(traffic), "has_derog", *CATEGORIES
    )
    return flag_drift(clean_loans, current, features, config)


def configured_drift(
    clean_loans: DataFrame,
    traffic: DataFrame,
    spec: DataFrame,
    config: MonitorConfig = MonitorConfig(),
) -> DataFrame:
    """Return the PSI and drift status of every configured feature, using per-feature thresholds.

    Both are null for features missing from the data.
    """
    features = configured_features(spec)
    numerical_drift = feature_drift(
        deduplicate_traffic(traffic, *features["numerical"]),
        fit_baseline(clean_loans, features["numerical"]),
    )
    categorical_drift = category_drift(clean_loans, traffic, features["categorical"])
    feature_psi = numerical_drift.select("feature", "psi").union(
        categorical_drift.select("feature", "psi")
    )
    monitor_threshold = coalesce(
        nan_to_null(col("monitor_threshold")), lit(config.psi_monitor)
    )
    retrain_threshold = coalesce(
        nan_to_null(col("retrain_threshold")), lit(config.psi_retrain)
    )
    return (
        spec.where(col("variable_type") == "feature")
        .join(broadcast(feature_psi), "feature", "left")
        .withColumn(
            "status", psi_status(col("psi"), monitor_threshold, retrain_threshold)
        )
        .select("feature", "psi", "status", "alert_priority", "importance")
    )


def prioritized_alerts(drift: DataFrame) -> DataFrame:
    """Rank the drifted features from ``configured_drift`` by alert priority, then by importance."""
    priority_rank = lookup(
        col("alert_priority"), {name: rank for rank, name in enumerate(PRIORITIES)}
    )
    window = global_report_window().orderBy(
        priority_rank.asc_nulls_last(),
        nan_to_null(col("importance")).desc_nulls_last(),
        "feature",
    )
    return drift.where(col("status") != "ok").withColumn(
        "place", row_number().over(window)
    )


def endpoint_alerts(
    traffic: DataFrame, baseline: Baseline, config: MonitorConfig = MonitorConfig()
) -> DataFrame:
    """Return each endpoint's feature drift, data quality and prediction drift alerts, with a retraining decision."""
    keys = ["endpoint_id"]
    # All channels read these same columns, so Spark runs the scan and its shuffle once.
    features = [*(bins.feature for bins in baseline), *config.quality_features]
    predictions = deduplicate_traffic(
        traffic, *keys, "score_day", PROBABILITY, *features
    )

    def build_alerts(
        violations: DataFrame, channel: str, metric: Column, triggers_retrain: Column
    ) -> DataFrame:
        return violations.select(
            *keys,
            lit(channel).alias("channel"),
            "feature",
            metric.alias("measure"),
            triggers_retrain.alias("triggers_retrain"),
        )

    psi, shift = col("psi"), col("shift")
    psi_violations = feature_drift(predictions, baseline, keys, config).where(
        psi >= config.psi_monitor
    )
    null_rate_violations = null_rates(predictions, keys, config).where("flagged")
    shift_violations = probability_shift(predictions, config).where(
        shift > config.shift_monitor
    )
    shift_violations = shift_violations.withColumn("feature", lit(PROBABILITY))
    channel_alerts = [
        build_alerts(psi_violations, "drift", psi, psi >= config.psi_retrain),
        build_alerts(
            null_rate_violations, "data_quality", col("null_rate"), lit(False)
        ),
        build_alerts(
            shift_violations, "prediction_drift", shift, shift >= config.shift_retrain
        ),
    ]
    needs_retraining = bool_or("triggers_retrain").over(Window.partitionBy(*keys))
    decision = when(
        needs_retraining, "retrain" if config.auto_retrain else "awaiting_approval"
    )
    return reduce(DataFrame.union, channel_alerts).withColumn(
        "decision", decision.otherwise("watch")
    )


def retraining_requests(alerts: DataFrame) -> DataFrame:
    """Build one request per endpoint that needs retraining, listing the alerts that triggered it."""
    reasons = sort_array(collect_list(struct("channel", "feature", "measure")))
    return (
        alerts.where("triggers_retrain")
        .groupBy("endpoint_id", col("decision").alias("request_status"))
        .agg(reasons.alias("reasons"))
    )
