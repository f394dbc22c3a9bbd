"""Jobs that monitor scored traffic for drift and stress-test the loan book."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, desc

from riskframe.operators import drift, monitoring, stress
from riskframe.operators.encoding import feature_name, unpivot_features
from riskframe.operators.predictions import prepare_prediction_log
from riskframe.operators.sampling import DEFAULT_SEED
from riskframe.runtime import run_concurrently
from riskframe.sources.monitor_config import MonitorConfig
from riskframe.sources.tables import (
    publish_report,
    read_report,
    write_report,
    write_table,
)

_BASELINE_DECIMALS = 4


def profile_baseline(
    clean: DataFrame, output: str, config: MonitorConfig = MonitorConfig()
) -> DataFrame:
    """Overwrite the ``baseline`` statistics of the monitored features, and return them unrounded."""
    profile = drift.baseline_profile(clean, config.features)
    double_columns = [name for name, dtype in profile.dtypes if dtype == "double"]
    rounded = profile.withColumns(
        {name: F.round(name, _BASELINE_DECIMALS) for name in double_columns}
    )
    write_report(rounded, join(output, "baseline"))
    return profile


def freeze_bins(
    clean: DataFrame,
    output: str,
    config: MonitorConfig = MonitorConfig(),
    rank_error: float = 0.0,
) -> DataFrame:
    """Save the baseline's decile ``bins``, the only baseline data that later drift checks need."""
    baseline = drift.fit_baseline(clean, config.features, rank_error)
    return publish_report(
        drift.baseline_to_table(clean.sparkSession, baseline), join(output, "bins")
    )


def read_baseline_bins(spark: SparkSession, frozen: str) -> drift.Baseline:
    """Read the baseline that ``freeze_bins`` wrote under the ``frozen`` path."""
    return drift.baseline_from_table(
        read_report(spark, join(frozen, "bins"), drift.BASELINE_SCHEMA)
    )


def report_drift(
    clean: DataFrame,
    current: DataFrame,
    output: str,
    config: MonitorConfig = MonitorConfig(),
) -> DataFrame:
    """Measure drift in logged predictions, or any feature table, against the training table.

    Writes ``drift``, sorted by descending PSI, and an ``overview`` with the features in each drift zone
    and those missing from either table.
    """
    if "prediction_id" in current.columns:
        current = monitoring.deduplicate_traffic(
            prepare_prediction_log(current), *config.features
        )
    drift_metrics = drift.feature_drift(
        current, drift.fit_baseline(clean, config.features), config=config
    )
    sorted_by_psi = drift_metrics.coalesce(1).sortWithinPartitions(
        desc("psi"), "feature"
    )
    report = publish_report(sorted_by_psi, join(output, "drift"))
    write_report(drift.drift_overview(report), join(output, "overview"))
    return report


def alert_on_drift(
    clean: DataFrame,
    predictions: DataFrame,
    feature_spec: DataFrame,
    output: str,
    config: MonitorConfig = MonitorConfig(),
) -> DataFrame:
    """Measure drift for every configured feature and return the drifted ones in priority order.

    Writes all metrics to ``features`` and the names of features missing from the data to ``not_measured``.
    """
    drift_metrics = monitoring.configured_drift(
        clean, prepare_prediction_log(predictions), feature_spec, config
    )
    saved_metrics = write_table(drift_metrics, join(output, "features"))
    write_report(
        saved_metrics.where(col("psi").isNull()).select("feature"),
        join(output, "not_measured"),
    )
    return monitoring.prioritized_alerts(saved_metrics)


def monitor(
    predictions: DataFrame,
    frozen: str,
    output: str,
    config: MonitorConfig = MonitorConfig(),
) -> DataFrame:
    """Run all three monitoring channels for every endpoint against the baseline bins saved in ``frozen``.

    Overwrites ``alerts`` and ``retraining_requests``, so scheduled reruns create no duplicates. Requests
    require approval unless the configuration sets ``auto_retrain``.
    """
    baseline = read_baseline_bins(predictions.sparkSession, frozen)
    alerts = monitoring.endpoint_alerts(
        prepare_prediction_log(predictions), baseline, config
    )
    saved_alerts = write_table(alerts, join(output, "alerts"))
    write_table(
        monitoring.retraining_requests(saved_alerts),
        join(output, "retraining_requests"),
    )
    return saved_alerts


def stress_book(
    clean: DataFrame,
    output: str,
    scenario: str | stress.Scenario = "medium",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Apply a stress scenario (low, medium, high or a custom mapping) to the clean table.

    Writes the ``stressed`` table with all its columns, and a ``stress_report`` with each shocked
    feature's PSI and its mean before and after. Returns every changed value alongside its original.
    """
    shocks = stress.SCENARIOS[scenario] if isinstance(scenario, str) else scenario
    with_stressed = stress.with_stressed_features(clean, shocks, seed)
    features = stress.stressed_features(with_stressed)
    stressed, baseline = run_concurrently(
        clean.sparkSession,
        [
            lambda: write_table(
                stress.replace_with_stressed_values(with_stressed),
                join(output, "stressed"),
            ),
            lambda: drift.fit_baseline(with_stressed, features),
        ],
    )
    report = drift.feature_drift(stressed, baseline).select("feature", "psi", "status")
    for mean_column, df in (("mean_before", with_stressed), ("mean_after", stressed)):
        means = (
            unpivot_features(df, features)
            .groupBy("series")
            .agg(avg("value").alias(mean_column))
        )
        feature_means = means.select(feature_name(features, col("series")), mean_column)
        report = report.join(broadcast(feature_means), "feature", "left")
    write_report(report, join(output, "stress_report"))
    return stress.stress_changes(with_stressed, "id", list(shocks))
