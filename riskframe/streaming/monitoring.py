"""Streaming daily monitoring reports over the prediction log, and a model quality gate over the run history.

Predictions are aggregated by scoring date, however late they arrive, so daily results are never finalized.
The state per day is a few counters, and each micro-batch atomically replaces the stored report.
"""

from collections.abc import Callable, Sequence
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import monitoring, registry
from riskframe.operators.drift import feature_drift
from riskframe.operators.predictions import PROBABILITY, prepare_prediction_log
from riskframe.plans.monitoring import read_baseline_bins
from riskframe.sources.monitor_config import MonitorConfig
from riskframe.sources.run_history import RUN_SCHEMA
from riskframe.sources.traffic import PREDICTION_SCHEMA, stream_table
from riskframe.sources.versioned import VersionedTable
from riskframe.streaming.deliveries import deduplicate_stream
from riskframe.streaming.sinks import StreamConfig, run_stream


def _read_traffic_stream(
    spark: SparkSession, source: str, columns: Sequence[str], pace: StreamConfig
) -> DataFrame:
    predictions = prepare_prediction_log(
        stream_table(spark, source, PREDICTION_SCHEMA, pace.files_per_batch)
    )
    available_columns = [name for name in columns if name in predictions.columns]
    projected = predictions.select("prediction_id", "score_day", *available_columns)
    return deduplicate_stream(projected, "prediction_id")


def _maintain_report(
    aggregates: DataFrame,
    output: str,
    pace: StreamConfig,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    table = VersionedTable(aggregates.sparkSession, join(output, "report"))
    run_stream(
        aggregates,
        "complete",
        lambda batch, _: table.replace(transform(batch)),
        output,
        pace,
    )
    return table.read()


def watch_feature_drift(
    spark: SparkSession,
    source: str,
    frozen: str,
    output: str,
    config: MonitorConfig = MonitorConfig(),
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Maintain a ``report`` of daily PSI per feature against the baseline bins saved in ``frozen``."""
    baseline = read_baseline_bins(spark, frozen)
    predictions = _read_traffic_stream(
        spark, source, [bins.feature for bins in baseline], pace
    )
    daily_drift = feature_drift(predictions, baseline, ["score_day"], config)
    return _maintain_report(
        daily_drift.select("score_day", "feature", "n_current", "psi", "status"),
        output,
        pace,
    )


def watch_prediction_drift(
    spark: SparkSession,
    source: str,
    output: str,
    config: MonitorConfig = MonitorConfig(),
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Maintain a ``report`` comparing each endpoint's daily mean probability with its baseline period.

    A late prediction for a baseline day updates the results for all of the endpoint's later days.
    """
    predictions = _read_traffic_stream(
        spark, source, ["endpoint_id", PROBABILITY], pace
    )
    totals = monitoring.daily_probability_totals(predictions)
    return _maintain_report(
        totals, output, pace, lambda df: monitoring.daily_probability_shift(df, config)
    )


def watch_null_rates(
    spark: SparkSession,
    source: str,
    output: str,
    config: MonitorConfig = MonitorConfig(),
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Maintain a ``report`` of the daily null rate of each monitored feature."""
    predictions = _read_traffic_stream(spark, source, config.quality_features, pace)
    return _maintain_report(
        monitoring.null_rates(predictions, ["score_day"], config), output, pace
    )


def watch_model_gate(
    spark: SparkSession,
    source: str,
    output: str,
    threshold: float = registry.AUC_THRESHOLD,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Upsert each experiment's best model and quality gate result into ``gate`` as runs are logged."""
    runs = stream_table(spark, source, RUN_SCHEMA, pace.files_per_batch)
    table = VersionedTable(spark, join(output, "gate"))

    def upsert_batch(updates: DataFrame, _: int) -> None:
        table.upsert(updates, "experiment_id")

    run_stream(
        registry.flatten_winners(registry.evaluate_runs(runs, threshold)),
        "update",
        upsert_batch,
        output,
        pace,
    )
    return table.read()
