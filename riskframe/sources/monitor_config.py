"""Monitoring configuration: monitored features and alert thresholds."""

import json
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskframe.loans import MONITORED_FEATURES, QUALITY_FEATURES

FEATURE_SPEC_SCHEMA = (
    "feature string, value_type string, variable_type string, importance double, "
    "alert_priority string, monitor_threshold double, retrain_threshold double"
)


@dataclass(frozen=True)
class MonitorConfig:
    """Thresholds for the feature drift, prediction drift and data quality checks."""

    features: tuple[str, ...] = MONITORED_FEATURES
    psi_monitor: float = 0.1
    psi_retrain: float = 0.2
    shift_monitor: float = 0.05
    shift_retrain: float = 0.10
    # Each endpoint's predictions before this UTC date form its prediction drift baseline.
    current_from: date = date(2019, 1, 8)
    quality_features: tuple[str, ...] = QUALITY_FEATURES
    max_null_rate: float = 0.05
    auto_retrain: bool = False


def read_monitor_config(spark: SparkSession, location: str) -> MonitorConfig:
    """Read a ``MonitorConfig`` from a JSON object, using defaults for omitted fields."""
    settings = json.loads(spark.read.text(location, wholetext=True).first().value)
    converters = {
        "features": tuple,
        "quality_features": tuple,
        "current_from": date.fromisoformat,
    }
    for name in converters.keys() & settings.keys():
        settings[name] = converters[name](settings[name])
    return MonitorConfig(**settings)


def read_feature_spec(spark: SparkSession, location: str) -> DataFrame:
    """Read each feature's type, alert priority, importance and thresholds from a JSON array or Parquet."""
    reader = spark.read.schema(FEATURE_SPEC_SCHEMA)
    if location.endswith(".json"):
        return reader.options(multiLine=True, mode="FAILFAST").json(location)
    return reader.parquet(location)
