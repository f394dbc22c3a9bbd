"""Training run history, stored as Parquet with one row per run."""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskframe.runtime import create_local_dataframe

METRICS = ("auc", "f1", "precision_score", "recall_score")

RUN_SCHEMA = (
    "run_id string, experiment_id bigint, run_name string, framework string, run_status string, "
    "start_time timestamp, params array<struct<param_name: string, param_value: string>>, "
    "auc double, f1 double, precision_score double, recall_score double, model_path string"
)


@dataclass(frozen=True)
class Run:
    """Metadata, parameters and metrics of a training run."""

    run_id: str
    experiment_id: int
    run_name: str
    framework: str
    run_status: str
    start_time: datetime
    params: Mapping[str, Any]
    metrics: Mapping[str, float | None]
    model_path: str


def log_run(spark: SparkSession, history: str, run: Run) -> None:
    """Upsert a run. Each run has its own directory, so logging it again overwrites rather than duplicates it."""
    row = (
        run.run_id,
        run.experiment_id,
        run.run_name,
        run.framework,
        run.run_status,
        run.start_time,
        [(name, str(value)) for name, value in run.params.items()],
        *(run.metrics.get(name) for name in METRICS),
        run.model_path,
    )
    run_df = create_local_dataframe(spark, [row], RUN_SCHEMA)
    run_df.write.mode("overwrite").parquet(posixpath.join(history, run.run_id))


def read_runs(spark: SparkSession, history: str) -> DataFrame:
    return (
        spark.read.schema(RUN_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(history)
    )
