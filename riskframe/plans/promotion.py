"""Jobs that select the best models and then promote or hold them."""

import uuid
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from riskframe.operators import registry
from riskframe.sources.tables import (
    publish_report,
    read_append_only_table,
    read_report,
    write_report,
    write_table,
)
from riskframe.sources.versioned import VersionedTable

ENDPOINT_SCHEMA = "endpoint_id bigint, endpoint_name string, experiment_id bigint, model_version int, model_path string"
_LOG_SCHEMA = (
    "endpoint_id bigint, status string, run_id string, model_path string, model_version int, auc double, "
    "logged_at timestamp"
)


class PromotionGateError(RuntimeError):
    """Raised when the best model of at least one experiment fails the promotion gate."""


def evaluate(
    runs: DataFrame,
    output: str,
    experiment_id: int | None = None,
    threshold: float = registry.AUC_THRESHOLD,
    rank_by: str = "auc",
) -> DataFrame:
    """Write each experiment's ``evaluation``: best run, threshold, gate result and candidates, best first.

    Experiments with no eligible run are also listed in ``without_candidate``.
    """
    if experiment_id is not None:
        runs = runs.where(col("experiment_id") == experiment_id)
        if runs.isEmpty():
            raise ValueError(f"The history has no run of experiment {experiment_id}")
    results = registry.evaluate_runs(runs, threshold, rank_by)
    evaluation = publish_report(results, join(output, "evaluation"))
    without_candidate = evaluation.where(col("winner").isNull()).select("experiment_id")
    write_report(without_candidate, join(output, "without_candidate"))
    return evaluation


def read_evaluation(spark: SparkSession, output: str) -> DataFrame:
    """Read the report that ``evaluate`` wrote to ``output``. Raises an error if it does not exist."""
    return read_report(spark, join(output, "evaluation"), registry.EVALUATION_SCHEMA)


def active_models(spark: SparkSession, serving: str) -> VersionedTable:
    """Return the versioned table that maps each endpoint to its active model."""
    return VersionedTable(spark, join(serving, "active_models"))


def read_promotion_log(spark: SparkSession, serving: str) -> DataFrame:
    return read_append_only_table(spark, join(serving, "promotion_log"), _LOG_SCHEMA)


def promote(
    spark: SparkSession,
    evaluated: str,
    serving: str,
    initial_endpoints: DataFrame | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Promote each experiment's best model to its endpoints as a new version, if it passed the gate.

    ``evaluated`` is the output path of ``evaluate``. ``initial_endpoints`` seeds the active models table
    if ``serving`` has none yet. A dry run logs without promoting. Returns the outcome for every endpoint.

    Log entries are written before the table update and named after the target table version. A retry after
    a failure therefore either overwrites the same entries or finds the endpoints already promoted.
    """
    evaluation = read_evaluation(spark, evaluated)
    table = active_models(spark, serving)
    endpoints = table.read_or_create(initial_endpoints)
    decisions = registry.decide_promotions(endpoints, evaluation)
    promoted = decisions.where(col("outcome") == "promoted")
    if promoted.isEmpty():
        return decisions

    log_entries = promoted.select(
        "endpoint_id",
        lit("dry_run" if dry_run else "promoted").alias("status"),
        "run_id",
        "model_path",
        "model_version",
        "auc",
        current_timestamp().alias("logged_at"),
    )
    batch_name = (
        f"dry-run-{uuid.uuid4().hex}" if dry_run else f"version-{table.version() + 1}"
    )
    write_table(log_entries, join(serving, "promotion_log", batch_name))
    if not dry_run:
        table.replace(decisions.select(*endpoints.columns))
    return decisions


def write_hold_alerts(
    spark: SparkSession, evaluated: str, output: str, reason: str = registry.HOLD_REASON
) -> DataFrame:
    """Write ``hold_alerts`` for experiments whose best model failed the gate. Active models are unchanged."""
    alerts = registry.build_hold_alerts(read_evaluation(spark, evaluated), reason)
    return publish_report(alerts, join(output, "hold_alerts"))


def hold(
    spark: SparkSession, evaluated: str, output: str, reason: str = registry.HOLD_REASON
) -> None:
    """Write the hold alerts and, if there are any, fail the job to trigger a scheduler alert."""
    if n_held := write_hold_alerts(spark, evaluated, output, reason).count():
        raise PromotionGateError(
            f"Held the best model of {n_held} experiment(s): {reason}"
        )
