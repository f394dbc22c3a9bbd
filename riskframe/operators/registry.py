"""Evaluate the run history and decide on model promotion for each experiment and endpoint."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    desc,
    desc_nulls_last,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
)

from riskframe.functions.columns import nan_to_null, nans_to_null
from riskframe.operators.ranking import with_row_number
from riskframe.sources.run_history import METRICS

# Candidate frameworks in tie-break order, highest priority first.
FRAMEWORKS = ("forest", "boosted", "automl")

AUC_THRESHOLD = 0.80
METRIC_DECIMALS = 4

HOLD_REASON = "AUC below promotion threshold"
HOLD_ADVICE = (
    "Compare the held runs with the last promoted one in the run history",
    "Read the cleaning report for columns or rows that were newly dropped",
    "Look up the latest drift report for features that have moved",
    "Retrain on more recent loans or with other hyperparameters",
    "Ask the model's owner for a decision if the next run is held as well",
)

_CANDIDATE_TYPE = (
    "struct<framework: string, run_id: string, run_name: string, model_path: string, "
    "auc: double, f1: double, precision_score: double, recall_score: double>"
)
EVALUATION_SCHEMA = (
    f"experiment_id bigint, winner {_CANDIDATE_TYPE}, auc_threshold double, "
    f"gate_passed boolean, candidates array<{_CANDIDATE_TYPE}>"
)


def passes_gate(auc: Column, threshold: float = AUC_THRESHOLD) -> Column:
    """Check whether the AUC, rounded to its reported precision, meets the threshold. A null AUC fails."""
    return coalesce(F.round(auc, METRIC_DECIMALS) >= threshold, lit(False))


def rank_runs(runs_df: DataFrame) -> DataFrame:
    """Rank all runs by AUC within each experiment, breaking ties by latest start time."""
    report_df = nans_to_null(runs_df).drop("params", "model_path")
    order = [desc_nulls_last("auc"), desc("start_time"), "run_id"]
    ranked_df = with_row_number(report_df, order, keys=["experiment_id"])
    return ranked_df.withColumn("is_best", (col("place") == 1) & col("auc").isNotNull())


def evaluate_runs(
    runs_df: DataFrame, threshold: float = AUC_THRESHOLD, rank_by: str = "auc"
) -> DataFrame:
    """Return one row per experiment with its candidates (best first), the winner and the promotion gate result.

    A framework's candidate is its latest finished run, with no fallback to an older run if its AUC is missing.
    Uses a single aggregation with three runs of state per experiment, so ``runs_df`` may be a streaming DataFrame.
    """
    run = struct(
        (-unix_micros("start_time")).alias("age"),
        "run_id",
        "run_name",
        "model_path",
        *METRICS,
    )
    is_finished = col("run_status") == "FINISHED"
    latest_runs_df = runs_df.groupBy("experiment_id").agg(
        *(
            F.min(when(is_finished & (col("framework") == name), run)).alias(name)
            for name in FRAMEWORKS
        )
    )

    entries = []
    for priority, name in enumerate(FRAMEWORKS):
        candidate = _candidate(name)
        entries.append(
            struct(
                coalesce(-candidate[rank_by], lit(float("inf"))).alias("weakness"),
                lit(priority).alias("preference"),
                candidate.alias("candidate"),
            )
        )
    valid_entries = F.filter(
        array(*entries), lambda entry: entry.candidate.auc.isNotNull()
    )
    winner = get("candidates", 0)
    return latest_runs_df.withColumn(
        "candidates", sort_array(valid_entries)["candidate"]
    ).select(
        "experiment_id",
        winner.alias("winner"),
        lit(float(threshold)).alias("auc_threshold"),
        passes_gate(winner.auc, threshold).alias("gate_passed"),
        "candidates",
    )


def _candidate(framework: str) -> Column:
    run = col(framework)
    return struct(
        lit(framework).alias("framework"),
        run.run_id.alias("run_id"),
        coalesce(run.run_name, lit(framework)).alias("run_name"),
        run.model_path.alias("model_path"),
        *(
            F.round(nan_to_null(run[metric]), METRIC_DECIMALS).alias(metric)
            for metric in METRICS
        ),
    )


def flatten_winners(evaluation_df: DataFrame) -> DataFrame:
    """Flatten the winner struct into columns, which are null for experiments with no candidate."""
    return evaluation_df.select(
        "experiment_id",
        size("candidates").alias("n_candidates"),
        "winner.*",
        "gate_passed",
    ).drop("run_name")


def ranked_candidates(evaluation_df: DataFrame) -> DataFrame:
    """Return one row per candidate, with its rank within the experiment."""
    exploded_df = evaluation_df.select(
        "experiment_id", posexplode("candidates").alias("position", "run")
    )
    return exploded_df.select(
        "experiment_id", "run.*", (col("position") + 1).alias("place")
    )


def decide_promotions(endpoints_df: DataFrame, evaluation_df: DataFrame) -> DataFrame:
    """Return the state of each endpoint after promotion, with ``outcome`` and the winning run.

    Promotion is idempotent: an endpoint that already serves the winning model is left unchanged.
    """
    winner = col("winner")
    outcome = (
        when(winner.isNull(), "no_candidate")
        .when(~col("gate_passed"), "held")
        .when(col("model_path") == winner.model_path, "unchanged")
        .otherwise("promoted")
    )
    is_promoted = outcome == "promoted"
    gate_results_df = evaluation_df.select("experiment_id", "winner", "gate_passed")
    return (
        endpoints_df.join(gate_results_df, "experiment_id", "left")
        .withColumns(
            {
                "outcome": outcome,
                "model_version": col("model_version") + is_promoted.cast("int"),
                "model_path": when(is_promoted, winner.model_path).otherwise(
                    col("model_path")
                ),
                "run_id": winner.run_id,
                "auc": winner.auc,
            }
        )
        .drop("winner", "gate_passed")
    )


def build_hold_alerts(evaluation_df: DataFrame, reason: str = HOLD_REASON) -> DataFrame:
    """Build an alert for each experiment whose winner failed the promotion gate."""
    return evaluation_df.where(col("winner").isNotNull() & ~col("gate_passed")).select(
        "experiment_id",
        current_timestamp().alias("alert_time"),
        lit("held").alias("status"),
        lit(reason).alias("reason"),
        "auc_threshold",
        "winner",
        "candidates",
        lit(list(HOLD_ADVICE)).alias("recommended_actions"),
    )
