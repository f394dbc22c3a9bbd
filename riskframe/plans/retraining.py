"""Monthly retraining pipeline, from raw loans to a promoted or held model."""

import uuid
from collections.abc import Callable
from functools import partial
from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from riskframe.models.families import BoostedSpec, Forest
from riskframe.models.search import Search
from riskframe.operators.encoding import MAX_LEVELS
from riskframe.operators.registry import AUC_THRESHOLD, FRAMEWORKS, ranked_candidates
from riskframe.operators.validation import require_columns
from riskframe.plans import promotion
from riskframe.plans.preparation import CLEAN_TABLE, preprocess
from riskframe.plans.training import ExperimentConfig, run_training
from riskframe.runtime import run_concurrently, create_local_dataframe
from riskframe.sources.files import is_finished, mark_finished
from riskframe.sources.run_history import read_runs
from riskframe.sources.tables import write_table


def retrain(
    loans: DataFrame,
    output: str,
    serving: str | None = None,
    threshold: float = AUC_THRESHOLD,
    forest: Forest = Forest(),
    boosted: BoostedSpec = BoostedSpec(),
    search: Search = Search(),
    experiment: ExperimentConfig = ExperimentConfig(),
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Ingest and clean the loans, train three frameworks, then promote the best model or hold it and alert.

    Use a separate ``output`` for each month and the same ``serving`` path across months. Rerunning
    with the same output skips completed stages, so each run is logged once and the promotion
    decision is made once. Returns each framework's AUC and outcome.
    """
    spark = loans.sparkSession
    serving = serving or join(output, "serving")
    raw_path = join(output, "raw")
    clean_path = join(output, CLEAN_TABLE)

    def is_stage_finished(stage: str) -> bool:
        return is_finished(spark, join(output, "stages", stage))

    def run_once(stage: str, action: Callable[[], object]) -> None:
        if not is_stage_finished(stage):
            action()
            mark_finished(spark, join(output, "stages", stage))

    require_columns(loans)
    run_once("land", lambda: write_table(loans, raw_path))
    run_once(
        "clean",
        lambda: preprocess(spark.read.parquet(raw_path), output, max_levels=max_levels),
    )

    model_specs = dict(zip(FRAMEWORKS, (forest, boosted, search)))
    if untrained := [name for name in FRAMEWORKS if not is_stage_finished(name)]:
        data = experiment.split(spark.read.parquet(clean_path))
        cycle_id = uuid.uuid5(uuid.NAMESPACE_URL, output.rstrip("/")).hex
        with data.examples() as examples:

            def train(name: str) -> None:
                run_training(
                    data,
                    examples,
                    model_specs[name],
                    output,
                    experiment,
                    f"{name}-{cycle_id}",
                )

            run_concurrently(
                spark,
                [partial(run_once, name, partial(train, name)) for name in untrained],
            )

    runs = read_runs(spark, experiment.history_at(output))
    run_once(
        "evaluate", lambda: promotion.evaluate(runs, output, experiment.id, threshold)
    )
    evaluation = promotion.read_evaluation(spark, output)
    result = evaluation.first()

    version = lit(None).cast("int")
    if result.gate_passed:
        initial_endpoint = (1, "loan-default", experiment.id, 0, None)
        endpoints = create_local_dataframe(
            spark, [initial_endpoint], promotion.ENDPOINT_SCHEMA
        )
        run_once("decide", lambda: promotion.promote(spark, output, serving, endpoints))
        active_models = promotion.active_models(spark, serving).read()
        promoted_endpoints = active_models.where(
            col("model_path") == result.winner.model_path
        )
        version = promoted_endpoints.agg(F.max("model_version")).scalar()
    else:
        run_once("decide", lambda: promotion.write_hold_alerts(spark, output, output))

    is_best = col("place") == 1
    outcome = when(is_best, "promoted" if result.gate_passed else "held").otherwise(
        "not_selected"
    )
    return ranked_candidates(evaluation).select(
        "framework",
        lit(spark.read.parquet(raw_path).count()).cast("bigint").alias("n_raw"),
        lit(spark.read.parquet(clean_path).count()).cast("bigint").alias("n_clean"),
        "auc",
        outcome.alias("outcome"),
        when(is_best, version).alias("model_version"),
    )


def signal_hold(outcomes: DataFrame) -> None:
    """Fail the job to trigger a scheduler alert if ``retrain`` held its best model."""
    if held := outcomes.where(col("outcome") == "held").first():
        raise promotion.PromotionGateError(
            f"Held the best model ({held.framework}, AUC {held.auc})"
        )
