"""Jobs that score requests with each endpoint's active (most recently promoted) model."""

from datetime import date
from functools import reduce
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from riskframe.functions.decisions import decision_columns, reported_decision_columns
from riskframe.loans import AS_OF
from riskframe.models.risk_model import RiskModel
from riskframe.models.search import Search
from riskframe.models.stacking import STACKED
from riskframe.operators.applications import build_application_features
from riskframe.operators.registry import AUC_THRESHOLD
from riskframe.operators.serving import (
    NO_MODEL,
    ROUTE_COLUMNS,
    UNKNOWN_ENDPOINT,
    is_served,
    route_requests,
    score_routed,
    get_unscored_requests,
    with_model_family,
)
from riskframe.plans import promotion
from riskframe.plans.preparation import preprocess
from riskframe.plans.training import ExperimentConfig, train_search
from riskframe.runtime import collect_at_most, materialize, create_local_dataframe
from riskframe.sources.run_history import read_runs
from riskframe.sources.saved_models import load_model_components
from riskframe.sources.tables import write_table

# Limit the number of distinct active models because MLlib holds all loaded models in one process.
MAX_TRAINED_MODELS = 200


def _deduplicate_and_route(
    requests: DataFrame, endpoints: DataFrame, output: str
) -> DataFrame:
    """Route requests and deduplicate by ``request_id``. Write those that cannot be scored to ``quarantine``."""
    routed = materialize(
        route_requests(requests, endpoints).dropDuplicates(["request_id"]), "routed"
    )
    write_table(get_unscored_requests(routed), join(output, "quarantine"))
    return routed


def promote_and_score(
    requests: DataFrame,
    runs: DataFrame,
    initial_endpoints: DataFrame,
    run_models: DataFrame,
    endpoint_models: DataFrame,
    output: str,
    serving: str | None = None,
    threshold: float = AUC_THRESHOLD,
    as_of: date = AS_OF,
) -> DataFrame:
    """Promote the best runs, then score requests with each endpoint's active model, stored as table rows.

    Models are looked up in ``run_models`` and then ``endpoint_models``, with no fallback to a different model.
    Overwrites ``scores``, which includes the model version, and ``quarantine``. Promotion is idempotent.
    """
    spark = requests.sparkSession
    serving = serving or join(output, "serving")
    promotion.evaluate(runs, output, threshold=threshold)
    promotion.promote(spark, output, serving, initial_endpoints)
    active_models = promotion.active_models(spark, serving).read()
    components = load_model_components(active_models, [run_models, endpoint_models])
    scored = score_routed(
        _deduplicate_and_route(
            requests, with_model_family(active_models, components), output
        ),
        components,
        as_of=as_of,
    )
    decisions = scored.withColumns(reported_decision_columns(col("probability"))).drop(
        "probability", "main_factors"
    )
    return write_table(decisions, join(output, "scores"))


def _load_model_if_exists(spark: SparkSession, path: str) -> RiskModel | None:
    try:
        return RiskModel.load(spark, path)
    except FileNotFoundError:
        return None


def score_with_active(
    requests: DataFrame, serving: str, output: str, as_of: date = AS_OF
) -> DataFrame:
    """Score requests with each endpoint's most recently promoted trained model, of any family.

    Overwrites ``scores`` and ``quarantine``. Requests whose endpoint has no model are retained with a reason.
    """
    spark = requests.sparkSession
    active_models = promotion.active_models(spark, serving).read()
    paths = collect_at_most(
        active_models.select("model_path").dropna().distinct(),
        MAX_TRAINED_MODELS,
        "active models",
    )
    models = {
        path: model
        for (path,) in paths
        if (model := _load_model_if_exists(spark, path))
    }
    family_rows = [(path, model.family) for path, model in models.items()]
    families = create_local_dataframe(
        spark, family_rows, "model_path string, family string"
    )
    routed = _deduplicate_and_route(
        requests, active_models.join(families, "model_path", "left"), output
    )

    features = build_application_features(routed.where(is_served()), as_of)
    result_dfs = [
        routed.where(~is_served()).withColumn("probability", lit(None).cast("double"))
    ]
    result_dfs += [
        model.score(features.where(col("model_path") == path))
        for path, model in models.items()
    ]
    scored = reduce(
        DataFrame.union, (df.select(*ROUTE_COLUMNS, "probability") for df in result_dfs)
    )
    return write_table(
        scored.withColumns(decision_columns(col("probability"))), join(output, "scores")
    )


def search_and_serve(
    loans: DataFrame,
    endpoints: DataFrame,
    requests: DataFrame,
    output: str,
    threshold: float = AUC_THRESHOLD,
    search: Search = Search(),
    experiment: ExperimentConfig = ExperimentConfig(),
) -> DataFrame:
    """Preprocess raw loans, run a model search, promote the best model and score requests with it.

    Endpoints start without a model, and those linked to any experiment are reassigned to this one. If the
    best model fails the AUC gate, ``hold_alerts`` is written and no request is scored. Returns each request's
    score with the best model's metrics.
    """
    spark = loans.sparkSession
    serving = join(output, "serving")
    training_result = train_search(
        preprocess(loans, output).table, output, search, experiment
    )
    promotion.evaluate(
        read_runs(spark, experiment.history_at(output)),
        output,
        experiment.id,
        threshold,
    )
    endpoint_overrides = {
        "experiment_id": when(
            col("experiment_id").isNotNull(), lit(experiment.id).cast("bigint")
        ),
        "model_version": lit(0),
        "model_path": lit(None).cast("string"),
    }
    promotion.promote(spark, output, serving, endpoints.withColumns(endpoint_overrides))
    promotion.write_hold_alerts(spark, output, output)

    leaderboard = training_result.leaderboard.orderBy("place").collect()
    aucs = {
        "ranking_auc": leaderboard[0].ranking_auc,
        "test_auc": leaderboard[0].test_auc,
        "stacked_auc": next(
            (row.ranking_auc for row in leaderboard if row.family == STACKED), None
        ),
    }
    scores = score_with_active(requests, serving, output).replace(
        UNKNOWN_ENDPOINT, NO_MODEL, ["score_status"]
    )
    return scores.select(
        "request_id",
        "endpoint_id",
        lit(leaderboard[0].family).alias("family"),
        *(lit(auc).cast("double").alias(name) for name, auc in aucs.items()),
        "score_status",
        "probability",
        "risk_tier",
    )
