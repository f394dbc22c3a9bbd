"""Jobs that train, evaluate, save and log models."""

import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from functools import partial
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.loans import LABEL, SPLIT, TEST
from riskframe.models.families import BoostedSpec, Forest
from riskframe.models.fitting import Examples, TrainingSet
from riskframe.models.risk_model import RiskModel
from riskframe.models.search import Search, search_models
from riskframe.operators.encoding import MAX_LEVELS
from riskframe.operators.metrics import class_report, confusion_cells, model_quality
from riskframe.operators.profiling import default_rates
from riskframe.operators.registry import FRAMEWORKS
from riskframe.operators.sampling import DEFAULT_SEED
from riskframe.plans.preparation import CLEAN_TABLE, preprocess
from riskframe.runtime import run_concurrently, create_local_dataframe
from riskframe.sources.files import is_write_complete
from riskframe.sources.run_history import METRICS, Run, log_run
from riskframe.sources.tables import write_report, write_table

TrainingSettings = Forest | BoostedSpec | Search

# Number of features listed in each framework's feature importance report.
_TOP_FEATURE_COUNTS = {"forest": 20, "boosted": 20, "automl": 15}


@dataclass(frozen=True)
class ExperimentConfig:
    """Train/test split settings and the run history path, which defaults to ``<output>/runs``."""

    id: int = 1
    history: str | None = None
    test_fraction: float = 0.2
    seed: int = DEFAULT_SEED

    def split(self, clean: DataFrame) -> TrainingSet:
        return TrainingSet.split(clean, self.test_fraction, self.seed)

    def history_at(self, output: str) -> str:
        return self.history or join(output, "runs")


@dataclass(frozen=True)
class TrainingResult:
    """A logged run with its model, per-row predicted probabilities and, for a search, the leaderboard."""

    run: Run
    model: RiskModel
    scored: DataFrame
    leaderboard: DataFrame | None

    def __str__(self) -> str:
        formatted_metrics = (
            f"{name} {value:.4f}"
            for name, value in self.run.metrics.items()
            if value is not None
        )
        return f"Saved {self.run.model_path}: {', '.join(formatted_metrics)}"


def run_training(
    data: TrainingSet,
    examples: Examples,
    settings: TrainingSettings,
    output: str,
    experiment: ExperimentConfig,
    run_id: str | None = None,
) -> TrainingResult:
    """Train with one framework, write ``models/<run_id>`` and ``reports/<run_id>``, and log the run.

    The run is logged as finished only after its model is saved, and as failed if an exception is raised.
    """
    spark = data.rows.sparkSession
    framework = "automl" if isinstance(settings, Search) else settings.family
    run_id = run_id or f"{framework}-{uuid.uuid4().hex}"
    run = Run(
        run_id=run_id,
        experiment_id=experiment.id,
        run_name=framework,
        framework=framework,
        run_status="FAILED",
        start_time=datetime.now(UTC),
        params={
            **asdict(settings),
            "test_fraction": data.test_fraction,
            "seed": data.seed,
        },
        metrics={},
        model_path=join(output, "models", run_id),
    )
    reports_dir = join(output, "reports", run_id)
    try:
        if isinstance(settings, Search):
            search_result = search_models(data, examples, settings)
            model, leaderboard = search_result.leader, search_result.leaderboard
            write_report(leaderboard, join(reports_dir, "leaderboard"))
            write_report(search_result.rounds, join(reports_dir, "boosting_rounds"))
        else:
            model, leaderboard = examples.fit(settings), None
        importances = model.importances(spark, _TOP_FEATURE_COUNTS[framework])
        (scored, metrics), _, _ = run_concurrently(
            spark,
            [
                lambda: evaluate_model(model, data, reports_dir),
                lambda: model.save(spark, run.model_path),
                lambda: write_report(importances, join(reports_dir, "importances")),
            ],
        )
        run = replace(run, run_status="FINISHED", metrics=metrics)
    finally:
        log_run(spark, experiment.history_at(output), run)
    return TrainingResult(run, model, scored, leaderboard)


def evaluate_model(
    model: RiskModel, data: TrainingSet, reports_dir: str
) -> tuple[DataFrame, Mapping[str, float | None]]:
    """Write predictions for all rows and the test set reports; return the predictions and test metrics."""
    scored = model.score(data.rows)
    prediction_columns = [
        name for name in scored.columns if name not in data.rows.columns
    ]
    predictions = write_table(
        scored.select("id", LABEL, SPLIT, *prediction_columns),
        join(reports_dir, "probabilities"),
    )
    test_predictions = predictions.where(col(SPLIT) == TEST)
    test_metrics, *_ = run_concurrently(
        predictions.sparkSession,
        [
            model_quality(test_predictions).first,
            lambda: write_report(
                confusion_cells(test_predictions), join(reports_dir, "confusion_matrix")
            ),
            lambda: write_report(
                class_report(test_predictions), join(reports_dir, "class_report")
            ),
            lambda: write_report(
                default_rates(predictions, SPLIT), join(reports_dir, "splits")
            ),
        ],
    )
    return predictions, {name: test_metrics[name] for name in METRICS}


def _train_single_model(
    clean: DataFrame,
    output: str,
    settings: TrainingSettings,
    experiment: ExperimentConfig,
) -> TrainingResult:
    data = experiment.split(clean)
    with data.examples() as examples:
        return run_training(data, examples, settings, output, experiment)


def train_forest(
    clean: DataFrame,
    output: str,
    forest: Forest = Forest(),
    experiment: ExperimentConfig = ExperimentConfig(),
) -> TrainingResult:
    """Train, evaluate, save and log the class-balanced random forest."""
    return _train_single_model(clean, output, forest, experiment)


def train_boosted(
    clean: DataFrame,
    output: str,
    boosted: BoostedSpec = BoostedSpec(),
    experiment: ExperimentConfig = ExperimentConfig(),
) -> TrainingResult:
    """Train, evaluate, save and log the gradient-boosted trees."""
    return _train_single_model(clean, output, boosted, experiment)


def train_search(
    clean: DataFrame,
    output: str,
    search: Search = Search(),
    experiment: ExperimentConfig = ExperimentConfig(),
) -> TrainingResult:
    """Search the model families within a budget, then evaluate, save and log the best model."""
    return _train_single_model(clean, output, search, experiment)


def train_and_compare(
    spark: SparkSession,
    output: str,
    loans: DataFrame | None = None,
    skip: tuple[str, ...] = (),
    forest: Forest = Forest(),
    boosted: BoostedSpec = BoostedSpec(),
    search: Search = Search(),
    experiment: ExperimentConfig = ExperimentConfig(),
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Train the frameworks concurrently on the same split and write ``comparison``, sorted by descending AUC.

    ``loans`` are cleaned only if ``output`` has no clean table yet. ``skip`` accepts cleaning,
    forest, boosted and automl.
    """
    if unknown_steps := set(skip) - {"cleaning", *FRAMEWORKS}:
        raise ValueError(f"Cannot skip {', '.join(sorted(unknown_steps))}")
    clean_path = join(output, CLEAN_TABLE)
    if not is_write_complete(spark, clean_path):
        if loans is None or "cleaning" in skip:
            raise FileNotFoundError(f"No clean table at {clean_path}")
        preprocess(loans, output, max_levels=max_levels)

    data = experiment.split(spark.read.parquet(clean_path))
    enabled_settings = [
        settings
        for name, settings in zip(FRAMEWORKS, (forest, boosted, search))
        if name not in skip
    ]
    with data.examples() as examples:
        tasks = [
            partial(run_training, data, examples, settings, output, experiment)
            for settings in enabled_settings
        ]
        runs = [result.run for result in run_concurrently(spark, tasks)]

    # The sort is stable, so ties are broken by framework order.
    runs.sort(key=lambda run: -(run.metrics["auc"] or 0.0))
    row_counts = (data.n_train + data.n_test, data.n_test)
    comparison = create_local_dataframe(
        spark,
        [
            (run.framework, *row_counts, *run.metrics.values(), run is runs[0])
            for run in runs
        ],
        "framework string, n_clean bigint, n_test bigint, auc double, f1 double, "
        "precision_score double, recall_score double, is_best boolean",
    )
    write_report(comparison, join(output, "comparison"))
    return comparison
