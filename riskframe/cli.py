"""Command-line interface: ``python -m riskframe JOB --option value``.

Each job is a plain function whose parameters become CLI options. Tables are passed by location, and a
config dataclass such as ``forest`` expands to prefixed options such as ``--forest-n-trees``.
"""

import argparse
import dataclasses
import inspect
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import UnionType

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.validation import MissingColumnsError
from riskframe.plans import (
    exploration,
    ingestion,
    model_studies,
    monitoring,
    preparation,
    promotion,
    retraining,
    scoring,
    serving,
    training,
)
from riskframe.runtime import temporary_tables
from riskframe.session import build_session
from riskframe.sources.export_files import read_export_files
from riskframe.sources.monitor_config import read_feature_spec, read_monitor_config
from riskframe.sources.policy_files import read_policies
from riskframe.sources.run_history import read_runs
from riskframe.sources.tables import read_table
from riskframe.sources.traffic import read_requests
from riskframe.streaming import ingestion as streaming_ingestion
from riskframe.streaming import monitoring as streaming_monitoring
from riskframe.streaming import scoring as streaming_scoring

JOBS: dict[str, Callable] = {
    "ingest-exports": ingestion.ingest_exports,
    "ingest-csv": ingestion.ingest_csv,
    "extract-sample": ingestion.extract_training_sample,
    "land-and-validate": ingestion.land_and_validate,
    "validate": ingestion.validate,
    "refresh-book": ingestion.refresh_loan_book,
    "preprocess": preparation.preprocess,
    "vocabulary": preparation.save_vocabulary,
    "split": preparation.split_loans,
    "explore": exploration.explore,
    "train-forest": training.train_forest,
    "train-boosted": training.train_boosted,
    "train-search": training.train_search,
    "train-all": training.train_and_compare,
    "train-stack": model_studies.train_stack,
    "linear-benchmark": model_studies.linear_benchmark,
    "boosting-curve": model_studies.boosting_curve,
    "importances": model_studies.compare_importances,
    "tune-forest": model_studies.tune_forest,
    "tune-cutoffs": model_studies.tune_cutoffs,
    "explain-forest": model_studies.train_and_explain,
    "publish-trees": model_studies.publish_trees,
    "evaluate": promotion.evaluate,
    "promote": promotion.promote,
    "hold": promotion.hold,
    "retrain": retraining.retrain,
    "request-features": scoring.build_request_features,
    "score": scoring.score_requests,
    "score-trained": scoring.score_with_trained,
    "answer": scoring.answer_requests,
    "score-active": serving.score_with_active,
    "promote-and-score": serving.promote_and_score,
    "search-and-serve": serving.search_and_serve,
    "score-forms": scoring.score_forms,
    "responses": scoring.render_responses,
    "explain": scoring.explain,
    "prompts": scoring.write_prompts,
    "narrate": scoring.write_narratives,
    "baseline": monitoring.profile_baseline,
    "freeze-bins": monitoring.freeze_bins,
    "drift": monitoring.report_drift,
    "drift-alerts": monitoring.alert_on_drift,
    "monitor": monitoring.monitor,
    "stress": monitoring.stress_book,
    "stream-exports": streaming_ingestion.land_export_stream,
    "stream-scores": streaming_scoring.score_stream,
    "stream-answers": streaming_scoring.answer_stream,
    "stream-serve": streaming_scoring.serve_stream,
    "stream-feature-drift": streaming_monitoring.watch_feature_drift,
    "stream-prediction-drift": streaming_monitoring.watch_prediction_drift,
    "stream-null-rates": streaming_monitoring.watch_null_rates,
    "stream-gate": streaming_monitoring.watch_model_gate,
}

# Hooks that check a completed job's result and can trigger a non-zero exit code.
_POST_JOB_HOOKS: dict[str, Callable[[DataFrame], None]] = {
    "retrain": retraining.signal_hold
}

# Custom readers by parameter name. All other tables are read with ``read_table``.
_READERS: dict[str, Callable[[SparkSession, str], object]] = {
    "exports": read_export_files,
    "requests": read_requests,
    "runs": read_runs,
    "policies": read_policies,
    "feature_spec": read_feature_spec,
    "config": read_monitor_config,
}


def _get_primary_type(parameter: inspect.Parameter) -> type:
    """Return the annotated type, or the first member of a union such as ``int | None``."""
    hint = parameter.annotation
    return (
        typing.get_args(hint)[0]
        if typing.get_origin(hint) in (UnionType, typing.Union)
        else hint
    )


def _get_reader(
    parameter: inspect.Parameter,
) -> Callable[[SparkSession, str], object] | None:
    return _READERS.get(
        parameter.name,
        read_table if _get_primary_type(parameter) is DataFrame else None,
    )


def _add_options(
    parser: argparse.ArgumentParser, target: Callable, prefix: str = ""
) -> None:
    for parameter in inspect.signature(target).parameters.values():
        param_type = _get_primary_type(parameter)
        default = parameter.default
        flag = "--" + (prefix + parameter.name).replace("_", "-")
        required = default is parameter.empty
        if param_type is SparkSession:
            continue
        if _get_reader(parameter):
            parser.add_argument(flag, metavar="LOCATION", required=required)
        elif dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type, f"{parameter.name}_")
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif typing.get_origin(param_type) is tuple:
            parser.add_argument(
                flag, nargs="+", type=typing.get_args(param_type)[0], default=default
            )
        else:
            parse = date.fromisoformat if param_type is date else param_type
            help_text = None if required else "default: %(default)s"
            parser.add_argument(
                flag, type=parse, required=required, default=default, help=help_text
            )


def _call_with_options(
    target: Callable, spark: SparkSession, options: dict, prefix: str = ""
) -> object:
    kwargs = {}
    for name, parameter in inspect.signature(target).parameters.items():
        param_type = _get_primary_type(parameter)
        value = options.get(prefix + name)
        if param_type is SparkSession:
            kwargs[name] = spark
        elif reader := _get_reader(parameter):
            kwargs[name] = reader(spark, value) if value else parameter.default
        elif dataclasses.is_dataclass(param_type):
            kwargs[name] = _call_with_options(param_type, spark, options, f"{name}_")
        else:
            kwargs[name] = value
    return target(**kwargs)


def _show_result(result: object) -> None:
    if isinstance(result, DataFrame):
        result.show()
    elif isinstance(result, preparation.PreparedData | training.TrainingResult):
        print(result)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskframe", description="Credit-risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(job_parser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, preview any DataFrame it returns, and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    spark = build_session(f"riskframe {options['job']}")
    try:
        with temporary_tables(spark):
            result = _call_with_options(JOBS[options["job"]], spark, options)
            _show_result(result)
            if hook := _POST_JOB_HOOKS.get(options["job"]):
                hook(result)
    except (
        FileNotFoundError,
        MissingColumnsError,
        promotion.PromotionGateError,
    ) as error:
        print(f"riskframe {options['job']}: {error}", file=sys.stderr)
        return 1
    return 0
