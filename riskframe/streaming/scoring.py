"""Streaming scoring of loan applications. An invalid payload never fails the query."""

from collections.abc import Callable, Sequence
from datetime import date
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.functions.decisions import response_columns
from riskframe.functions.times import utc_day
from riskframe.loans import AS_OF
from riskframe.operators.applications import (
    is_valid_request,
    parse_payloads,
    quarantine_requests,
)
from riskframe.operators.serving import (
    ROUTE_COLUMNS,
    route_requests,
    score_routed,
    get_unscored_requests,
    with_model_family,
)
from riskframe.plans.promotion import active_models
from riskframe.plans.scoring import (
    RESPONSE_COLUMNS,
    REQUEST_COLUMNS,
    SCORE_COLUMNS,
    with_response_columns,
    score_parsed_requests,
)
from riskframe.runtime import cached, materialize
from riskframe.sources.saved_models import load_model_components
from riskframe.sources.tables import read_append_only_table
from riskframe.sources.traffic import REQUEST_SCHEMA, stream_table
from riskframe.sources.tree_models import FOREST, load_tree_model
from riskframe.streaming.deliveries import deduplicate_stream
from riskframe.streaming.sinks import StreamConfig, append_batch, run_stream

_RESPONSE_SCHEMA = (
    "request_id bigint, endpoint_id bigint, model_version int, model_path string, family string, "
    "score_status string, default_probability double, risk_score int, risk_tier string, "
    "recommendation string, factors array<string>, contributions array<double>, response_json string"
)


def _append_results(
    results: DataFrame,
    columns: Sequence[str],
    output: str,
    name: str,
    pace: StreamConfig,
) -> DataFrame:
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            append_batch(batch.select(*columns), join(output, name), batch_id)
            append_batch(
                quarantine_requests(batch, ~is_valid_request()),
                join(output, "quarantine"),
                batch_id,
            )

    run_stream(
        results.select(*columns, "missing_required", "payload"),
        "append",
        process_batch,
        output,
        pace,
    )
    return read_append_only_table(
        results.sparkSession,
        join(output, name),
        results.select(*columns).schema.toDDL(),
    )


def _read_request_stream(
    spark: SparkSession,
    source: str,
    pace: StreamConfig,
    parse: Callable[[DataFrame], DataFrame] = parse_payloads,
) -> DataFrame:
    requests = stream_table(spark, source, REQUEST_SCHEMA, pace.files_per_batch)
    return deduplicate_stream(parse(requests), "request_id")


def score_stream(
    source: str,
    model_trees: DataFrame,
    output: str,
    model_name: str = FOREST,
    as_of: date = AS_OF,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Score each request that arrives in ``source`` exactly once, appending to ``scores``.

    A request with an invalid payload gets null scores and is also written to ``quarantine``.
    """
    parsed = _read_request_stream(model_trees.sparkSession, source, pace)
    scored = score_parsed_requests(
        parsed, load_tree_model(model_trees, model_name), as_of
    )
    results = scored.withColumn("request_day", utc_day(col("requested_at")))
    columns = [
        "request_id",
        "endpoint_id",
        "request_day",
        "request_status",
        *SCORE_COLUMNS,
    ]
    return _append_results(results, columns, output, "scores", pace)


def answer_stream(
    source: str,
    model_trees: DataFrame,
    output: str,
    model_name: str = FOREST,
    as_of: date = AS_OF,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Append exactly one full response to ``answers`` for each request that arrives in ``source``.

    Each row contains the score, the top five contributing factors and the JSON response.
    """
    parsed = _read_request_stream(model_trees.sparkSession, source, pace)
    responses = with_response_columns(
        parsed, load_tree_model(model_trees, model_name), as_of
    )
    return _append_results(
        responses, [*REQUEST_COLUMNS, *RESPONSE_COLUMNS], output, "answers", pace
    )


def serve_stream(
    source: str,
    serving: str,
    run_models: DataFrame,
    endpoint_models: DataFrame,
    output: str,
    as_of: date = AS_OF,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Score each incoming request exactly once with its endpoint's active model, appending to ``responses``.

    Tree models also report their top contributing factors. A request without a usable model or payload is
    written to both ``responses`` and ``quarantine``. Active models are loaded at startup, so restart the
    stream after a promotion.
    """
    spark = run_models.sparkSession
    active = active_models(spark, serving).read()
    components = load_model_components(active, [run_models, endpoint_models])
    endpoints = with_model_family(active, components)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        routed = materialize(batch, "routed")
        scored = score_routed(routed, components, explain=True, as_of=as_of)
        responses = scored.withColumns(
            response_columns(col("probability"), col("main_factors"))
        )
        append_batch(
            responses.select(*ROUTE_COLUMNS, *RESPONSE_COLUMNS),
            join(output, "responses"),
            batch_id,
        )
        append_batch(
            get_unscored_requests(routed), join(output, "quarantine"), batch_id
        )

    request_stream = _read_request_stream(
        spark, source, pace, lambda requests: route_requests(requests, endpoints)
    )
    run_stream(request_stream, "append", process_batch, output, pace)
    return read_append_only_table(spark, join(output, "responses"), _RESPONSE_SCHEMA)
