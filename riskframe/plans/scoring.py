"""Jobs that score applications and explain the decisions."""

from datetime import date
from pkgutil import resolve_name
from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, to_json, transform, when

from riskframe.functions import decisions
from riskframe.loans import AS_OF
from riskframe.models.risk_model import RiskModel
from riskframe.operators import applications
from riskframe.operators.briefs import build_decision_briefs
from riskframe.operators.encoding import SERVING_LAYOUT
from riskframe.operators.narratives import narrate, narrative_prompt
from riskframe.operators.policies import policy_manual
from riskframe.operators.predictions import PROBABILITY, logged_factors
from riskframe.operators.tree_scoring import (
    repartition_for_shap,
    with_main_factors,
    with_probability,
)
from riskframe.runtime import cached, materialize, run_concurrently
from riskframe.sources.tables import write_table
from riskframe.sources.tree_models import FOREST, TreeModel, load_tree_model

REQUEST_COLUMNS = ("request_id", "endpoint_id", "request_status")
SCORE_COLUMNS = (PROBABILITY, "risk_score", "risk_tier", "recommendation")
RESPONSE_COLUMNS = (*SCORE_COLUMNS, "factors", "contributions", "response_json")
_QUARANTINE_COLUMNS = ("missing_required", "payload")


def with_scores(features: DataFrame, model: TreeModel | RiskModel) -> DataFrame:
    """Add ``SCORE_COLUMNS`` using a served tree model or a trained model of any family."""
    if isinstance(model, TreeModel):
        scored = with_probability(features, model, PROBABILITY)
    else:
        scored = model.score(features, PROBABILITY)
    return scored.withColumns(decisions.reported_decision_columns(col(PROBABILITY)))


def score_parsed_requests(
    parsed: DataFrame, model: TreeModel | RiskModel, as_of: date = AS_OF
) -> DataFrame:
    """Score parsed requests. Invalid requests are retained with null scores."""
    scored = with_scores(applications.build_application_features(parsed, as_of), model)
    is_valid = applications.is_valid_request()
    return scored.withColumns(
        {name: when(is_valid, col(name)) for name in SCORE_COLUMNS}
    )


def with_response_columns(
    parsed: DataFrame, model: TreeModel, as_of: date = AS_OF
) -> DataFrame:
    """Add ``RESPONSE_COLUMNS`` to parsed requests. Invalid requests are retained with nulls."""
    scored = with_main_factors(
        applications.build_application_features(parsed, as_of), model
    )
    probability = when(applications.is_valid_request(), col("probability"))
    return scored.withColumns(
        decisions.response_columns(probability, col("main_factors"))
    )


def _write_with_quarantine(
    results: DataFrame, output: str, table_name: str
) -> DataFrame:
    """Write all rows to ``table_name`` without ``_QUARANTINE_COLUMNS``, and invalid requests to ``quarantine``."""
    with cached(results):
        written = write_table(
            results.drop(*_QUARANTINE_COLUMNS), join(output, table_name)
        )
        write_table(
            applications.quarantine_requests(results, ~applications.is_valid_request()),
            join(output, "quarantine"),
        )
    return written


def _write_responses(responses: DataFrame, key_column: str, output: str) -> None:
    json_line = concat(
        lit(f'{{"{key_column}":'),
        key_column,
        lit(',"response":'),
        "response_json",
        lit("}"),
    )
    responses.dropna(subset=["response_json"]).select(json_line).write.mode(
        "overwrite"
    ).text(join(output, "responses"))


def _score_requests(
    requests: DataFrame, model: TreeModel | RiskModel, output: str, as_of: date
) -> DataFrame:
    # Duplicate requests get identical scores, so deduplicate last, when the rows have fewer columns.
    scored = score_parsed_requests(applications.parse_payloads(requests), model, as_of)
    results = scored.select(
        *REQUEST_COLUMNS, *SCORE_COLUMNS, *_QUARANTINE_COLUMNS
    ).distinct()
    return _write_with_quarantine(results, output, "scores")


def score_requests(
    requests: DataFrame,
    model_trees: DataFrame,
    output: str,
    model_name: str = FOREST,
    as_of: date = AS_OF,
) -> DataFrame:
    """Score JSON requests with a served tree model, overwriting ``scores`` and ``quarantine``."""
    return _score_requests(
        requests, load_tree_model(model_trees, model_name), output, as_of
    )


def score_with_trained(
    requests: DataFrame, model: str, output: str, as_of: date = AS_OF
) -> DataFrame:
    """Score JSON requests with a model of any family saved by a training job."""
    return _score_requests(
        requests, RiskModel.load(requests.sparkSession, model), output, as_of
    )


def answer_requests(
    requests: DataFrame,
    model_trees: DataFrame,
    output: str,
    model_name: str = FOREST,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the full response for each JSON request: score, tier, recommendation and top five factors.

    Overwrites the ``answers`` and ``quarantine`` tables and the ``responses`` JSON Lines output.
    """
    parsed = repartition_for_shap(applications.deduplicate_requests(requests))
    scored = with_response_columns(
        parsed, load_tree_model(model_trees, model_name), as_of
    )
    results = scored.select(*REQUEST_COLUMNS, *RESPONSE_COLUMNS, *_QUARANTINE_COLUMNS)
    responses = _write_with_quarantine(results, output, "answers")
    _write_responses(responses, "request_id", output)
    return responses


def score_forms(
    entries: DataFrame, model_trees: DataFrame, output: str, model_name: str = FOREST
) -> DataFrame:
    """Score loan officer form entries, overwriting ``scores``. No entries are rejected."""
    model = load_tree_model(model_trees, model_name)
    scored = with_scores(applications.build_form_features(entries), model)
    return write_table(
        scored.select("entry_id", "n_blank", *SCORE_COLUMNS), join(output, "scores")
    )


def build_request_features(
    requests: DataFrame, output: str, as_of: date = AS_OF
) -> DataFrame:
    """Write each valid request's 51 serving features, in model input order, to ``features``."""
    features = applications.request_applications(requests, as_of)
    return write_table(
        SERVING_LAYOUT.encode(features, keep=["request_id"]), join(output, "features")
    )


def render_responses(predictions: DataFrame, output: str) -> DataFrame:
    """Write responses for logged predictions as JSON Lines and return them with display labels."""
    probability = col(PROBABILITY)
    factors = col("main_factors")
    logged = logged_factors(predictions, PROBABILITY).dropna(subset=[PROBABILITY])
    responses = materialize(
        logged.select(
            "prediction_id",
            decisions.format_percent(probability).alias("probability_label"),
            transform(factors, decisions.factor_label).alias("factor_labels"),
            to_json(decisions.score_response(probability, factors)).alias(
                "response_json"
            ),
        ),
        "responses",
    )
    _write_responses(responses, "prediction_id", output)
    return responses


def explain(
    requests: DataFrame,
    model_trees: DataFrame,
    keywords: DataFrame,
    policies: DataFrame,
    output: str,
    model_name: str = FOREST,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write ``briefs`` with their cited policy text. Quarantine invalid or incomplete requests in ``set_aside``."""
    spark = requests.sparkSession
    model, parsed = run_concurrently(
        spark,
        [
            lambda: load_tree_model(model_trees, model_name),
            lambda: materialize(
                applications.deduplicate_requests(requests), "requests"
            ),
        ],
    )
    is_complete = applications.is_complete_request()
    policy_lookup = policy_manual(keywords, policies)
    briefs, _ = run_concurrently(
        spark,
        [
            lambda: write_table(
                build_decision_briefs(
                    parsed.where(is_complete), model, policy_lookup, as_of
                ),
                join(output, "briefs"),
            ),
            lambda: write_table(
                applications.quarantine_requests(parsed, ~is_complete),
                join(output, "set_aside"),
            ),
        ],
    )
    return briefs


def write_prompts(briefs: DataFrame, output: str) -> DataFrame:
    """Write an LLM prompt for each brief to ``prompts``, with the context needed to explain the decision."""
    output_columns = [
        "request_id",
        "factors",
        "factor_values",
        "application_json",
        "policy_text",
    ]
    return write_table(
        briefs.select(*output_columns, narrative_prompt().alias("prompt")),
        join(output, "prompts"),
    )


def write_narratives(
    briefs: DataFrame, output: str, language_model: str | None = None
) -> DataFrame:
    """Generate a plain-language explanation of each brief with an LLM and write ``narratives``.

    ``language_model`` is the ``module:function`` path of a factory. It is called without arguments on an
    executor and must return a callable that maps a list of prompts to a list of completions.
    """
    narratives = narrate(
        briefs, resolve_name(language_model) if language_model else None
    )
    output_columns = [
        "request_id",
        PROBABILITY,
        "recommendation",
        "prompt",
        "narrative",
        "narrative_source",
    ]
    return write_table(narratives.select(*output_columns), join(output, "narratives"))
